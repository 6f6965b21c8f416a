"""Quality rules for whole texts; repeated passages come from a suffix array over each text's words."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Words whose suffixes are sorted together; a longer text is a step of its own.
STEP_WORDS = 1 << 18
SYMBOLS = "#*$%&|<>"
WHITE_SPACE = " \t\n\x0b\x0c\r"

MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_passage_words long, longest_repeat long"


class Limits(NamedTuple):
    """What a text may hold at most; every share is a percentage of the text's words."""

    least_words: int = 50
    #: Words in runs of three that stand in the text more than once.
    repeat_percent: int = 50
    #: A repeat of at least so many words is a passage, not a turn of phrase.
    passage_words: int = 10
    #: Words covered by repeated passages.
    passage_percent: int = 40
    #: The longest repeat, if it is also a passage.
    longest_percent: int = 20


def suffix_ranks(words: np.ndarray) -> list[np.ndarray]:
    """Ranks of all suffixes by their first 1, 2, 4, ... words, until no two suffixes are alike.

    ``words`` are numbers from 0, the last of which stands nowhere else. A rank is the number
    of smaller suffixes. Only suffixes that still have an equal are sorted again.
    """
    size = len(words)
    order = np.argsort(words, kind="stable")
    ordered = words[order]
    fresh = np.concatenate(([True], ordered[1:] != ordered[:-1]))
    rank = np.empty(size, np.int64)
    rank[order] = np.maximum.accumulate(np.where(fresh, np.arange(size), 0))
    levels, length = [rank.astype(np.int32)], 1
    while True:
        alone = np.concatenate((fresh, [True]))
        open_ = order[~(alone[:-1] & alone[1:])]
        if not len(open_):
            return levels
        # Suffixes alike in their first words are told apart by the ranks of what follows those.
        key = rank[open_] * (size + 1) + rank[open_ + length]
        again = np.argsort(key, kind="stable")
        order, key = open_[again], key[again]
        fresh = np.concatenate(([True], key[1:] != key[:-1]))
        group = rank[order]
        first = np.concatenate(([True], group[1:] != group[:-1]))
        place = np.arange(len(order))
        start = np.maximum.accumulate(np.where(first, place, 0))
        rank = rank.copy()
        rank[order] = group + np.maximum.accumulate(np.where(fresh, place, 0)) - start
        levels.append(rank.astype(np.int32))
        length *= 2


def longest_repeats(words: np.ndarray) -> np.ndarray:
    """For every place, the most words from there on that also stand elsewhere.

    This is the deepest interval of common prefixes around the place's suffix: the larger of
    the common prefixes with its two neighbours in the suffix array.
    """
    levels = suffix_ranks(words)
    order = np.argsort(levels[-1], kind="stable")
    left, right = order[:-1].copy(), order[1:].copy()
    common = np.zeros(len(left), np.int64)
    for level in range(len(levels) - 1, -1, -1):
        same = levels[level][left] == levels[level][right]
        step = np.where(same, 1 << level, 0)
        common += step
        left += step
        right += step
    found = np.zeros(len(words), np.int64)
    found[order[:-1]] = common
    found[order[1:]] = np.maximum(found[order[1:]], common)
    return found


def covered(repeats: np.ndarray, least: int) -> np.ndarray:
    """Which words lie in a repeat of at least ``least`` words: the union of all such spans."""
    start = np.flatnonzero(repeats >= least)
    edges = np.zeros(len(repeats) + 1, np.int64)
    np.add.at(edges, start, 1)
    np.subtract.at(edges, start + repeats[start], 1)
    return np.cumsum(edges[:-1]) > 0


def _measure_words(texts: list[list[bytes]], passage_words: int) -> np.ndarray:
    """Per text: words in repeats of three, words in repeated passages, longest repeat."""
    counts = np.array([len(x) for x in texts])
    text = np.repeat(np.arange(len(texts)), counts + 1)
    ends = np.cumsum(counts + 1) - 1
    is_word = np.ones(len(text), bool)
    is_word[ends] = False
    flat = np.empty(int(counts.sum()), object)
    flat[:] = [word for words in texts for word in words]
    # A word's number holds its text, so no repeat reaches from one text into another.
    names, known = pd.factorize(flat)
    pairs = text[is_word] * (len(known) + 1) + names
    numbers = np.empty(len(text), np.int64)
    numbers[is_word] = np.unique(pairs, return_inverse=True)[1] + len(texts)
    numbers[ends] = np.arange(len(texts))
    repeats = longest_repeats(numbers)

    def total(marked: np.ndarray) -> np.ndarray:
        return np.bincount(text, weights=marked, minlength=len(texts)).astype(np.int64)

    longest = np.maximum.reduceat(repeats, np.concatenate(([0], ends[:-1] + 1)))
    return np.stack((total(covered(repeats, 3)), total(covered(repeats, passage_words)), longest), axis=1)


def _repeated_lines(text: str) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split("\n") if line.strip(WHITE_SPACE)]
    return len(lines) - len(set(lines))


def measure_texts(texts: Iterator[str | None], passage_words: int = Limits().passage_words) -> np.ndarray:
    """One row of ``MEASURES`` for every text; a null text counts as empty."""
    held: list[list[bytes]] = []
    plain: list[tuple[int, int, int, int]] = []
    found: list[np.ndarray] = []
    size = 0
    for text in texts:
        text = text or ""
        words = text.encode("utf-8", "surrogatepass").split()
        chars = len(text) - sum(map(text.count, WHITE_SPACE))
        plain.append((len(words), chars, sum(map(text.count, SYMBOLS)), _repeated_lines(text)))
        held.append(words)
        size += len(words)
        if size >= STEP_WORDS:
            found.append(_measure_words(held, passage_words))
            held, size = [], 0
    if held:
        found.append(_measure_words(held, passage_words))
    found.append(np.empty((0, 3), np.int64))
    return np.concatenate((np.array(plain, np.int64).reshape(-1, 4), np.concatenate(found)), axis=1)


def quality_rules(documents: DataFrame, limits: Limits = Limits(), id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: its id, ``MEASURES``, ``base_failed`` and ``kept``.

    Words are runs of characters other than the six ASCII white-space characters. A text fails
    the base rules if it is short or mostly made of repeated runs of three words. It is not kept
    either if repeated passages cover too much of it, or one repeat is too large a part of it.

    A null or empty text has no words and fails. Repeated rows, null and repeated ids each give
    a row of their own; other columns are neither read nor returned. Texts are read where they
    lie and never shuffled, so one very long text costs one task its own suffix array.
    """
    schema = documents.select(F.col(id_column)).schema[0]
    names = [x.split()[0] for x in MEASURES.split(", ")]

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = pd.DataFrame(measure_texts(batch["text"], limits.passage_words), columns=names)
            rows.insert(0, "id", batch["id"].array)
            yield rows

    read = documents.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    rows = read.mapInPandas(measure, f"id {schema.dataType.simpleString()}, {MEASURES}")
    n = F.col("n_words")
    failed = (n < limits.least_words) | (F.col("n_repeat_words") * 100 > n * limits.repeat_percent)
    longest = (F.col("longest_repeat") >= limits.passage_words) & (F.col("longest_repeat") * 100 > n * limits.longest_percent)
    repetitive = (F.col("n_passage_words") * 100 > n * limits.passage_percent) | longest
    return rows.select(F.col("id").alias(id_column), *names, failed.alias("base_failed"), (~failed & ~repetitive).alias("kept"))
