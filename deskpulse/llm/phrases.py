"""Phrases whose words keep company far more often than their parts would, per language.

Counting: a first pass counts hashes of words and word pairs and marks the frequent ones in a
bit table, each at several places (a Bloom filter). A second pass counts, as text, only the
phrases whose pairs are all marked; a few rare ones pass by chance and are counted, and a
frequent one is never lost.

Scoring: the counts are streams in sorted order. Every way to cut a phrase is merged in
lockstep with the counts, once by its first part (prefix order) and once by the rest (suffix
order), and every longer phrase with the shorter ones inside it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.broadcast import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskpulse.session import materialize

LONGEST = 4
#: Bytes of text counted together before partial counts are handed on.
STEP_BYTES = 1 << 22
#: Bits of the table of frequent hashes for each of them, and in all. With more hashes than fit, more rare phrases are counted.
BITS_PER_HASH = 16
MOST_BITS = 1 << 31
#: Bits set for each frequent hash. A rare one passes only if it meets a set bit at all of its places.
PLACES = 4

# 0xFF stands in no UTF-8 text, so it can mark where a piece ends.
_END = b"\xff"
_LETTERS = bytes.maketrans(bytes(range(65, 91)) + b".,;:!?\n\x0b\x0c\r", bytes(range(97, 123)) + _END * 10)
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_LOW = (1 << 32) - 1


class _Words:
    """The words of many texts of one language, in order, as numbers; 0 ends a piece."""

    def __init__(self, lang: str, texts: list[bytes]):
        self.lang = lang
        self.words = [_END, *_END.join(texts).translate(_LETTERS).replace(_END, b" \xff ").split(), _END]
        flat = np.empty(len(self.words), object)
        flat[:] = self.words
        self.numbers, known = pd.factorize(flat)
        seed = xxhash.xxh64_intdigest(lang.encode("utf-8", "surrogatepass"))
        hashes = np.fromiter((xxhash.xxh64_intdigest(x, seed) for x in known), np.uint64, len(known))
        self.is_word = self.numbers != 0
        self.is_pair = self.is_word[:-1] & self.is_word[1:]
        self.word_hashes = hashes[self.numbers]
        mixed = self.word_hashes[:-1] * _FACTOR + self.word_hashes[1:]
        self.pair_hashes = (mixed ^ (mixed >> np.uint64(29))) * _FACTOR


def _in_steps(batches: Iterator[pd.DataFrame]) -> Iterator[_Words]:
    """Whole texts of about ``STEP_BYTES`` at a time, by language."""
    held: dict[str, list[bytes]] = {}
    size = 0
    for batch in batches:
        for lang, text in zip(batch["lang"], batch["text"]):
            data = text.encode("utf-8", "surrogatepass")
            held.setdefault(lang, []).append(data)
            size += len(data)
            if size >= STEP_BYTES:
                yield from (_Words(*x) for x in held.items())
                held, size = {}, 0
    yield from (_Words(*x) for x in held.items())


def _hash_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for step in _in_steps(batches):
        hashes = np.concatenate((step.word_hashes[step.is_word], step.pair_hashes[step.is_pair]))
        found, counts = np.unique(hashes, return_counts=True)
        yield pd.DataFrame({"hash": found.view(np.int64), "count": counts})


def _frequent_bits(texts: DataFrame, least: int) -> np.ndarray:
    """A table of bits, a power of two in number, with those of all frequent words and pairs set."""
    counts = texts.mapInPandas(_hash_counts, "hash long, count long").groupBy("hash").agg(F.sum("count").alias("count"))
    frequent = materialize(counts.where(F.col("count") >= least).select("hash"), "frequent-hashes")
    bits = 1 << max(16, min(MOST_BITS, frequent.count() * BITS_PER_HASH).bit_length())
    bits = min(bits, MOST_BITS)
    low, high = F.col("hash").bitwiseAND(F.lit(_LOW)), F.shiftrightunsigned("hash", 32)
    places = frequent.select(F.explode(F.array(*[(low + high * k).bitwiseAND(F.lit(bits - 1)) for k in range(PLACES)])).alias("place"))
    place = F.col("place")
    # Spark's bitmaps hold 32,768 bits each.
    parts = places.groupBy(F.shiftright(place, 15).alias("part")).agg(F.bitmap_construct_agg(place.bitwiseAND(F.lit(32767))).alias("bits"))
    table = np.zeros(bits // 8, np.uint8)
    for row in parts.toLocalIterator():
        table[row.part * 4096 : (row.part + 1) * 4096] = np.frombuffer(row.bits, np.uint8)
    return table


def _marked(hashes: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Whether the bits at all places of each hash are set, as they are for every frequent one."""
    marked = np.ones(len(hashes), bool)
    low, high = hashes & np.uint64(_LOW), hashes >> np.uint64(32)
    for k in range(PLACES):
        place = (low + high * np.uint64(k)) & np.uint64(len(table) * 8 - 1)
        marked &= (table[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1
    return marked


def _phrase_counts(table: Broadcast):
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for step in _in_steps(batches):
            yield pd.DataFrame({"lang": [step.lang], "size": 0, "phrase": "", "count": int(step.is_word.sum())})
            pairs = step.is_pair & _marked(step.pair_hashes, table.value)
            alive = step.is_word & _marked(step.word_hashes, table.value)
            keys = step.numbers.astype(np.int64)
            for size in range(1, LONGEST + 1):
                if size > 1:
                    # A phrase can only be frequent if its first part is, and its last pair.
                    alive = alive[:-1] & pairs[size - 2 :]
                at = np.flatnonzero(alive)
                if not len(at):
                    break
                # Equal phrases get equal numbers: that of their first part and that of their last word.
                last = step.numbers[at + size - 1]
                pair = keys[at] * len(step.numbers) + last if size > 1 else keys[at]
                _, first, names, counts = np.unique(pair, return_index=True, return_inverse=True, return_counts=True)
                keys[at] = names
                phrases = [b" ".join(step.words[k : k + size]).decode("utf-8", "surrogatepass") for k in at[first]]
                yield pd.DataFrame({"lang": step.lang, "size": size, "phrase": phrases, "count": counts})

    return count


def count_phrases(documents: DataFrame, least: int = 30, text_column: str = "text", lang_column: str = "lang") -> DataFrame:
    """(lang, size, phrase, count): every phrase of 1 to 4 words that stands ``least`` times or more in its language.

    The row of size 0 counts all words of a language. Texts are lower-cased (A to Z only) and cut
    at ``. , ; : ! ?`` and line ends; a phrase doesn't reach over a cut. Words are joined by one space.
    """
    lang = F.coalesce(F.col(lang_column).cast("string"), F.lit("und"))
    texts = documents.select(lang.alias("lang"), F.col(text_column).cast("string").alias("text")).where("text is not null")
    table = texts.sparkSession.sparkContext.broadcast(_frequent_bits(texts, least))
    counts = texts.mapInPandas(_phrase_counts(table), "lang string, size int, phrase string, count long")
    return counts.groupBy("lang", "size", "phrase").agg(F.sum("count").alias("count")).where((F.col("count") >= least) | (F.col("size") == 0))


def _part(words: Column, start: int | Column, length: int | Column) -> Column:
    return F.array_join(F.slice(words, start, length), " ")


def _scored(phrases: DataFrame, counts: DataFrame) -> DataFrame:
    """Each phrase with the counts of the two parts that it is cut into where it holds together least."""
    words = F.split("phrase", " ")
    cuts = phrases.select("lang", "phrase", "count", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("cut"))
    cuts = cuts.select("*", _part(words, F.lit(1), F.col("cut")).alias("first"), _part(words, F.col("cut") + 1, F.size(words)).alias("rest"))
    in_prefix_order = counts.select("lang", F.col("phrase").alias("first"), F.col("count").alias("l")).hint("merge")
    in_suffix_order = counts.select("lang", F.col("phrase").alias("rest"), F.col("count").alias("r")).hint("merge")
    merged = cuts.join(in_prefix_order, ["lang", "first"]).join(in_suffix_order, ["lang", "rest"])
    score = F.expr("cast(count as decimal(27, 0)) * 2000000 div (cast(l as decimal(20, 0)) + r)")
    worst = F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("worst")
    return merged.groupBy("lang", "phrase", "count").agg(worst).select("lang", "phrase", "count", "worst.l", "worst.r", "worst.score")


def _extensions(phrases: DataFrame) -> DataFrame:
    """(lang, phrase, longest): the highest count of any longer phrase that holds each phrase."""
    words = F.split("phrase", " ")
    inside = [(start, size) for size in range(2, LONGEST) for start in range(LONGEST - size + 1)]
    parts = F.array(*[F.when((F.col("size") > size) & (F.col("size") >= start + size), _part(words, start + 1, size)) for start, size in inside])
    held = phrases.where("size > 2").select("lang", F.explode(F.array_compact(parts)).alias("phrase"), "count")
    return held.groupBy("lang", "phrase").agg(F.max("count").alias("longer"))


def mine_phrases(documents: DataFrame, least: int = 30, best: int = 2000, inside_percent: int = 80, text_column: str = "text",
                 lang_column: str = "lang") -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): the ``best`` phrases of 2 to 4 words of every language.

    ``a`` is how often the phrase stands in the texts, ``l`` and ``r`` how often the parts do
    into which it falls most easily, ``n`` how many words the language has. The score is
    2,000,000 a / (l + r), rounded down: a million if the parts never stand apart. A phrase is
    left out if ``inside_percent`` of its places lie within one longer frequent phrase.

    A null language counts as ``und``, a null text as empty. Repeated rows count again; ids and
    other columns are not read. Without a phrase frequent enough the result is empty.
    """
    counts = materialize(count_phrases(documents, least, text_column, lang_column), "phrase-counts")
    phrases = counts.where("size > 1")
    scored = _scored(phrases, counts.where("size > 0"))
    free = scored.join(_extensions(phrases).hint("merge"), ["lang", "phrase"], "left").where(F.coalesce(F.col("longer").cast("decimal(27,0)") * 100 < F.col("count").cast("decimal(27,0)") * inside_percent, F.lit(True)))
    order = Window.partitionBy("lang").orderBy(F.col("score").desc(), F.col("count").desc(), "phrase")
    ranked = free.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    totals = counts.where("size = 0").select("lang", F.col("count").alias("n"))
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", F.col("count").alias("a"), "l", "r", "n", "score")
