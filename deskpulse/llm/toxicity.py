"""Toxicity scores from the nearest labelled examples by exact TF-IDF cosine."""

from __future__ import annotations

import string
from collections.abc import Iterator, Sequence
from functools import cached_property

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskpulse.llm.word_hashes import word_hashes
from deskpulse.session import materialize

#: Labelled rows that are learned from, at most; which ones depends on their ids' hashes alone.
EXAMPLES = 20_000
#: Standard errors by which a word's rate differs between toxic and other examples when it gets half of the full weight.
HALF_Z = 5.0
#: Weight of words that tell nothing, so that texts made only of them have neighbours too.
LEAST_WEIGHT = 0.01
NEIGHBOURS = 15
#: Examples in a block of the index, and words that are common enough to be kept as columns of a matrix.
BLOCK_ROWS, COMMON_WORDS = 256, 512
#: Texts scored in one step.
STEP_TEXTS = 256
#: Cosines closer than this count as equal.
SAME = 1e-5

_NOT_LETTERS = bytes(k for k in range(128) if chr(k) not in string.ascii_letters)
_SPACED = bytes.maketrans(_NOT_LETTERS, b" " * len(_NOT_LETTERS))


def _letters(text: str | None) -> bytes:
    """The text's words in lower case: runs of ASCII letters and of characters beyond ASCII."""
    return b" ".join((text or "").lower().encode("utf-8", "surrogatepass").translate(_SPACED).split())


def _bags(texts: Sequence[str | None]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (position, hashes of the distinct words, their counts) for every text."""
    for k, words in word_hashes(texts, _letters):
        yield k, *np.unique(words, return_counts=True)


class _Index:
    """Examples' unit vectors: posting lists of rare words, matrix columns of common ones, and the latter's maxima by block.

    ``words`` are the sorted hashes of all words of the examples, ``terms`` and ``counts``
    their numbers and counts in one example after the other, ``sizes`` of them in each.
    """

    def __init__(self, words: np.ndarray, weights: np.ndarray, ids: np.ndarray, labels: np.ndarray, sizes: np.ndarray,
                 terms: np.ndarray, counts: np.ndarray):
        # The driver builds this with little memory, so large arrays are made late and dropped early.
        self.words, self.term_weights = words, weights
        self.base = (labels.sum() + 0.5) / (len(labels) + 1.0)
        common = np.argsort(-np.bincount(terms, minlength=len(words)), kind="stable")[:COMMON_WORDS]
        self.column = np.full(len(words), -1, np.int16)
        self.column[common] = np.arange(len(common))
        values, heaviest = np.empty(len(terms), np.float32), np.full(len(ids), -1)
        ends = np.cumsum(sizes)
        for k, part in enumerate(map(slice, ends - sizes, ends)):
            if sizes[k]:
                raw = (1 + np.log(counts[part])) * weights[terms[part]]
                values[part] = raw / np.linalg.norm(raw)
                heaviest[k] = terms[part][raw.argmax()]
        # Examples with the same heaviest word share blocks, which keeps the blocks' maxima telling.
        order = np.lexsort((ids, heaviest))
        place = np.empty(len(ids), np.int32)
        place[order] = np.arange(len(ids))
        self.ids, self.labels, rows = ids[order], labels[order].astype(float), np.repeat(place, sizes)
        self.by_id = np.argsort(self.ids, kind="stable")
        column = self.column[terms]
        rare = column < 0
        self.common = rows[~rare], column[~rare], values[~rare]
        del column
        rows = rows[rare]
        values = values[rare]
        terms = terms[rare]
        self.starts = np.searchsorted(np.sort(terms), np.arange(len(words) + 1, dtype=terms.dtype))
        # Places in the lists are unique, so sorting these numbers needs no room for a stable order.
        places = terms.astype(np.int64) << 32
        del terms
        places |= np.arange(len(places), dtype=np.int32)
        places.sort()
        places &= (1 << 32) - 1
        self.rows, self.values = rows[places], values[places]

    @cached_property
    def matrix(self) -> np.ndarray:
        """One row for each common word, one column for each example."""
        rows, column, values = self.common
        found = np.zeros((COMMON_WORDS, len(self.ids)), np.float32)
        found[column, rows] = values
        return found

    @cached_property
    def blocks(self) -> np.ndarray:
        return np.arange(0, len(self.ids), BLOCK_ROWS)

    @cached_property
    def most(self) -> np.ndarray:
        """Each common word's largest weight in each block."""
        return np.maximum.reduceat(self.matrix, self.blocks, axis=1)

    def cosines(self, ids: np.ndarray, texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Cosine of each text with each example, and a floor under each text's last neighbour.

        Cosines from the floor on are whole; a block of examples is left out where its bound
        lies below the floor. An example is no neighbour of the row it was taken from.
        """
        near = np.zeros((len(texts), len(self.ids)), np.float32)
        asked = np.zeros((len(texts), COMMON_WORDS), np.float32)
        for k, words, counts in _bags(texts):
            terms = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
            known = self.words[terms] == words
            terms, counts = terms[known], counts[known]
            if not len(terms):
                continue
            values = (1 + np.log(counts)) * self.term_weights[terms]
            values /= np.linalg.norm(values)
            column = self.column[terms]
            asked[k, column[column >= 0]] = values[column >= 0]
            terms, values = terms[column < 0], values[column < 0]
            sizes = self.starts[terms + 1] - self.starts[terms]
            postings = np.arange(sizes.sum()) + np.repeat(self.starts[terms] - np.cumsum(sizes) + sizes, sizes)
            near[k] = np.bincount(self.rows[postings], np.repeat(values, sizes) * self.values[postings], len(self.ids))
        own = self.by_id[np.minimum(np.searchsorted(self.ids, ids, sorter=self.by_id), len(self.ids) - 1)]
        same = np.flatnonzero(self.ids[own] == ids)
        near[same, own[same]] = -np.inf

        # The best examples of NEIGHBOURS different blocks bound the last neighbour from below.
        tops = np.maximum.reduceat(near, self.blocks, axis=1)
        bounds = tops + asked @ self.most + SAME
        floor = np.full(len(texts), -1.0, np.float32)
        for k, block in enumerate(np.argsort(-bounds.sum(axis=0))):
            if k % 8 == 0 and len(self.blocks) >= NEIGHBOURS:
                floor = np.partition(tops, -NEIGHBOURS, axis=1)[:, -NEIGHBOURS] - SAME
            rows = slice(self.blocks[block], self.blocks[block] + BLOCK_ROWS)
            asking = np.flatnonzero(bounds[:, block] >= floor)
            if len(asking):
                whole = near[asking, rows] + asked[asking] @ self.matrix[:, rows]
                near[asking, rows] = whole
                tops[asking, block] = whole.max(axis=1)
        return near, floor

    def votes(self, ids: np.ndarray, texts: Sequence[str | None]) -> Iterator[tuple[float, list[int]]]:
        """The share of toxic votes among each text's nearest examples, and the ids of the closest three.

        Examples as near as the last neighbour vote too. Without neighbours the share is that of all examples.
        """
        for at in range(0, len(texts), STEP_TEXTS):
            part = slice(at, at + STEP_TEXTS)
            for cosines, floor in zip(*self.cosines(ids[part], texts[part])):
                rows = np.flatnonzero(cosines >= max(floor, SAME))
                if len(rows) > NEIGHBOURS:
                    rows = rows[cosines[rows] >= np.partition(cosines[rows], -NEIGHBOURS)[-NEIGHBOURS] - SAME]
                votes = cosines[rows].astype(float) ** 2
                closest = rows[np.lexsort((self.ids[rows], -votes))[:3]]
                yield float((votes @ self.labels[rows] + self.base) / (votes.sum() + 1)), self.ids[closest].tolist()


def _calibration(votes: np.ndarray, toxic: np.ndarray, base: float) -> tuple[list[float], list[float]]:
    """Points of a rising curve from shares of votes to observed rates of toxic rows (isotonic regression)."""
    steps: list[list[float]] = []
    for vote, label in sorted(zip(votes.tolist(), toxic.tolist())):
        steps.append([vote, label, 1])
        while len(steps) > 1 and steps[-2][1] * steps[-1][2] >= steps[-1][1] * steps[-2][2]:
            last = steps.pop()
            steps[-1] = [a + b for a, b in zip(steps[-1], last)]
    rates = [(label + base) / (n + 1) for _, label, n in steps]
    return [0.0, *(vote / n for vote, _, n in steps), 1.0], np.maximum.accumulate([rates[0] / 2, *rates, (1 + rates[-1]) / 2]).tolist()


def _telling(terms: np.ndarray, sizes: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """How clearly each word tells toxic examples from others, from LEAST_WEIGHT to 1."""
    bad, good = max(toxic.sum(), 1), max((1 - toxic).sum(), 1)
    in_all = np.bincount(terms)
    in_bad = np.bincount(terms[np.repeat(toxic == 1, sizes)], minlength=len(in_all))
    share = in_all / len(toxic)
    # Half a count less on either side, so that words seen once or twice do not look telling.
    apart = np.maximum(0, np.abs(in_bad / bad - (in_all - in_bad) / good) - 0.5 / bad - 0.5 / good)
    z4 = (apart**2 / np.maximum(share * (1 - share) * (1 / bad + 1 / good), 1e-12)) ** 2
    return np.maximum(z4 / (z4 + HALF_Z**4), LEAST_WEIGHT)


def _rarity(documents: DataFrame, words: np.ndarray) -> np.ndarray:
    """Inverse document frequency of each word over all documents."""
    sent = documents.sparkSession.sparkContext.broadcast(words)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known, seen, total = sent.value, np.zeros(len(sent.value), np.int64), 0
        for batch in batches:
            total += len(batch)
            for _, found, _ in _bags(batch["text"].tolist()):
                at = np.minimum(np.searchsorted(known, found), len(known) - 1)
                seen[at[known[at] == found]] += 1
        at = np.flatnonzero(seen)
        yield pd.DataFrame({"term": np.append(at, -1), "n": np.append(seen[at], total)})

    # As Arrow columns: a Python object for each of very many words would fill the driver's memory.
    counts = documents.select("text").mapInPandas(count, "term int, n bigint").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    seen = np.zeros(len(words) + 1)
    seen[counts["term"].to_numpy()] = counts["n"].to_numpy()  # the number of all documents comes last
    return np.log((1 + seen[-1]) / (1 + seen[:-1])) + 1


def score_toxicity(documents: DataFrame, labels: DataFrame, learn_from: Column, id_column: str = "doc_id",
                   text_column: str = "text") -> DataFrame:
    """(document, score, predicted, evidence) for every row, the document being the whole row as a struct.

    ``labels`` has the id and ``toxic`` (0 or 1, nulls ignored; of unequal labels of one id
    the higher holds). Only ids for which ``learn_from`` is true serve as examples, at most
    EXAMPLES of them, and none for its own row. The nearest examples vote, weighted by the
    square of their cosine; ``score`` (0 to 1) is the rate of toxic rows among examples with
    such a vote, and ``evidence`` the ids of the closest examples. Texts that share no word
    with an example, nulls and empty texts among them, get the rate of all examples, and
    without any example every score is 0. Inverse document frequencies count all documents.
    """
    chosen = (labels.where(F.col("toxic").isNotNull() & learn_from).groupBy(F.col(id_column).cast("bigint").alias("id"))
              .agg(F.max("toxic").cast("bigint").alias("toxic")).orderBy(F.xxhash64("id"), "id").limit(EXAMPLES))
    chosen = materialize(chosen, "examples")
    rows = documents.select(F.col(id_column).cast("bigint").alias("id"), F.col(text_column).cast("string").alias("text"), F.struct("*").alias("document"))
    # At most EXAMPLES rows of two numbers, so every task can hold them.
    examples = materialize(rows.select("id", "text").join(F.broadcast(chosen), "id").dropDuplicates(["id"]), "example-texts")

    def profile(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            bags = [(words.tobytes(), counts.astype(np.int32).tobytes()) for _, words, counts in _bags(batch["text"].tolist())]
            yield pd.DataFrame({"id": batch["id"], "toxic": batch["toxic"], "words": [x for x, _ in bags], "counts": [x for _, x in bags]})

    learned, hashes, counts = [], bytearray(), bytearray()
    for x in examples.mapInPandas(profile, "id bigint, toxic bigint, words binary, counts binary").toLocalIterator():
        learned.append((x["id"], x["toxic"], len(x["words"]) // 8))
        hashes += x["words"]
        counts += x["counts"]
    if not hashes:
        rate = sum(toxic for _, toxic, _ in learned) / max(len(learned), 1)
        return rows.select("document", F.lit(rate).cast("double").alias("score"), F.lit(int(rate >= 0.5)).alias("predicted"), F.array().cast("array<bigint>").alias("evidence"))
    ids, toxic, sizes = np.array(learned, np.int64).T
    hashes, counts = np.frombuffer(hashes, np.uint64), np.frombuffer(counts, np.int32)
    words = np.unique(hashes)
    terms = np.searchsorted(words, hashes).astype(np.int32)
    del hashes
    built = _Index(words, _telling(terms, sizes, toxic) * _rarity(rows, words), ids, toxic, sizes, terms, counts)
    base, index = built.base, rows.sparkSession.sparkContext.broadcast(built)
    del built, terms, counts

    def vote(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [x for x, _ in index.value.votes(batch["id"].to_numpy(), batch["text"].tolist())]
            yield pd.DataFrame({"vote": found, "toxic": batch["toxic"]})

    seen = examples.mapInPandas(vote, "vote double, toxic bigint").toPandas()
    curve = _calibration(seen["vote"].to_numpy(), seen["toxic"].to_numpy(), base)

    @F.pandas_udf("score double, evidence array<bigint>")
    def score(ids: pd.Series, texts: pd.Series) -> pd.DataFrame:
        found = list(index.value.votes(ids.to_numpy(), texts.tolist()))
        rates = np.interp([x for x, _ in found], *curve)
        return pd.DataFrame({"score": [float(rate) if near else base for rate, (_, near) in zip(rates, found)], "evidence": [x for _, x in found]})

    scored = rows.select("document", score(F.coalesce("id", F.lit(-1 << 63)), "text").alias("found"))
    return scored.select("document", "found.score", (F.col("found.score") >= 0.5).cast("int").alias("predicted"), "found.evidence")
