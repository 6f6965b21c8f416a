"""Fixed-length training sequences of whole documents, each followed by the ones most like it.

Documents are laid in one order in which those that share telling tokens lie close together.
Consecutive stretches of that order are the shards of the index: each has posting lists with
BM25 weights, which return a seed's unused neighbours until its window is full. So the work
grows with the documents, not with their square.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from deskpulse.llm.bpe_merges import SentEncoder
from deskpulse.session import materialize

#: Documents of one shard of the index, and tokens after which it ends earlier.
SHARD_DOCUMENTS = 2_048
SHARD_TOKENS = 1 << 20
#: Pieces handed on together hold about so many tokens.
STEP_TOKENS = 1 << 19
#: Telling tokens that place a document in the common order.
MARKS = 4
#: The usual BM25 settings for term saturation and document length.
K1, B = 1.2, 0.75


class _Weights:
    """BM25 weights by the document frequencies and the mean length of all documents."""

    def __init__(self, frequency: np.ndarray, documents: int, tokens: int):
        self.idf = np.log1p((documents - frequency + 0.5) / (frequency + 0.5))
        self.mean = tokens / max(1, documents)
        # Each row ranks all tokens by chance, rare ones first more often. A token that only one document has can't join it to others.
        chance = np.random.default_rng(0).exponential(size=(MARKS, len(frequency)))
        self.ranked = np.argsort(np.where(frequency > 1, chance / self.idf, np.inf), axis=1, kind="stable")
        places = np.broadcast_to(np.arange(len(frequency), dtype=np.min_scalar_type(len(frequency))), self.ranked.shape)
        self.places = np.empty_like(places)
        np.put_along_axis(self.places, self.ranked, places, axis=1)

    def of(self, tokens: np.ndarray, counts: np.ndarray, lengths) -> np.ndarray:
        """What each token adds to the score of a document of that length."""
        return self.idf[tokens] * counts * (K1 + 1) / (counts + K1 * (1 - B + B * lengths / self.mean))

    def marks(self, documents: list[np.ndarray]) -> list[bytes]:
        """Each document's first token in each ranking; the more telling tokens two documents share, the likelier these are equal."""
        tokens = np.concatenate(documents)
        starts = np.cumsum([0, *map(len, documents[:-1])])
        marks = [ranked[np.minimum.reduceat(places[tokens], starts)] for ranked, places in zip(self.ranked, self.places)]
        return [x.tobytes() for x in np.stack(marks, axis=1).astype(">u4")]


class _Bm25:
    """Inverted index of a shard: posting lists by token, with BM25 weights."""

    def __init__(self, documents: list[np.ndarray], weights: _Weights):
        n, lengths = len(documents), np.array([len(x) for x in documents])
        keys = np.concatenate(documents).astype(np.int64) * n + np.repeat(np.arange(n), lengths)
        keys, counts = np.unique(keys, return_counts=True)
        token, self.documents = np.divmod(keys, n)
        self.weights = weights.of(token, counts, lengths[self.documents])
        self.starts = np.flatnonzero(np.diff(token, prepend=-1))
        self.sizes = np.diff(np.append(self.starts, len(keys)))
        # The lists that each document's own tokens name, document by document.
        order = np.argsort(self.documents, kind="stable")
        self.lists = np.repeat(np.arange(len(self.starts)), self.sizes)[order]
        self.ends = np.cumsum(np.bincount(self.documents, minlength=n))
        self.size = n

    def scores(self, seed: int) -> np.ndarray:
        """BM25 score of every document of the shard, with the whole seed as the query."""
        lists = self.lists[self.ends[seed - 1] if seed else 0 : self.ends[seed]]
        sizes = self.sizes[lists]
        ends = np.cumsum(sizes)
        places = np.arange(ends[-1]) + np.repeat(self.starts[lists] - ends + sizes, sizes)
        return np.bincount(self.documents[places], self.weights[places], self.size)

    def keep(self, documents: np.ndarray) -> None:
        """Take all others out of the posting lists; they score 0 from now on."""
        kept = documents[self.documents]
        before = np.append(0, np.cumsum(kept))
        self.starts, self.sizes = before[self.starts], before[self.starts + self.sizes] - before[self.starts]
        self.documents, self.weights = self.documents[kept], self.weights[kept]


def _order(documents: list[np.ndarray], length: int, filled: int, weights: _Weights) -> list[int]:
    """An order of the documents in which every window is filled with neighbours of the one it begins with.

    ``filled`` tokens already stand in the window that the first document enters.
    """
    index, unused = _Bm25(documents, weights), np.ones(len(documents), bool)
    order, following, listed = [], iter(()), len(documents)
    for seed in range(len(documents)):
        current = seed if unused[seed] else None
        while current is not None:
            unused[current] = False
            order.append(current)
            window = filled // length
            filled += len(documents[current])
            if filled // length != window or len(order) == 1:
                # This document begins or enters a new window, so its neighbours fill it.
                if 8 * (len(documents) - len(order)) < 7 * listed:
                    index.keep(unused)
                    listed = len(documents) - len(order)
                scores = index.scores(current)
                ranked = np.flatnonzero(unused & (scores > 0))
                following = iter(ranked[np.argsort(-scores[ranked], kind="stable")].tolist())
            current = next((x for x in following if unused[x]), None)
    return order


def _tokens(rows: pd.DataFrame) -> list[np.ndarray]:
    """Each row's token ids, in integers of the width they were written with."""
    return [np.frombuffer(x, f"u{len(x) // n}") for x, n in zip(rows["ids"], rows["tokens"])]


def _weights(encoded: DataFrame, documents: int, tokens: int) -> _Weights:
    def frequencies(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = np.zeros(0, np.int64)
        for batch in batches:
            found = np.bincount(np.concatenate([np.unique(x) for x in _tokens(batch)]), minlength=len(seen))
            found[: len(seen)] += seen
            seen = found
        yield pd.DataFrame({"token": np.flatnonzero(seen), "n": seen[seen > 0]})

    found = encoded.select("ids", "tokens").mapInPandas(frequencies, "token bigint, n bigint").groupBy("token").agg(F.sum("n").alias("n")).toPandas()
    frequency = np.zeros(int(found["token"].max()) + 1 if len(found) else 1, np.int64)
    frequency[found["token"]] = found["n"]
    return _Weights(frequency, documents, tokens)


def pack_documents(documents: DataFrame, vocabulary: str, length: int = 2048, end_id: int = 1, id_column: str = "doc_id",
                   text_column: str = "text", with_ids: bool = False) -> DataFrame:
    """Pieces of documents laid gapless into sequences of ``length`` tokens.

    Each row has the document's id, ``start`` and ``length`` of the piece in it, ``ids_crc32``,
    ``doc_tokens``, ``sequence_id`` and the piece's ``offset`` there; ``with_ids`` adds the
    ids themselves. Every document ends with ``end_id``, so a null or empty text is one token
    long. A document is cut where a sequence is full and goes on in the next. Repeated rows
    are packed like any other; other columns are not carried.

    A seed is followed by its unused neighbours, best BM25 score first, until a sequence is
    full. Frequencies and lengths count all documents. Neighbours come from the seed's shard,
    which holds the documents that share most of its telling tokens. Only the last sequence
    of a partition can be short.
    """
    source = documents.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    id_type = source.schema["id"].dataType
    most_documents, most_tokens = SHARD_DOCUMENTS, SHARD_TOKENS
    sent = documents.sparkSession.sparkContext.broadcast(SentEncoder(vocabulary))

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = sent.value.encoder
        end = np.array([end_id], encoder.dtype).tobytes()
        for batch in batches:
            found = [x.tobytes() + end for x in encoder.ids(batch["text"])]
            yield pd.DataFrame({"id": batch["id"], "ids": found, "tokens": [len(x) // len(end) for x in found]})

    schema = T.StructType([T.StructField(id_column, id_type), *(T.StructField(x, T.LongType()) for x in ("start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"))])
    if with_ids:
        schema = schema.add("ids", T.ArrayType(T.IntegerType()))

    encoded = source.mapInPandas(encode, T.StructType([T.StructField("id", id_type), T.StructField("ids", T.BinaryType()), T.StructField("tokens", T.LongType())]))
    encoded = materialize(encoded.select(F.monotonically_increasing_id().alias("key"), "*"), "packing-tokens")
    count, tokens = encoded.agg(F.count("*"), F.coalesce(F.sum("tokens"), F.lit(0))).first()
    weights = encoded.sparkSession.sparkContext.broadcast(_weights(encoded, count, tokens))

    def mark(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(marks=weights.value.marks(_tokens(batch)) if len(batch) else [])

    def shards(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[list, list[np.ndarray]]]:
        ids, held, size = [], [], 0
        for batch in batches:
            for name, document in zip(batch["id"].tolist(), _tokens(batch)):
                ids.append(name)
                held.append(document)
                size += len(document)
                if len(held) == most_documents or size >= most_tokens:
                    yield ids, held
                    ids, held, size = [], [], 0
        if held:
            yield ids, held

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        at, rows, size = 0, [], 0
        first = TaskContext.get().partitionId() << 32
        for ids, held in shards(batches):
            for k in _order(held, length, at, weights.value):
                document, start = held[k], 0
                while start < len(document):
                    piece = document[start : start + length - at % length]
                    row = ids[k], start, len(piece), zlib.crc32(piece.astype("<u4").tobytes()), len(document), first + at // length, at % length
                    rows.append((*row, piece.astype(np.int32)) if with_ids else row)
                    start, at, size = start + len(piece), at + len(piece), size + len(piece)
                    if size >= STEP_TOKENS:
                        yield pd.DataFrame(rows, columns=schema.names)
                        rows, size = [], 0
        yield pd.DataFrame(rows, columns=schema.names)

    # Marks are cheap to make again, so the tokens are not written a second time with them.
    marked = encoded.mapInPandas(mark, T.StructType([*encoded.schema.fields, T.StructField("marks", T.BinaryType())]))
    return marked.repartitionByRange("marks", "key").sortWithinPartitions("marks", "key").select("id", "ids", "tokens").mapInPandas(pack, schema)
