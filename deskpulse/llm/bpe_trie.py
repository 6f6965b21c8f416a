"""Byte-pair encoding and decoding of whole texts by a walk over a trie of their distinct words.

The last token of a word's encoding is fixed by the word's prefixes: it is the one
token that ends there and may follow the last token of the prefix before it. Words
that begin alike share these last-token states, so each shared prefix is encoded once.
"""

from __future__ import annotations

import hashlib
import re
import unicodedata
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from deskpulse.llm.bpe_table import BpeTable

#: When a worker process has met this many words, it forgets those not met since the last time it had.
REMEMBERED_WORDS = 400_000
#: Characters of text whose distinct words form one trie; a longer text is one step.
STEP_CHARS = 4_000_000

_SPACE = regex.compile(r"\p{White_Space}+")
#: A single mark that closes a word is a piece of its own; set apart early, it leaves fewer distinct chunks.
_CLOSING_MARK = re.compile(r"[.,](?<=[^\W_].)(?=\s)")
_CONTROL_SPACE = regex.compile(r"[\x1c-\x1f]")
_PIECE = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+")


def encode_words(words: Iterable[str], table: BpeTable) -> Iterator[tuple[str, list[int]]]:
    """Each word (bytes as latin-1 text) with its token ids, by one depth-first walk over their trie.

    In sorted order the words are the trie's branches from left to right; ``last`` and
    ``start`` hold the state of every node on the path to the current word: its last
    token and the depth at which that token begins.
    """
    inner, final, longest, neighbours = table.inner.get, table.final.get, table.longest, table.neighbours
    last: list[int] = [-1]
    start: list[int] = [0]
    before = ""
    for word in sorted(words):
        size = len(word)
        shared, most = 0, min(len(last), size) - 1
        while shared < most and word[shared] == before[shared]:
            shared += 1
        del last[shared + 1 :], start[shared + 1 :]
        for end in range(shared + 1, size + 1):
            tokens = inner if end < size else final
            for begin in range(end - longest if end > longest else 0, end):
                token = tokens(word[begin:end])
                if token is not None and (not begin or neighbours((last[begin], token))):
                    break
            else:
                raise ValueError(f"the vocabulary cannot encode {word[:end]!r}")
            if end < size:
                last.append(token)
                start.append(begin)
        ids = [token]
        while begin:
            ids.append(last[begin])
            begin = start[begin]
        ids.reverse()
        yield word, ids
        before = word


class TextEncoder:
    """Encodes whole texts with a lower-casing, end-of-word vocabulary.

    ``render`` turns a word's token ids into what the caller joins (text, bytes), and
    ``join`` puts the renderings of a chunk's words together; a text's special strings
    stand for their own tokens, and white space is dropped.
    """

    remembered_words, step_chars = REMEMBERED_WORDS, STEP_CHARS

    def __init__(self, path: str, render: Callable[[list[int]], object], join: Callable[[list], object]):
        self.table, self._render, self._join = BpeTable(path), render, join
        self._special = regex.compile("(" + "|".join(map(regex.escape, self.table.specials)) + ")") if self.table.specials else None
        self._known: dict[str, object] = {}
        self._older: dict[str, object] = {}

    def _lowered(self, text: str) -> str:
        if not text.isascii():
            # Letters are lowered one by one: a final sigma is no special case.
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
        return _CLOSING_MARK.sub(r" \g<0>", text.lower())

    def _chunks(self, text: str) -> list[str]:
        text = self._lowered(text)
        return [x for x in _SPACE.split(text) if x] if _CONTROL_SPACE.search(text) else text.split()

    def chunks(self, text: str | None) -> list[str]:
        """The text's parts between white space in lower case; special strings apart, after a space that tells them from others."""
        text = text or ""
        if self._special and any(x in text for x in self.table.specials):
            parts = self._special.split(text)
            return [x for part in parts for x in ([" " + part] if part in self.table.specials else self._chunks(part))]
        return self._chunks(text)

    def _encoded(self, words: Iterable[str]) -> Iterator[tuple[str, object]]:
        """Each word (bytes as latin-1 text) with its rendered encoding, in any order."""
        return ((word, self._render(ids)) for word, ids in encode_words(words, self.table))

    def _learn(self, chunks: set[str]) -> None:
        """Make all these chunks known, encoding each word that is in none of the known ones once."""
        known, older = self._known, self._older
        again = older.keys() & chunks
        known.update(zip(again, map(older.__getitem__, again)))
        chunks = chunks - again
        plain = {x for x in chunks if x.isascii() and x.isalpha()}
        compound, words = {}, dict(zip(plain, plain))
        for chunk in chunks - plain:
            if chunk[0] == " ":
                known[chunk] = self._render([self.table.specials[chunk[1:]]])
                continue
            if chunk.isalpha():
                pieces = (chunk,)
            else:
                pieces = compound[chunk] = (chunk[:-1], chunk[-1]) if chunk[:-1].isalpha() else _PIECE.findall(chunk)
            for piece in pieces:
                if piece in older:
                    known[piece] = older[piece]
                elif piece not in known:
                    words[piece if piece.isascii() else piece.encode("utf-8", "surrogatepass").decode("latin-1")] = piece
        for word, rendered in self._encoded(words):
            known[words[word]] = rendered
        for chunk, pieces in compound.items():
            if len(pieces) > 1:
                known[chunk] = self._join([known[x] for x in pieces])

    def _meet(self, chunks: set[str]) -> None:
        """Make sure that all these chunks are known."""
        new = chunks - self._known.keys()
        if new and len(self._known) + len(new) > self.remembered_words:
            self._known, self._older, new = {}, self._known, chunks
        self._learn(new)

    def encode(self, texts: Iterable[str | None]) -> Iterator[list]:
        """For each text in order, the rendered encodings of its chunks."""
        held, size = [], 0

        def encoded() -> Iterator[list]:
            self._meet(set().union(*held))
            for chunks in held:
                yield list(map(self._known.__getitem__, chunks))

        for text in texts:
            held.append(self.chunks(text))
            size += len(text or "")
            if size >= self.step_chars:
                yield from encoded()
                held, size = [], 0
        if held:
            yield from encoded()


@lru_cache(1)
def text_encoder(path: str) -> TextEncoder:
    """This process's encoder for a vocabulary file, kept with its known words from task to task.

    Chunks come as pairs of their decimal ids and their decoded tokens, both joined by spaces.
    """
    encoder = TextEncoder(path, lambda ids: (" ".join(map(str, ids)), " ".join(map(encoder.table.names.__getitem__, ids))),
                          lambda parts: tuple(map(" ".join, zip(*parts))))
    return encoder


def encode_documents(documents: DataFrame, vocabulary: str, id_column: str = "doc_id", text_column: str = "text",
                     digests: bool = False) -> DataFrame:
    """One row per document: its id, ``n_tokens``, and ``ids`` with ``decoded`` text, or their SHA-256.

    A null or empty text has no tokens and decodes to an empty text; repeated rows give
    repeated results; other columns are not carried. Decoding writes every token as the
    vocabulary spells it, separated by spaces. With ``digests`` the two long columns are
    replaced by ``ids_sha256`` (of the decimal ids joined by spaces) and ``decoded_sha256``,
    so that texts never travel back from the Python workers.
    """
    source = documents.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    id_type = source.schema["id"].dataType
    if digests:
        more = [T.StructField("ids_sha256", T.StringType()), T.StructField("decoded_sha256", T.StringType())]
    else:
        more = [T.StructField("ids", T.ArrayType(T.IntegerType())), T.StructField("decoded", T.StringType())]
    schema = T.StructType([T.StructField(id_column, id_type), T.StructField("n_tokens", T.LongType()), *more])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = text_encoder(vocabulary)
        for batch in batches:
            rows = []
            for chunks in encoder.encode(batch["text"]):
                ids, decoded = map(" ".join, zip(*chunks)) if chunks else ("", "")
                count = ids.count(" ") + 1 if ids else 0
                if digests:
                    rows.append((count, hashlib.sha256(ids.encode()).hexdigest(), hashlib.sha256(decoded.encode()).hexdigest()))
                else:
                    rows.append((count, [int(i) for i in ids.split()], decoded))
            out = pd.DataFrame(rows, columns=schema.names[1:])
            out.insert(0, id_column, batch["id"].to_numpy())
            yield out

    return source.mapInPandas(run, schema)
