"""Byte-pair encoding of very many words at once, by their merges.

Words of equal length lie in one table, a symbol in each column. In one step every word of
the table makes its next merge, the first in rank and then in place, and joins the words
that are one symbol shorter.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from deskpulse.llm.bpe_table import BpeTable
from deskpulse.llm.bpe_trie import TextEncoder, encode_words

#: Longer words are encoded one by one, since a step makes just one merge.
MOST_LETTERS = 64
#: Words encoded together.
STEP_WORDS = 1 << 15
#: Slots of the table that tells most pairs without a merge from those with one.
_SLOTS_LOG2 = 20
_NONE = np.iinfo(np.int32).max
#: White space, or what Python takes for it, beyond the six ASCII characters.
_ODD_SPACE = re.compile("[\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]")
#: Chunks are in lower case, so this letter can stand before special strings.
_SPECIAL = "S"


class Merges:
    """The merges of a vocabulary as arrays."""

    def __init__(self, table: BpeTable):
        ranks, left, right, wholes = np.array(table.merges(), np.int64).reshape(-1, 4).T
        self._wholes = np.zeros(int(ranks.max(initial=0)) + 1, np.int32)
        self._wholes[ranks] = wholes
        # A last key that no pair has stands for all pairs without a merge.
        keys = np.append(self._key(left, right), np.uint64((1 << 64) - 1))
        order = np.argsort(keys)
        self._keys, self._ranks = keys[order], np.append(ranks, _NONE).astype(np.int32)[order]
        # Where pairs share a slot, it says so, and the sorted keys are searched.
        slots = self._slot(self._keys[:-1])
        self._places = np.full(1 << _SLOTS_LOG2, len(slots), np.int32)
        self._places[slots] = np.arange(len(slots))
        self._places[np.bincount(slots, minlength=1 << _SLOTS_LOG2) > 1] = -1
        self._inner, self._final = (np.array([tokens.get(chr(b), -1) for b in range(256)], np.int32) for tokens in (table.inner, table.final))

    @staticmethod
    def _key(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return left.astype(np.uint64) << np.uint64(32) | right.astype(np.uint64)

    @staticmethod
    def _slot(keys: np.ndarray) -> np.ndarray:
        return ((keys ^ keys >> np.uint64(17)) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - _SLOTS_LOG2)).astype(np.int64)

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair's merge, or _NONE."""
        keys = self._key(left, right)
        at = self._places[self._slot(keys)]
        shared = at < 0
        if shared.any():
            at[shared] = np.searchsorted(self._keys, keys[shared])
        return np.where(self._keys[at] == keys, self._ranks[at], np.int32(_NONE))

    def encode(self, words: list[str]) -> Iterator[tuple[list[str], np.ndarray]]:
        """Words (bytes as latin-1 text, none empty) with their tokens, those with equally many together."""
        words = sorted(words, key=len)
        sizes = np.array(list(map(len, words)))
        letters = np.frombuffer("".join(words).encode("latin-1"), np.uint8)
        ends = np.cumsum(sizes)
        names = np.zeros(0, np.int64)
        tokens, ranks = np.zeros((0, int(sizes[-1])), np.int32), np.zeros((0, int(sizes[-1]) - 1), np.int32)
        for size in range(int(sizes[-1]), 0, -1):
            low, high = np.searchsorted(sizes, (size, size + 1))
            if low < high:
                block = letters[ends[low] - size : ends[high - 1]].reshape(-1, size)
                new = self._inner[block]
                new[:, -1] = self._final[block[:, -1]]
                if (new < 0).any():
                    raise ValueError(f"the vocabulary cannot encode {words[low + int(np.argmax((new < 0).any(axis=1)))]!r}")
                names, tokens = np.concatenate([names, np.arange(low, high)]), np.concatenate([tokens, new])
                ranks = np.concatenate([ranks, self._rank(new[:, :-1].ravel(), new[:, 1:].ravel()).reshape(len(new), size - 1)])
            if size == 1:
                break
            row = np.arange(len(names))
            place = ranks.argmin(axis=1)
            least = ranks[row, place]
            done = least == _NONE
            if done.any():
                yield [words[k] for k in names[done].tolist()], tokens[done]
                names, tokens, ranks, place, least = (x[~done] for x in (names, tokens, ranks, place, least))
                row = row[: len(names)]
            # The merged pair's left symbol becomes the whole, the right one goes, and the pairs around it are new.
            tokens[row, place] = self._wholes[least]
            kept = np.ones(tokens.shape, bool)
            kept[row, place + 1] = False
            tokens = tokens[kept].reshape(len(names), size - 1)
            kept = np.ones(ranks.shape, bool)
            kept[row, place] = False
            ranks = ranks[kept].reshape(len(names), size - 2)
            for left in (place - 1, place):
                inside = np.flatnonzero((left >= 0) & (left < size - 2))
                at = left[inside]
                ranks[inside, at] = self._rank(tokens[inside, at], tokens[inside, at + 1])
        if len(names):
            yield [words[k] for k in names.tolist()], tokens


class PackedEncoder(TextEncoder):
    """Encodes whole texts to arrays of ``dtype``, the smallest that holds every id."""

    # Words are cheap to encode again here, so fewer are held.
    remembered_words, step_chars = 200_000, 2_000_000

    def __init__(self, path: str):
        super().__init__(path, lambda ids: np.array(ids, dtype).tobytes(), b"".join)
        self.dtype = dtype = np.dtype("u2" if max(self.table.names) < 1 << 16 else "u4")
        self._merges = Merges(self.table)

    def _encoded(self, words: Iterable[str]) -> Iterator[tuple[str, bytes]]:
        words = list(words)
        yield from super()._encoded(x for x in words if len(x) > MOST_LETTERS)
        words = [x for x in words if len(x) <= MOST_LETTERS]
        for at in range(0, len(words), STEP_WORDS):
            for found, tokens in self._merges.encode(words[at : at + STEP_WORDS]):
                rows = np.ascontiguousarray(tokens.astype(self.dtype)).view(f"V{self.dtype.itemsize * tokens.shape[1]}")
                yield from zip(found, rows.ravel().tolist())

    def _spaced(self, text: str | None) -> str:
        """The text's chunks with ASCII white space between them."""
        text = text or ""
        if _ODD_SPACE.search(text) or any(x in text for x in self.table.specials):
            return " ".join(_SPECIAL + x[1:] if x[0] == " " else x for x in self.chunks(text))
        return self._lowered(text)

    def ids(self, texts: Iterable[str | None]) -> Iterator[np.ndarray]:
        """The token ids of each text."""
        held, size = [], 0
        for text in texts:
            held.append(self._spaced(text))
            size += len(held[-1])
            if size >= self.step_chars:
                yield from self._ids(held)
                held, size = [], 0
        if held:
            yield from self._ids(held)

    def _ids(self, texts: list[str]) -> Iterator[np.ndarray]:
        split = pc.ascii_split_whitespace(pa.array(texts, pa.string()))
        found = split.flatten().dictionary_encode()
        # White space at a text's end leaves an empty chunk.
        chunks = [" " + x[1:] if x[:1] == _SPECIAL else x for x in found.dictionary.to_numpy(zero_copy_only=False).tolist()]
        self._meet({x for x in chunks if x})
        rendered = [self._known[x] if x else b"" for x in chunks]
        tokens = np.frombuffer(b"".join(rendered), self.dtype)
        sizes = np.array(list(map(len, rendered)), np.int64) // self.dtype.itemsize
        which = found.indices.to_numpy()
        counts = sizes[which]
        ends = np.cumsum(counts)
        ids = tokens[np.arange(ends[-1]) + np.repeat((np.cumsum(sizes) - sizes)[which] - ends + counts, counts)]
        borders = np.append(0, ends)[split.offsets.to_numpy()].tolist()
        return (ids[a:b] for a, b in zip(borders, borders[1:]))


class SentEncoder:
    """Names a vocabulary file; as a broadcast value it gives each worker process one encoder.

    The encoder keeps its known words from task to task. Spark drops it with the broadcast
    when the process gets a task of another step, which then has the memory for itself.
    """

    def __init__(self, path: str):
        self._path = path

    @cached_property
    def encoder(self) -> PackedEncoder:
        return PackedEncoder(self._path)
