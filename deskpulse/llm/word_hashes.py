"""64-bit hashes of words and word shingles, computed for many texts at once.

Words are maximal runs of characters other than the six ASCII white-space
characters, with A-Z lower-cased; every other character stays as it is.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np

SHINGLE_WORDS = 5
#: Bytes of text hashed in one vectorised step; a longer text is a step of its own.
STEP_BYTES = 1 << 18

_ODD = np.uint64(0x9E3779B97F4A7C15)
_SHINGLE_FACTORS = [np.uint64((2 * k + 1) * 0x9E3779B97F4A7C15 % (1 << 64)) for k in range(1, SHINGLE_WORDS + 1)]


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def normalized(text: str | None) -> bytes:
    """The text's words in UTF-8, lower-cased and joined by single spaces."""
    return b" ".join((text or "").encode("utf-8", "surrogatepass").lower().split())


def _hash_words(joined: bytes) -> np.ndarray:
    """One hash per space-separated word of ``joined``, which has single spaces only."""
    letters = np.frombuffer(joined, np.uint8)
    spaces = np.flatnonzero(letters == 32)
    starts = np.concatenate(([0], spaces + 1))
    lengths = np.diff(np.concatenate((starts, [len(letters) + 1])))
    place = np.arange(len(letters) + 1) - np.repeat(starts, lengths)
    powers = np.cumprod(np.full(int(lengths.max()), _ODD, np.uint64))
    terms = np.append(letters, np.uint8(32)).astype(np.uint64) * powers[place]
    return mix(np.add.reduceat(terms, starts))


def word_hashes(texts: Sequence[str | None], words: Callable[[str | None], bytes] = normalized) -> Iterator[tuple[int, np.ndarray]]:
    """Yield (position in ``texts``, hashes of its words in order); no words give an empty array.

    ``words`` turns a text into its words, joined by single spaces.
    """
    held: list[bytes] = []
    first, size = 0, 0

    def hashed() -> Iterator[tuple[int, np.ndarray]]:
        counts = [x.count(b" ") + 1 if x else 0 for x in held]
        joined = b" ".join(x for x in held if x)
        hashes = _hash_words(joined) if joined else np.empty(0, np.uint64)
        end = 0
        for k, count in enumerate(counts):
            yield first + k, hashes[end : end + count]
            end += count

    for k, text in enumerate(texts):
        held.append(words(text))
        size += len(held[-1])
        if size >= STEP_BYTES:
            yield from hashed()
            held, first, size = [], k + 1, 0
    if held:
        yield from hashed()


def shingles(words: np.ndarray, length: int = SHINGLE_WORDS) -> np.ndarray:
    """Hashes of all runs of ``length`` words, in order; fewer words make one shingle, none make none."""
    if not len(words):
        return words
    length = min(length, len(words))
    last = len(words) - length + 1
    total = np.full(last, length, np.uint64)
    for k in range(length):
        total += words[k : k + last] * _SHINGLE_FACTORS[k]
    return mix(total)


def shingle_sets(texts: Sequence[str | None]) -> Iterator[tuple[int, np.ndarray]]:
    """Yield (position, sorted distinct five-word shingles) for every text."""
    for k, words in word_hashes(texts):
        yield k, np.unique(shingles(words))
