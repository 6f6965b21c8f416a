"""Token counts of whole texts from a byte-pair vocabulary compiled to a finite-state transducer.

Each transition of the transducer carries the number of tokens that the encoding gains
or loses with the letter read, so counting a text adds up numbers and builds no tokens.
Long texts are cut into chunks at any place; each chunk gives a map that says what it
does between an unknown beginning and end, and a scan composes neighbouring maps.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from deskpulse.llm.bpe_table import BpeTable

#: Transitions a worker process keeps; beyond this it compiles them anew when needed.
REMEMBERED_STATES = 200_000
#: When a worker process has met this many words, it forgets those not met since the last time it had.
REMEMBERED_WORDS = 500_000
CHUNK_CHARS = 1 << 16

_PIECE = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+|\p{White_Space}+(?![^\p{White_Space}])|\p{White_Space}+""")
#: A space before anything but white space always begins a piece, whatever stands around it.
_CUT = regex.compile(r" (?=[^\p{White_Space}])")
_LOOSE_SPACE = regex.compile(r" (?:[\s\x1c-\x1f]|\Z)")


class Transducer:
    """Counts the tokens of pieces of text; states are compiled when first reached.

    A state holds, for every place from which a token may still run on past the letters
    read, the letters since then, the last token before it, and how many fewer tokens end
    there. That is all the rest of a piece can depend on.
    """

    def __init__(self, table: BpeTable):
        self._table = table
        self._begun = {token[:k] for token in table.inner for k in range(1, len(token))}
        self._clear()

    def _clear(self) -> None:
        self._numbers: dict[tuple, int] = {(("", -1, 0),): 0}
        self._states: list[tuple] = [(("", -1, 0),)]
        self._steps: list[dict[str, tuple[int, int]]] = [{}]

    def _compile(self, state: int, letter: str) -> tuple[int, int]:
        inner, neighbours = self._table.inner, self._table.neighbours
        live = self._states[state]
        for letters, last, fewer in live:
            token = inner.get(letters + letter)
            if token is not None and (last < 0 or neighbours((last, token))):
                gained = fewer + 1
                break
        else:
            raise ValueError(f"the vocabulary cannot encode {letter!r}")
        after = tuple((x + letter, last, fewer - gained) for x, last, fewer in live if x + letter in self._begun) + (("", token, 0),)
        number = self._numbers.setdefault(after, len(self._states))
        if number == len(self._states):
            self._states.append(after)
            self._steps.append({})
        self._steps[state][letter] = step = number, gained
        return step

    def count(self, piece: str) -> int:
        """Tokens of one piece, given as its bytes in latin-1."""
        if len(self._states) > REMEMBERED_STATES:
            self._clear()
        steps, state, total = self._steps, 0, 0
        for letter in piece:
            step = steps[state].get(letter) or self._compile(state, letter)
            state = step[0]
            total += step[1]
        return total


class ChunkMap(NamedTuple):
    """What a chunk adds: text before its first sure border, tokens between, text after the last one.

    ``tail`` is None when the chunk has no sure border; then ``head`` is all of it.
    """

    head: str
    tokens: int
    tail: str | None


class TokenCounter:
    def __init__(self, path: str):
        self.table = BpeTable(path)
        self._transducer = Transducer(self.table)
        self._known: dict[str, int] = {}
        self._older: dict[str, int] = {}
        self._special = regex.compile("|".join(map(regex.escape, self.table.specials))) if self.table.specials else None

    def _count(self, word: str) -> int:
        """Tokens of text between two sure borders."""
        total = self._known.get(word)
        if total is None:
            total = self._older.get(word)
            if total is None:
                if word[1:-1].isalpha() and word[0] == " " and word[-1] in ".,;:!?":
                    # The mark is a piece of its own, and the word before it is often known.
                    total = self._count(word[:-1]) + self._transducer.count(word[-1])
                else:
                    total = sum(self._transducer.count(x if x.isascii() else x.encode("utf-8", "surrogatepass").decode("latin-1")) for x in _PIECE.findall(word))
            if len(self._known) >= REMEMBERED_WORDS:
                self._known, self._older = {}, self._known
            self._known[word] = total
        return total

    def _words(self, text: str) -> list[str]:
        """The text cut at its sure borders."""
        first, *more = _CUT.split(text) if _LOOSE_SPACE.search(text) else text.split(" ")
        return [first, *[" " + x for x in more]]

    def _total(self, words: list[str]) -> int:
        known, total = self._known, 0
        for word in words:
            found = known.get(word)
            if found is None:
                found, known = self._count(word), self._known
            total += found
        return total

    def chunk_map(self, chunk: str) -> ChunkMap:
        head, *rest = self._words(chunk)
        tail = rest.pop() if rest else None
        return ChunkMap(head, self._total(rest), tail)

    def compose(self, left: ChunkMap, right: ChunkMap) -> ChunkMap:
        """The map of two neighbouring chunks; associative, so any order of pairing gives the same."""
        seam = self._words((left.head if left.tail is None else left.tail) + right.head)
        head = seam.pop(0) if left.tail is None else left.head
        tail = right.tail if right.tail is not None else seam.pop() if seam else None
        return ChunkMap(head, left.tokens + self._total(seam) + right.tokens, tail)

    def count(self, text: str | None) -> int:
        """Tokens of a whole text; special strings count as their one token."""
        text = text or ""
        if self._special and any(x in text for x in self.table.specials):
            parts = self._special.split(text)
            return len(parts) - 1 + sum(map(self._count_plain, parts))
        return self._count_plain(text)

    def _count_plain(self, text: str) -> int:
        if len(text) <= CHUNK_CHARS:
            return self._total(self._words(text))
        maps = [self.chunk_map(text[k : k + CHUNK_CHARS]) for k in range(0, len(text), CHUNK_CHARS)]
        while len(maps) > 1:
            pairs = [self.compose(*maps[k : k + 2]) for k in range(0, len(maps) - 1, 2)]
            maps = pairs + maps[len(pairs) * 2 :]
        return self._total([maps[0].head, maps[0].tail or ""]) + maps[0].tokens


@lru_cache(1)
def token_counter(path: str) -> TokenCounter:
    """This process's counter for a vocabulary file, kept with its states from task to task."""
    return TokenCounter(path)


def count_tokens(documents: DataFrame, vocabulary: str, limit: int = 512, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """One row per document: its id, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (n_tokens > limit).

    A null or empty text has no bytes and no tokens; repeated rows give repeated results;
    other columns are not carried.
    """
    source = documents.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    schema = T.StructType([T.StructField(id_column, source.schema["id"].dataType), T.StructField("n_bytes", T.LongType()),
                           T.StructField("n_tokens", T.LongType()), T.StructField("over_limit", T.BooleanType())])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counter = token_counter(vocabulary)
        for batch in batches:
            tokens = pd.Series([counter.count(x) for x in batch["text"]], dtype="int64")
            sizes = [len((x or "").encode("utf-8", "surrogatepass")) for x in batch["text"]]
            yield pd.DataFrame({id_column: batch["id"].to_numpy(), "n_bytes": sizes, "n_tokens": tokens, "over_limit": tokens > limit})

    return source.mapInPandas(run, schema)
