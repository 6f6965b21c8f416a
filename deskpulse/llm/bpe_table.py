"""A byte-pair vocabulary file as lookup tables, with the test that decides which tokens may be neighbours."""

from __future__ import annotations

import json
import math

#: Pairs of tokens whose answer is remembered; beyond this they are worked out anew.
REMEMBERED_PAIRS = 500_000


class _Neighbours(dict):
    """Whether the two tokens of a key may follow each other, worked out when first asked."""

    def __init__(self, meets):
        super().__init__()
        self._meets = meets

    def __missing__(self, pair: tuple[int, int]) -> bool:
        if len(self) >= REMEMBERED_PAIRS:
            self.clear()
        answer = self[pair] = not self._meets(*pair, math.inf)
        return answer


def byte_letters() -> dict[str, int]:
    """The printable letter that byte-level vocabularies write for each byte."""
    kept = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in kept]
    return {chr(b): b for b in kept} | {chr(256 + k): b for k, b in enumerate(rest)}


class BpeTable:
    """Tokens by their bytes (held as latin-1 text), for word-inner and word-final places.

    ``neighbours((a, b))`` says whether encoding the text of a followed by that of b gives
    exactly these two tokens. A sequence of tokens is the encoding of its text exactly
    when all its neighbours pass, so encodings can be built from left to right.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        self.names: dict[int, str] = {i: t for t, i in model["vocab"].items()}
        self.specials: dict[str, int] = {x["content"]: x["id"] for x in spec["added_tokens"] if x["special"]}
        self.names.update({i: t for t, i in self.specials.items()})
        suffix = model.get("end_of_word_suffix") or ""
        self._rank: dict[tuple[int, int], int] = {}
        self._parts: dict[int, tuple[int, int]] = {}
        self._born: dict[int, int] = {}
        self._wholes: list[int] = []
        for rank, merge in enumerate(model["merges"]):
            left, right = merge if isinstance(merge, list) else merge.split(" ")
            pair = model["vocab"][left], model["vocab"][right]
            whole = model["vocab"][left + right]
            self._rank[pair] = rank
            self._wholes.append(whole)
            if whole not in self._parts:
                self._parts[whole], self._born[whole] = pair, rank
        self.neighbours = _Neighbours(self._meets).__getitem__

        bytes_of = {ord(c): chr(b) for c, b in byte_letters().items()}
        self.inner: dict[str, int] = {}
        self.final: dict[str, int] = {} if suffix else self.inner
        reached: dict[int, bool] = {}
        for token, i in sorted(model["vocab"].items(), key=lambda x: self._born.get(x[1], -1)):
            if i in self.specials.values():
                continue
            parts = self._parts.get(i)
            reached[i] = parts is None or reached[parts[0]] and reached[parts[1]] and not self._meets(*parts, self._born[i])
            if not reached[i]:
                continue
            if suffix and token.endswith(suffix) and token != suffix:
                self.final[token[: -len(suffix)].translate(bytes_of)] = i
            else:
                self.inner[token.translate(bytes_of)] = i
        self.longest = max(map(len, [*self.inner, *self.final]))

    def merges(self) -> list[tuple[int, int, int, int]]:
        """Rank, left token, right token and merged token of every merge."""
        return [(rank, *pair, self._wholes[rank]) for pair, rank in self._rank.items()]

    def _edge(self, token: int, side: int) -> list[tuple[int, float]]:
        """The tokens that once stood at this side while ``token`` grew, each with the merge that used it up."""
        edge, used = [(token, math.inf)], 0.0
        while token in self._parts:
            used, token = self._born[token], self._parts[token][side]
            edge.append((token, used))
        return edge

    def _meets(self, a: int, b: int, before: float) -> bool:
        """Whether a merge across the border of a and b comes first, at a rank below ``before``."""
        right = self._edge(b, 0)
        for x, x_used in self._edge(a, 1):
            for y, y_used in right:
                rank = self._rank.get((x, y))
                if rank is None or rank >= before:
                    continue
                when = max(rank, self._born.get(x, -1), self._born.get(y, -1))
                # Of equal merges the leftmost goes first: x's own merge lies left of this one, y's right.
                if when < x_used and when <= y_used:
                    return True
        return False
