"""License notices in whole texts: winnowed fingerprints pick candidates, banded alignment confirms them."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from deskpulse.llm.word_hashes import shingles, word_hashes

_GNU = ("This {} is free software{} you can redistribute it and/or modify it under the terms of the GNU {}General Public License as published by "
        "the Free Software Foundation{} either version {} of the License, or (at your option) any later version.")
_MIT_END = ("The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software. "
            "THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF "
            "MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR "
            "ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH "
            "THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.")
_MIT = ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), "
        "to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, "
        "sublicense, and/or sell copies of the Software")

#: Public notices by SPDX identifier: the short lines in common use and the opening grants of the full texts.
NOTICES = (
    ("MIT", "Released under the MIT License."),
    ("MIT", _MIT),
    ("MIT", _MIT_END),
    ("MIT", f"{_MIT}, and to permit persons to whom the Software is furnished to do so, subject to the following conditions: {_MIT_END}"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", _GNU.format("program", ":", "", ",", "3")),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-2.0", _GNU.format("program", ";", "", ";", "2")),
    ("LGPL-2.0", _GNU.format("library", ";", "Library ", ";", "2")),
    ("LGPL-2.1", _GNU.format("library", ";", "Lesser ", ";", "2.1")),
    ("LGPL-3.0", _GNU.format("program", ":", "Lesser ", ",", "3")),
    ("AGPL-3.0", _GNU.format("program", ":", "Affero ", ",", "3")),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    *((f"CC-BY{kind}-4.0", f"Licensed under CC BY{kind} 4.0.") for kind in ("", "-SA", "-ND", "-NC", "-NC-SA", "-NC-ND")),
    *((f"CC-BY{kind}-4.0", f"This work is licensed under a Creative Commons Attribution{name} 4.0 International License.") for kind, name in (
        ("", ""), ("-SA", "-ShareAlike"), ("-ND", "-NoDerivatives"), ("-NC", "-NonCommercial"), ("-NC-SA", "-NonCommercial-ShareAlike"),
        ("-NC-ND", "-NonCommercial-NoDerivatives"))),
    ("EPL-2.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0"),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
)
#: Words in a fingerprint, and neighbouring fingerprints of which one is kept.
GRAM_WORDS, WINDOW = 3, 2
#: Words that may be missing or added before an alignment leaves its band.
BAND = 8
_WORD = re.compile(r"[^\x20\x09-\x0D]+")
#: What tells licenses of one family apart: version numbers, which a notice must share, and variants, of which there may be no others either.
_VERSION = re.compile(r"(?<![\d.])\d+(?:\.\d+)*")
_VARIANT = re.compile(r"\b(?:lesser|affero|library(?=\s+general)|share-?alike|non-?commercial|no-?deriv\w*|(?<=-)(?:nc|sa|nd))\b", re.IGNORECASE)


def _versions(text: str) -> set[str]:
    return {x.removesuffix(".0") for x in _VERSION.findall(text)}


def _variants(text: str) -> set[str]:
    return {x.lower().replace("-", "")[:8] for x in _VARIANT.findall(text)}


class _Index:
    """Winnowed fingerprints of all notices, each with the places it has there."""

    def __init__(self, notices: tuple[tuple[str, str], ...]):
        self.words = [words for _, words in word_hashes([text for _, text in notices])]
        places: dict[int, list[tuple[int, int]]] = {}
        for number, words in enumerate(self.words):
            grams = shingles(words, GRAM_WORDS)
            kept = {k + int(np.argmin(grams[k : k + WINDOW])) for k in range(max(1, len(grams) - WINDOW + 1))}
            for k in kept:
                places.setdefault(int(grams[k]), []).append((number, k))
        self.places, self.grams = places, np.array(sorted(places), np.uint64)


@lru_cache(4)
def _index(notices: tuple[tuple[str, str], ...]) -> _Index:
    return _Index(notices)


def _align(notice: np.ndarray, text: np.ndarray, shift: int) -> tuple[int, int, int]:
    """Most words of the notice found in order near text[shift:], with the first and last place in the text.

    Only places within BAND of the notice's own are tried, so the work is the notice's
    length times the band's width.
    """
    width = 2 * BAND + 1
    best = [(0, 0, 0)] * (width + 1)
    for k, word in enumerate(notice):
        row: list[tuple[int, int, int]] = []
        for j in range(width):
            at = k + shift - BAND + j
            # One place to the right in the band is the same place in the text for the word before.
            here = max(best[j + 1], row[-1] if row else (0, 0, 0), key=lambda x: x[0])
            if 0 <= at < len(text) and text[at] == word and best[j][0] >= here[0]:
                count, first, _ = best[j]
                here = (count + 1, first if count else at, at)
            row.append(here)
        best = [*row, (0, 0, 0)]
    return max(best, key=lambda x: x[0])


def scan_licenses(documents: DataFrame, notices: tuple[tuple[str, str], ...] = NOTICES, coverage: float = 0.8,
                  id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per notice found: document id, license, coverage, start, end.

    ``coverage`` is the share of the notice's words found in order, and at least the given
    one; the span from start to end (exclusive) counts code points. Where notices overlap,
    the one with more matching words is reported. Version numbers and words that tell variants
    of a license apart must agree whatever the coverage. Texts that are null, empty or free of
    notices give no rows; repeated rows repeat their findings; other columns are not carried.
    """
    source = documents.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    schema = T.StructType([T.StructField(id_column, source.schema["id"].dataType), T.StructField("license", T.StringType()),
                           T.StructField("coverage", T.DoubleType()), T.StructField("start", T.LongType()), T.StructField("end", T.LongType())])

    def matches(text: str, words: np.ndarray) -> Iterator[tuple[str, float, int, int]]:
        index, grams = _index(notices), shingles(words, GRAM_WORDS)
        if not len(grams):
            return
        near = np.minimum(np.searchsorted(index.grams, grams), len(index.grams) - 1)
        shifts: dict[int, list[int]] = {}
        for at in np.flatnonzero(index.grams[near] == grams).tolist():
            for number, place in index.places[int(grams[at])]:
                found = shifts.setdefault(number, [])
                if not found or at - place - found[-1] > BAND // 2:
                    found.append(at - place)
        aligned = []
        for number, found in shifts.items():
            notice = index.words[number]
            for shift in found:
                count, first, last = _align(notice, words, shift)
                if count >= coverage * len(notice):
                    aligned.append((-count, first, last, number))
        places, taken = None, []
        for count, first, last, number in sorted(aligned):
            if any(first <= b and a <= last for a, b in taken):
                continue
            places = places or [x.span() for x in _WORD.finditer(text)]
            # The last word may differ by its punctuation alone, and then lies behind the aligned ones.
            found = text[places[first][0] : places[min(last + 1, len(places) - 1)][1]]
            notice = notices[number][1]
            if not _versions(notice) <= _versions(found) or _variants(notice) != _variants(found):
                continue
            taken.append((first, last))
            yield notices[number][0], -count / len(index.words[number]), places[first][0], places[last][1]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts, ids = batch["text"].tolist(), batch["id"].tolist()
            rows = [(ids[k], *found) for k, words in word_hashes(texts) for found in matches(texts[k] or "", words)]
            yield pd.DataFrame(rows, columns=schema.names)

    return source.mapInPandas(run, schema)
