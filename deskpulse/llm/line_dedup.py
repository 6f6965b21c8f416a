"""Repeated and nearly repeated lines across documents, found by MinHash over character shingles."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deskpulse.llm.components import connected_components
from deskpulse.llm.joins import join_listed
from deskpulse.llm.word_hashes import mix
from deskpulse.session import materialize

#: Characters in a shingle; shorter lines are one shingle.
SHINGLE_CHARS = 8
#: Lines link from this Jaccard similarity on. With 12 bands of 3 rows, two such lines share a band in 99.8 of 100 cases.
THRESHOLD = 0.75
BANDS, BAND_ROWS = 12, 3
#: Shorter lines, such as separators and headings, only go with the last of a text that has nothing of its own.
LEAST_CHARS = 20

#: Bands with more lines than SMALL_BAND are compared as matrices, in tiles of two blocks of BLOCK_LINES.
SMALL_BAND, BLOCK_LINES = 32, 1_024
#: Shingles counted in one step of a tile, and lines or pairs hashed in one step, few enough for the processor's cache.
STEP_SHINGLES, STEP_LINES = 2_048, 256

_FACTORS = (mix(np.arange(1, BANDS * BAND_ROWS + 1, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)


def _shingles(line: str) -> np.ndarray:
    """Sorted distinct hashes of the line's character shingles."""
    letters = np.frombuffer(line.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    length = min(SHINGLE_CHARS, len(letters))
    total = np.zeros(len(letters) - length + 1, np.uint64)
    for k in range(length):
        total = total * np.uint64(0x100000001B3) + letters[k : k + len(total)]
    return np.unique(mix(total))


def _all_shingles(lines: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the character shingles of all lines, one line after the other, and how many each has.

    They are those of ``_shingles``, with repeats; no line may be shorter than a shingle.
    """
    letters = np.frombuffer("".join(lines).encode("utf-32-le", "surrogatepass"), np.uint32)
    lengths = lines.str.len().to_numpy(np.int64)
    total, factor, width = letters.astype(np.uint64), 0x100000001B3, 1
    while width < SHINGLE_CHARS:
        # Two runs of letters side by side make one of twice the length.
        total = total[:-width] * np.uint64(factor) + total[width:]
        factor, width = factor * factor % (1 << 64), 2 * width
    # Shingles that run over a line's end are no part of it.
    last = np.repeat(np.cumsum(lengths) - SHINGLE_CHARS, lengths)[: len(total)]
    return mix(total[np.arange(len(total)) <= last]), lengths - SHINGLE_CHARS + 1


def _bands(lines: pd.Series) -> np.ndarray:
    """One row of band hashes for each line; all lines are hashed together."""
    shingles, counts = _all_shingles(lines)
    hashed = (shingles >> np.uint64(32)).astype(np.uint32)
    starts = np.cumsum(counts) - counts
    bands = np.zeros((len(lines), BANDS), np.uint64)
    mixed, shifted = np.empty_like(hashed), np.empty_like(hashed)
    for k, factor in enumerate(_FACTORS):
        np.multiply(hashed, factor, out=mixed)
        np.right_shift(mixed, np.uint32(15), out=shifted)
        mixed ^= shifted
        mixed *= np.uint32(0x2C1B3C6D)
        bands[:, k // BAND_ROWS] = mix(bands[:, k // BAND_ROWS] + np.minimum.reduceat(mixed, starts))
    return mix(bands + np.arange(BANDS, dtype=np.uint64)).view(np.int64)


def _alike(left: pd.Series, right: pd.Series) -> np.ndarray:
    """Whether the lines of each pair are alike; at most STEP_LINES pairs."""
    hashes, counts = _all_shingles(pd.concat([left, right]))
    pairs = np.tile(np.arange(len(left), dtype=np.uint64), 2) << np.uint64(53)
    side = np.repeat(np.array([0, 1], np.uint64), len(left))
    # Sorted by pair, then by shingle; a shingle of both lines stands there twice, first for the left one.
    found = np.sort((hashes >> np.uint64(12) << np.uint64(1)) | np.repeat(pairs | side, counts))
    found = found[np.append(True, found[1:] != found[:-1])]
    pair = (found >> np.uint64(53)).astype(np.int64)
    shared = np.bincount(pair[1:][found[1:] ^ found[:-1] == 1], minlength=len(left))
    return shared >= THRESHOLD * (np.bincount(pair, minlength=len(left)) - shared)


def _signatures(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        batch = batch.drop_duplicates("line_hash")
        bands = [_bands(batch["line"].iloc[at : at + STEP_LINES]).ravel() for at in range(0, len(batch), STEP_LINES)]
        if bands:
            yield pd.DataFrame({"band": np.concatenate(bands), "line_hash": np.repeat(batch["line_hash"].to_numpy(), BANDS)})


def _verified(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Those of the (a, b) pairs of line hashes whose lines are alike; ``texts`` has each line once."""
    def alike(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            keep = [_alike(batch["left"].iloc[at : at + STEP_LINES], batch["right"].iloc[at : at + STEP_LINES]) for at in range(0, len(batch), STEP_LINES)]
            if keep:
                yield batch.loc[np.concatenate(keep), ["a", "b"]]

    whole = (pairs.join(texts.select(F.col("line_hash").alias("a"), F.col("line").alias("left")), "a")
             .join(texts.select(F.col("line_hash").alias("b"), F.col("line").alias("right")), "b"))
    return materialize(whole.select("a", "b", "left", "right").mapInPandas(alike, "a bigint, b bigint"), "line-links")


def _tied(lines: pd.Series) -> np.ndarray:
    """For each line the first line of its component, all lines being compared with all."""
    sets = [_shingles(x) for x in lines]
    sizes = np.array([len(x) for x in sets])
    rows = np.repeat(np.arange(len(sets)), sizes)
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    # Only shingles of two lines or more can be shared.
    number = np.cumsum(times > 1) - 1
    rows, column = rows[times[column] > 1], number[column[times[column] > 1]]
    order = np.argsort(column, kind="stable")
    rows, column = rows[order], column[order]
    shared = np.zeros((len(sets), len(sets)), np.float32)
    for at in range(0, int(column[-1]) + 1 if len(column) else 0, STEP_SHINGLES):
        part = slice(*np.searchsorted(column, (at, at + STEP_SHINGLES)))
        has = np.zeros((len(sets), STEP_SHINGLES), np.float32)
        has[rows[part], column[part] - at] = 1
        shared += has @ has.T
    near = (1 + THRESHOLD) * shared >= THRESHOLD * (sizes[:, None] + sizes[None, :])
    np.fill_diagonal(near, True)
    label = np.arange(len(sets))
    while True:
        least = np.where(near, label, len(sets)).min(axis=1)
        least = least[least]
        if (least == label).all():
            return label
        label = least


def _settle_tile(tile: pd.DataFrame) -> pd.DataFrame:
    hashes = tile["line_hash"].to_numpy()
    return pd.DataFrame({"a": hashes[_tied(tile["line"])], "b": hashes}).query("a != b")


def similar_lines(lines: DataFrame) -> DataFrame:
    """(line_hash, component) of the lines that are like another one, less the smallest hash of each component.

    ``lines`` has line_hash and line, with repeats, and none shorter than a shingle. All pairs that share a band are settled:
    first each line meets one other of its band, which ties large groups together at the
    cost of their size; then only lines that are still apart meet.
    """
    band = Window.partitionBy("band").orderBy("line_hash")
    # The last of equal hashes stays, unless its band has no other hash.
    met = materialize(lines.mapInPandas(_signatures, "band bigint, line_hash bigint")
                      .select("*", F.first("line_hash").over(band).alias("a"), F.lead("line_hash").over(band).alias("after"))
                      .where("after != line_hash or (after is null and a != line_hash)").select("band", "line_hash", "a"), "line-bands")
    # Only these lines are compared, here and below, so their texts are fetched once.
    texts = materialize(join_listed(lines, met.select("line_hash").distinct(), "line_hash", "left_semi").dropDuplicates(["line_hash"]), "line-texts")
    links = _verified(materialize(met.where("a != line_hash").select("a", F.col("line_hash").alias("b")).distinct(), "line-pairs"), texts)
    known = connected_components(links).withColumnRenamed("node", "line_hash")
    whole = Window.partitionBy("band")
    apart = (met.join(known, "line_hash", "left").withColumn("component", F.coalesce("component", "line_hash"))
             .withColumn("least", F.min("component").over(whole)).withColumn("most", F.max("component").over(whole))
             .where("least != most").withColumn("size", F.count("*").over(whole)))
    apart = materialize(apart.select("band", "line_hash", "component", "size"), "line-bands")
    left, right = (apart.where(F.col("size") <= SMALL_BAND).select("band", F.col("line_hash").alias(x), F.col("component").alias(f"of_{x}")) for x in "ab")
    pairs = materialize(left.join(right, "band").where("of_a < of_b").select("a", "b").distinct(), "line-pairs")

    large = apart.where(F.col("size") > SMALL_BAND)
    blocks = F.ceil(F.col("size") / BLOCK_LINES)
    tiles = (large.withColumn("block", F.pmod(F.xxhash64("line_hash"), blocks)).withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), blocks - 1)))
             .select("band", "line_hash", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")))
    settled = tiles.join(texts, "line_hash").groupBy("band", "low", "high").applyInPandas(_settle_tile, "a bigint, b bigint")
    return connected_components(links.unionByName(_verified(pairs, texts)).unionByName(settled)).withColumnRenamed("node", "line_hash")


def _is_blank(line):
    return F.regexp_replace(line, r"\s+", "") == ""


def _without_own_lines(stubs: DataFrame, rows: DataFrame) -> DataFrame:
    """(id, text_hash) of the stubs whose short lines all stand in an earlier row too.

    ``stubs`` has id, text_hash and ``left``, the text without its repeats. The first row that
    has a short line owns it, and so is never one of these: no line is lost.
    """
    def short_lines(texts: DataFrame, column: str) -> DataFrame:
        lines = texts.select("id", "text_hash", F.explode(F.split(column, "\n", -1)).alias("line"))
        return lines.where((F.length("line") < LEAST_CHARS) & ~_is_blank(F.col("line"))).select("id", "text_hash", F.xxhash64("line").alias("line_hash"))

    asked = materialize(short_lines(stubs, "left").distinct(), "short-lines")
    row = F.struct("id", "text_hash")
    first = (join_listed(short_lines(rows.where("id is not null"), "text"), asked.select("line_hash").distinct(), "line_hash", "left_semi")
             .groupBy("line_hash").agg(F.min(row).alias("first")))
    return join_listed(asked, first, "line_hash").groupBy("id", "text_hash").agg(F.max(row == F.col("first")).alias("own")).where("not own").drop("own")


def deduplicate_lines(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(document, removed, emptied) for every row: the row as a struct, with repeated lines taken out of its text.

    Of every group of equal or similar lines, over all documents, the one in the row with
    the smallest id stays, and there the first. ``removed`` counts the lines taken out;
    ``emptied`` tells that only blanks are left of a text that lost some. Lines of less than
    LEAST_CHARS stay, unless all longer ones are taken out and each of the short ones stands
    in an earlier row too, as in a copy: then they go as well. Lines end at a line feed. Null and empty texts and rows without an id stay as they are. Rows equal in id and
    text are treated alike.
    """
    rows = documents.select(F.struct("*").alias("document"), F.col(id_column).cast("bigint").alias("id"),
                            F.col(text_column).cast("string").alias("text")).withColumn("text_hash", F.xxhash64("text"))
    split = F.split("text", "\n", -1)
    lines = (rows.where("id is not null").select("id", "text_hash", F.posexplode(split).alias("place", "line"))
             .where(F.length("line") >= LEAST_CHARS).withColumn("line_hash", F.xxhash64("line")))
    like = similar_lines(lines.select("line_hash", "line"))
    places = lines.select("id", "text_hash", "place", "line_hash").join(like, "line_hash", "left")
    places = materialize(places.select("id", "text_hash", "place", F.coalesce("component", "line_hash").alias("line")), "line-places")
    at = F.struct("id", "text_hash", "place")
    kept = places.groupBy("line").agg(F.count("*").alias("times"), F.min(at).alias("kept")).where("times > 1")
    repeats = places.join(kept, "line").where(at != F.col("kept")).groupBy("id", "text_hash").agg(F.collect_set("place").alias("repeats"))
    found = join_listed(rows, repeats, ["id", "text_hash"], "left", weight="2 + size(repeats)")
    left = F.array_join(F.filter(split, lambda x, k: ~F.array_contains("repeats", k)), "\n")
    changed = found.withColumn("left", F.when(F.col("repeats").isNotNull(), left))
    rest = F.split("left", "\n", -1)
    stubs = changed.where(F.col("left").isNotNull() & ~F.exists(rest, lambda x: (F.length(x) >= LEAST_CHARS) & ~_is_blank(x)))
    copies = _without_own_lines(stubs.select("id", "text_hash", "left"), rows).withColumn("copy", F.lit(True))
    changed = join_listed(changed, copies, ["id", "text_hash"], "left")
    removed = F.coalesce(F.size("repeats"), F.lit(0)) + F.when(F.col("copy"), F.size(F.filter(rest, lambda x: ~_is_blank(x)))).otherwise(0)
    changed = changed.withColumn("removed", removed).withColumn("left", F.when(F.col("copy"), F.array_join(F.filter(rest, _is_blank), "\n")).otherwise(F.col("left")))
    document = F.when(F.col("left").isNotNull(), F.col("document").withField(text_column, F.col("left"))).otherwise(F.col("document"))
    return changed.select(document.alias("document"), "removed", F.coalesce(_is_blank(F.col("left")), F.lit(False)).alias("emptied"))
