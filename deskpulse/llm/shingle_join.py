"""Documents whose five-word shingle sets are alike, by an exact Jaccard join on prefixes.

All documents list their shingles in one order, rare ones first. Two sets that are alike
enough must share a shingle in the short beginning, the prefix, of both lists. Rare
shingles are index keys on their own. Where the beginning reaches the frequent ones, the
prefix is extended until two alike sets must share neighbours there, and pairs of nearby
frequent shingles are the keys, so that a passage found everywhere matches few documents.

Alike sets share not one but many shingles of their prefixes. So a set asks with its least
shared keys only, and not at all if it shares too few: what many documents have in common
by chance brings no pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deskpulse.llm.components import connected_components
from deskpulse.llm.joins import join_listed
from deskpulse.llm.word_hashes import mix, shingle_sets
from deskpulse.session import materialize

#: Counters that tell frequent shingles from rare ones. Their number is fixed, so tasks can hold
#: them; any mix-up between shingles that share a counter changes the work, never the result.
COUNTERS = 1 << 21
_PART = 1 << 16
#: Shares of 100: sets link when 100 * intersection >= PERCENT * union.
PERCENT = 75
#: Keys after a pair of shingles that are looked at to see whether two sets meet again.
NEXT_KEYS = 4
#: The last place of the common order, in the coarse scale that the index uses.
_END = (1 << 31) - 1


def _signature(shingles: np.ndarray) -> int:
    return int(mix(np.array([shingles.sum(dtype=np.uint64) ^ np.uint64(len(shingles))], np.uint64)).view(np.int64)[0])


def _profile(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each document's set size and signature; at the end, how often this partition met each counter."""
    counters = np.zeros(COUNTERS, np.int64)
    for batch in batches:
        sizes, signatures, held = [], [], []
        for _, found in shingle_sets(batch["text"]):
            sizes.append(len(found))
            signatures.append(_signature(found) if len(found) else 0)
            held.append(found)
            if sum(map(len, held[-64:])) > COUNTERS or len(held) >= 512:
                counters += np.bincount((np.concatenate(held) % np.uint64(COUNTERS)).astype(np.int64), minlength=COUNTERS)
                held = []
        if held:
            counters += np.bincount((np.concatenate(held) % np.uint64(COUNTERS)).astype(np.int64), minlength=COUNTERS)
        yield pd.DataFrame({"id": batch["id"], "text_hash": batch["text_hash"], "n": sizes, "signature": signatures, "part": -1, "counts": None})
    parts = [counters[k : k + _PART].astype("<u4").tobytes() for k in range(0, COUNTERS, _PART)]
    yield pd.DataFrame({"id": None, "text_hash": 0, "n": 0, "signature": 0, "part": range(len(parts)), "counts": parts})


def _add_up(parts: pd.DataFrame) -> pd.DataFrame:
    total = sum(np.frombuffer(x, "<u4").astype(np.int64) for x in parts["counts"])
    return pd.DataFrame({"part": parts["part"].iloc[:1], "counts": [total.astype("<i8").tobytes()]})


def _classes(profiles: DataFrame) -> np.ndarray:
    """For each counter 0 when its shingles are rare, else a number that grows with their frequency."""
    found = (profiles.where("part >= 0").select("part", "counts").groupBy("part").applyInPandas(_add_up, "part int, counts binary").collect())
    counts = np.zeros(COUNTERS, np.int64)
    for part, data in found:
        counts[part * _PART : (part + 1) * _PART] = np.frombuffer(data, "<i8")
    usual = counts.mean()
    frequent = counts > usual + 6 * np.sqrt(usual) + 16
    return np.where(frequent, np.minimum(255, 1 + 4 * np.log2(np.maximum(counts, 1))), 0).astype(np.uint8)


def _keys(shingles: np.ndarray, classes: np.ndarray) -> tuple[np.ndarray, int, int]:
    """Index keys of a set, how many of them (the first ones) are single shingles, and up to which place of the order these go."""
    n = len(shingles)
    prefix = n - -(-PERCENT * n // 100) + 1
    kind = classes[(shingles % np.uint64(COUNTERS)).astype(np.int64)]
    rare = shingles[kind == 0]
    singles = rare[:prefix]
    if len(rare) >= prefix:
        # A few more than needed, which alike sets must share as well.
        singles = rare[: prefix + n // 32]
        return singles, len(singles), int(singles[-1] >> np.uint64(33))
    if n < 3:
        return singles, len(singles), _END
    # With n // 6 + 2 shared shingles in both extended prefixes, two of them are at most two
    # places apart in both lists.
    common, kind = shingles[kind > 0], kind[kind > 0]
    common = common[np.argsort(kind, kind="stable")][: prefix + n // 6 + 1 - len(rare)]
    pairs = np.concatenate([mix(common[:-gap] * np.uint64(3) + common[gap:]) for gap in (1, 2) if len(common) > gap] or [common[:0]])
    return np.concatenate([singles, pairs]), len(singles), _END


def _linked(left: str, right: str) -> str:
    """SQL for: sets of these sizes can be alike."""
    return f"100 * least({left}, {right}) >= {PERCENT} * greatest({left}, {right})"


def _verified(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Those of the (a, b) pairs whose whole sets are alike."""
    def alike(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            keep = []
            for left, right in zip(batch["left"], batch["right"]):
                left, right = np.frombuffer(left, np.uint64), np.frombuffer(right, np.uint64)
                both = np.concatenate([left, right])
                both.sort(kind="stable")
                shared = int((both[1:] == both[:-1]).sum())
                keep.append(100 * shared >= PERCENT * (len(both) - shared))
            yield batch.loc[keep, ["a", "b"]]

    joined = pairs.join(sets.select(F.col("signature").alias("b"), F.col("shingles").alias("right")), "b")
    joined = joined.join(sets.select(F.col("signature").alias("a"), F.col("shingles").alias("left")), "a")
    return joined.select("a", "b", "left", "right").mapInPandas(alike, "a bigint, b bigint")


def _sets(rows: DataFrame, members: DataFrame, pairs: DataFrame) -> DataFrame:
    """(signature, shingles) of every set in the pairs, from one text each."""
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [x.tobytes() for _, x in shingle_sets(batch["text"])]
            yield pd.DataFrame({"signature": batch["signature"], "shingles": found})

    asked = pairs.select(F.col("a").alias("signature")).union(pairs.select("b")).distinct()
    # An id may be null or have several texts, so the text's hash belongs to the choice.
    one = F.min(F.struct(F.col("id").isNull().alias("last"), "id", "text_hash")).alias("one")
    chosen = members.join(asked, "signature", "left_semi").groupBy("signature").agg(one).select("signature", F.col("one.id").alias("one_id"), F.col("one.text_hash").alias("one_hash"))
    same = F.col("id").eqNullSafe(F.col("one_id")) & (F.col("text_hash") == F.col("one_hash"))
    return materialize(join_listed(rows, chosen, same).dropDuplicates(["signature"]).select("text", "signature").mapInPandas(read, "signature bigint, shingles binary"), "shingle-sets")


def _open_pairs(left: DataFrame, right: DataFrame) -> DataFrame:
    """(a, b) of the sets of different components that can be alike by the keys they share."""
    pair = [F.col("a_signature").alias("a"), F.col("b_signature").alias("b")]
    # All single keys of the set whose keys end first are known to be shared or not. Alike sets
    # share at least ``least`` of them, so half as many are among those left without the other half.
    least = f"(({PERCENT} * (a_n + b_n) + {99 + PERCENT}) div {100 + PERCENT} - a_n + a_singles)"
    few = (left.where(f"a_single = 1 and a_end < {_END}").join(right.where("b_single = 1"), "key")
           .where("a_component != b_component and a_end <= b_end").where(_linked("a_n", "b_n"))
           .where(f"least(a_met, b_met) >= {least} and a_place <= a_met - {least} div 2")
           .groupBy(*pair, F.expr(least).alias("least")).count().where("count >= least - least div 2"))
    # Where both keep all their rare shingles as keys, neither can share more than its others.
    # Pairs of shingles need not bring sets together that also share one of the next keys.
    possible = f"{100 + PERCENT} * ({{}} + least(a_n - a_singles, b_n - b_singles)) >= {PERCENT} * (a_n + b_n)"
    met_later = " or ".join(f"a_next[{j}] = b_next[{k}]" for j in range(NEXT_KEYS) for k in range(NEXT_KEYS))
    sizes = [f"{side}_{x}" for side in "ab" for x in ("n", "singles")]
    many = (left.where(f"a_end = {_END}").join(right.where(f"b_end = {_END}"), "key")
            .where("a_component < b_component").where(_linked("a_n", "b_n"))
            .where(f"a_single = 1 or {possible.format('0')} and not coalesce({met_later}, false)")
            .groupBy(*pair, *sizes).agg(F.sum("a_single").alias("shared")).where(possible.format("shared")))
    return few.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).union(many.select("a", "b")).distinct()


def similar_documents(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per input row: its id, ``n_shingles`` and ``component_id``.

    Words are runs of characters other than ASCII white space, A-Z in lower case; a text of
    one to four words is a single shingle. ``component_id`` is the smallest id that links
    lead to. Null, empty and blank texts have no shingles and link with nothing; equal sets
    count as one until the end; rows without an id link others but have no component id of
    their own unless such an other exists. Other columns are not carried.
    """
    rows = documents.select(F.col(id_column).cast("bigint").alias("id"), F.col(text_column).cast("string").alias("text")).withColumn("text_hash", F.xxhash64("text"))
    profiles = materialize(rows.mapInPandas(_profile, "id bigint, text_hash bigint, n bigint, signature bigint, part int, counts binary"), "shingle-profiles")
    members = profiles.where("part < 0").select("id", "text_hash", "n", F.when(F.col("n") > 0, F.col("signature")).alias("signature"))
    classes = rows.sparkSession.sparkContext.broadcast(_classes(profiles))

    def index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            held: list[tuple[np.ndarray, ...]] = []
            for k, found in shingle_sets(batch["text"]):
                if len(found):
                    keys, singles, end = _keys(found, classes.value)
                    one = np.full(len(keys), 1)
                    form = (len(found) << 32) + 2 * singles + (np.arange(len(keys)) < singles)
                    held.append((keys.view(np.int64), _signature(found) * one, form, end * one))
                if held and (len(held) >= 1_000 or k == len(batch) - 1):
                    yield pd.DataFrame(dict(zip(("key", "signature", "form", "end"), map(np.concatenate, zip(*held)))))
                    held = []

    # Keys met in one set only are dropped at once: they are most of the index.
    whole, ordered = Window.partitionBy("key"), Window.partitionBy("key").orderBy("signature")
    singles = F.expr("(form & 4294967295) div 2")
    shared = (rows.select("text").mapInPandas(index, "key bigint, signature bigint, form bigint, end int")
              .withColumn("before", F.lag("signature").over(ordered))
              .withColumn("least", F.min("signature").over(whole)).withColumn("most", F.max("signature").over(whole))
              .where("least != most and (before is null or before != signature)")
              .select("key", "signature", "end", F.shiftright("form", 32).alias("n"), singles.alias("singles"), (F.col("form") % 2).alias("single")))
    shared = materialize(shared, "shared-shingles")

    # First each set meets one set of its keys only, that with the fewest shingles of its own.
    # That ties most groups of copies together, and no pairs within them are needed later.
    first = Window.partitionBy("key").orderBy("singles", "signature")
    near = (shared.withColumn("a", F.first("signature").over(first)).withColumn("a_n", F.first("n").over(first))
            .where((F.col("a") != F.col("signature")) & F.expr(_linked("a_n", "n")))
            .groupBy("a", F.col("signature").alias("b"), "n").count()
            # Sets with few keys in common are left to the second step.
            .where("20 * count >= n").select("a", "b"))
    links = materialize(_verified(near, _sets(rows, members, near)), "shingle-links")
    known = connected_components(links)

    # Then the sets that share a key but no component yet. A set's keys are put in one order,
    # single ones first and then the least shared ones first.
    own = Window.partitionBy("signature")
    listed = own.orderBy(F.desc("single"), "size", "key")
    later = F.array(*[F.lead("key", k).over(listed) for k in range(1, NEXT_KEYS + 1)])
    grouped = (shared.join(known.withColumnRenamed("node", "signature"), "signature", "left")
               .withColumn("component", F.coalesce("component", "signature")).withColumn("size", F.count("*").over(whole))
               .withColumn("least", F.min("component").over(whole)).withColumn("most", F.max("component").over(whole)).where("least != most")
               .withColumn("place", F.row_number().over(listed)).withColumn("next", F.when(F.expr(f"end = {_END} and single = 0"), later)).withColumn("met", F.sum("single").over(own)))
    columns = ["signature", "n", "end", "singles", "single", "component", "place", "next", "met"]
    grouped = materialize(grouped.select("key", *columns), "open-shingles")
    open_pairs = materialize(_open_pairs(*(grouped.select("key", *[F.col(x).alias(f"{side}_{x}") for x in columns]) for side in "ab")), "open-pairs")
    # Written first, so that no task needs a second Python worker to join the links.
    links = links.unionByName(materialize(_verified(open_pairs, _sets(rows, members, open_pairs)), "shingle-links"))
    found = members.join(connected_components(links).withColumnRenamed("node", "signature"), "signature", "left").withColumn("root", F.coalesce("component", "signature"))
    smallest = found.where("root is not null").groupBy("root").agg(F.min("id").alias("smallest"))
    return (found.join(smallest, "root", "left")
            .select(F.col("id").alias(id_column), F.col("n").alias("n_shingles"), F.coalesce("smallest", "id").alias("component_id")))
