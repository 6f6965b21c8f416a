"""A Merkle tree over a dataset: one root that vouches for every row, with a proof for each.

Every group of rows (a source, say) has a tree of its own, and the groups' roots are the
leaves of one more tree. Up to ``RUN`` neighbours share a parent. Proofs are made for
``RUN ** 2`` neighbouring leaves at a time: such a block holds two levels of its own, and
what its leaves need from above is the same for all, so it is looked up once per block.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskpulse.llm.joins import join_listed
from deskpulse.session import materialize

#: Neighbours that share a parent.
RUN = 16
BLOCK = RUN * RUN
_NO_STEPS = "array<struct<left:string,right:string>>"


def digest(*parts: Column) -> Column:
    """Lower-case hex SHA-256 of the parts, one after the other."""
    return F.sha2(F.concat(*parts), 256)


def framed(value: Column) -> Column:
    """A value's text behind its length in bytes, or ``-`` for null, so that no two rows read alike."""
    text = value.cast("string")
    return F.when(text.isNull(), F.lit("-")).otherwise(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text))


def row_digest(*values: Column) -> Column:
    """The leaf of a row with these values."""
    return digest(*[framed(x) for x in values])


def fold_proof(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf and its proof; it equals the true root only if the leaf is unchanged."""
    return F.aggregate(proof, leaf, lambda node, step: digest(step["left"], node, step["right"]))


def _joined(digests: Column, start: Column, length: Column) -> Column:
    return F.array_join(F.slice(digests, start, length), "")


def _parents(digests: Column) -> Column:
    runs = F.sequence(F.lit(0), F.floor((F.size(digests) - 1) / RUN).cast("int"))
    return F.transform(runs, lambda run: F.sha2(_joined(digests, run * RUN + 1, F.lit(RUN)), 256))


def _step(digests: Column, place: Column) -> Column:
    """The siblings left and right of ``place`` in its run."""
    first = F.floor(place / RUN).cast("int") * RUN
    return F.struct(_joined(digests, first + 1, place - first).alias("left"), _joined(digests, place + 2, first + RUN - 1 - place).alias("right"))


def _numbered(leaves: DataFrame) -> DataFrame:
    """``leaves`` (tree, id, leaf, ...) with each one's ``place`` in its tree, by id and leaf, and the tree's ``total``.

    Leaves are sorted over all partitions at once, so a tree with most of the rows is spread
    over most of them. Only one count for each tree and partition is summed up.
    """
    order = [F.col("tree"), F.col("id").asc_nulls_first(), F.col("leaf")]
    ordered = materialize(leaves.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("row", F.monotonically_increasing_id()), "merkle-order")
    part = F.shiftright("row", 33)
    counts = ordered.groupBy("tree", part.alias("part")).agg(F.min("row").alias("first"), F.count("*").alias("rows"))
    all_parts = Window.partitionBy("tree")
    earlier = all_parts.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("tree", "part", (F.coalesce(F.sum("rows").over(earlier), F.lit(0)) - F.col("first")).alias("shift"), F.sum("rows").over(all_parts).alias("total"))
    return join_listed(ordered.withColumn("part", part), starts, ["tree", "part"]).withColumn("place", F.col("row") + F.col("shift")).drop("part", "row", "shift")


def _blocks(nodes: DataFrame, carried: Sequence[str] = ()) -> DataFrame:
    """(tree, block, total, members, digests, parents, node): up to ``BLOCK`` neighbours and the node that stands for them."""
    member = F.struct("place", "leaf", *carried)
    grouped = nodes.groupBy("tree", F.floor(F.col("place") / BLOCK).alias("block"), "total").agg(F.array_sort(F.collect_list(member)).alias("members"))
    climbed = grouped.withColumn("digests", F.col("members.leaf")).withColumn("parents", _parents(F.col("digests")))
    # A tree ends as soon as one node is left.
    node = F.when(F.col("total") == 1, F.col("digests")[0]).when(F.col("total") <= RUN, F.col("parents")[0]).otherwise(_parents(F.col("parents"))[0])
    return materialize(climbed.withColumn("node", node), "merkle-blocks")


def _member_proofs(blocks: DataFrame, above: DataFrame) -> DataFrame:
    """A row for every member of every block, with its proof: two levels within the block, then the block's own."""
    steps = above.select("tree", F.col("place").alias("block"), F.col("proof").alias("above"))
    known = blocks.join(steps, ["tree", "block"])

    def inner(place: Column) -> Column:
        low, high = _step(F.col("digests"), place), _step(F.col("parents"), F.floor(place / RUN).cast("int"))
        return F.when(F.col("total") == 1, F.array().cast(_NO_STEPS)).when(F.col("total") <= RUN, F.array(low)).otherwise(F.array(low, high))

    rows = known.select("tree", "digests", "parents", "total", "above", F.posexplode("members").alias("at", "member"))
    return rows.select("tree", "member.*", F.concat(inner(F.col("at")), F.col("above")).alias("proof"))


def prove_leaves(leaves: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Proofs of all leaves, and the root of every tree.

    ``leaves`` has the columns tree (never null), id, leaf and any others. Returns the same
    rows with ``place`` and ``proof``, and (tree, root).
    """
    carried = [x for x in leaves.columns if x not in ("tree", "leaf")]
    nodes = _numbered(leaves)
    most = nodes.agg(F.max("total")).first()[0] or 0
    levels = [_blocks(nodes, carried)]
    while most > BLOCK:
        most = -(-most // BLOCK)
        upper = levels[-1].select("tree", F.col("block").alias("place"), F.ceil(F.col("total") / BLOCK).alias("total"), F.col("node").alias("leaf"))
        levels.append(_blocks(upper))
    roots = levels[-1].select("tree", F.col("node").alias("root"))
    proofs = levels[-1].select("tree", F.col("block").alias("place"), F.array().cast(_NO_STEPS).alias("proof"))
    for blocks in reversed(levels):
        proofs = _member_proofs(blocks, proofs)
    return proofs, roots


def dataset_manifest(documents: DataFrame, columns: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text"), group_column: str = "source",
                     id_column: str = "doc_id", carried: dict[str, Column] | None = None) -> DataFrame:
    """(id, the columns of ``carried``, leaf, subroot, root, proof) for every row of ``documents``.

    A leaf is the digest of ``columns``. ``subroot`` is the root of the row's group and
    ``root`` that of the dataset; ``fold_proof(leaf, proof)`` gives ``root`` again. ``carried``
    names further expressions over ``documents`` to hand on, such as digests of other columns.

    Rows stand in the order of their ids, null first, and rows with one id in the order of
    their leaves; groups stand in the order of their UTF-8 bytes, null first. Repeated rows
    are leaves of their own. A single row is its own root, with an empty proof. An empty
    table has no rows and no root. Texts are read once and never shuffled.
    """
    carried = carried or {}
    group = F.col(group_column).cast("string")
    # A mark tells null from every text and sorts before them.
    tree = F.when(group.isNull(), F.lit("-")).otherwise(F.concat(F.lit("="), group))
    extra = F.struct(F.lit(0).alias("_"), *[x.alias(name) for name, x in carried.items()])
    leaves = documents.select(tree.alias("tree"), F.col(id_column).alias("id"), row_digest(*[F.col(x) for x in columns]).alias("leaf"), extra.alias("extra"))
    rows, subroots = prove_leaves(materialize(leaves, "merkle-leaves"))
    groups, roots = prove_leaves(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("id"), F.col("root").alias("leaf")))
    tops = groups.join(roots, "tree").select(F.col("id").alias("tree"), F.col("leaf").alias("subroot"), "root", F.col("proof").alias("last"))
    found = join_listed(rows, tops, "tree")
    return found.select(F.col("id").alias(id_column), *[F.col("extra")[name].alias(name) for name in carried], "leaf", "subroot", "root", F.concat("proof", "last").alias("proof"))


def check_manifest(documents: DataFrame) -> DataFrame:
    """Digests of every document's proof, and whether a copy with some texts lower-cased still agrees with the root.

    The copy differs in the texts of about a fifth of the ids; those with a letter from A to Z
    must be found out, and all others must agree.
    """
    capitals, small = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    changed = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    text = F.when(changed, F.translate("text", capitals, small)).otherwise(F.col("text"))
    copy = row_digest(F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), text)
    rows = dataset_manifest(documents, carried={"copy": F.when(changed, copy)})
    siblings = F.array_join(F.transform("proof", lambda x: F.concat(x["left"], x["right"])), "")
    folded = fold_proof(F.coalesce("copy", "leaf"), F.col("proof"))
    return (rows.select("doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"), folded.alias("folded_root"))
            .withColumn("verified", F.col("folded_root") == F.col("root")))
