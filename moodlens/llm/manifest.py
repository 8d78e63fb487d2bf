"""Merkle manifest of a data set: one root digest, and a proof for every row.

Rows belong to named parts (such as sources) and are leaves in the order of their ids.
Within a part, every three consecutive nodes become one node until a single one, the
subroot, remains; the subroots, ordered by the bytes of their part's name (null first),
become the root in the same way. The last run of a level may hold fewer nodes, even one.

Only every few levels of nodes are stored. A stored node and the stored nodes below it
form an aligned subtree of bounded size. ``with_proofs`` regenerates a subtree's missing
levels from its stored descendants, takes the siblings of each descendant from them and
discards them. So no task ever holds more than one small subtree at a time, however many
rows a part has, and the tables written are little larger than the leaves' digests.

Digests are lower-case hex SHA-256 of the concatenated hex digests below.

Rows with equal ids are ordered by their digests, and equal rows each have a leaf. A null
id comes first. An empty table has no parts and gives no rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodlens.session import new_folder
from moodlens.sources.sinks import materialize

FANOUT = 3
# Levels from one stored level to the next: subtrees have 3^5 = 243 stored descendants at most.
LEVELS_APART = 5
# Up to this many (file part, tree) offsets, a few MB, are broadcast.
MAX_BROADCAST_OFFSETS = 100_000
PATH_TYPE = "array<struct<left:string,right:string>>"


def field_bytes(value: Column) -> Column:
    """A field in a record's digest: its UTF-8 byte count, a colon and the value, or '-' for null."""
    text = value.cast("string")
    return F.when(text.isNull(), F.lit("-")).otherwise(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text))


def record_digest(fields: Sequence[Column]) -> Column:
    """The leaf digest of a record with these fields."""
    return F.sha2(F.concat(*map(field_bytes, fields)), 256)


def folded(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf and its siblings on the way up."""
    return F.reduce(path, leaf, lambda digest, step: F.sha2(F.concat(step["left"], digest, step["right"]), 256))


def path_digest(path: Column) -> Column:
    """One digest for all siblings, level by level, left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda s: F.concat(s["left"], s["right"])), ""), 256)


def _numbered(nodes: DataFrame, order: Sequence[str]) -> DataFrame:
    """Stores ``nodes`` with their position ``_at`` in their ``_tree``, and that tree's size ``_n``.

    The rows are range-partitioned and sorted, so a tree that holds most rows spreads over
    many partitions. A small table of each partition's trees then gives the offsets.
    """
    spark = nodes.sparkSession
    ordered = nodes.repartitionByRange("_tree", *order).sortWithinPartitions("_tree", *order)
    stored = materialize(ordered.withColumn("_id", F.monotonically_increasing_id()), new_folder(spark, "manifest-order"))
    stored = stored.withColumn("_slice", F.shiftright("_id", 33))
    tree, before = Window.partitionBy("_tree"), Window.partitionBy("_tree").orderBy("_slice")
    offsets = (stored.groupBy("_tree", "_slice").agg(F.min("_id").alias("_first"), F.count("*").alias("_rows"))
               .select("_tree", "_slice", (F.sum("_rows").over(before) - F.col("_rows") - F.col("_first")).alias("_shift"),
                       F.sum("_rows").over(tree).alias("_n")))
    offsets = materialize(offsets, new_folder(spark, "manifest-offsets"))
    if offsets.count() <= MAX_BROADCAST_OFFSETS:
        offsets = F.broadcast(offsets)
    return (stored.join(offsets, ["_tree", "_slice"]).withColumn("_at", F.col("_id") + F.col("_shift"))
            .drop("_id", "_slice", "_shift"))


def _steps() -> Column:
    """Levels from the stored nodes of a tree to the next stored ones, or to its root."""
    steps = F.lit(LEVELS_APART)
    for levels in range(LEVELS_APART - 1, 0, -1):
        steps = F.when(F.col("_n") <= FANOUT ** levels, F.lit(levels)).otherwise(steps)
    return steps


def _parents(nodes: Column) -> Column:
    return F.transform(F.sequence(F.lit(0), F.size(nodes) - 1, F.lit(FANOUT)),
                       lambda i: F.sha2(F.array_join(F.slice(nodes, i + 1, FANOUT), ""), 256))


def _subtrees(nodes: DataFrame, carried: Sequence[str]) -> DataFrame:
    """One row per aligned subtree: its sorted stored descendants and all its levels, lowest first."""
    block = F.floor(F.col("_at") / F.lit(FANOUT ** LEVELS_APART)).alias("_block")
    found = (nodes.where(F.col("_n") > 1).groupBy("_tree", block)
             .agg(F.first("_n").alias("_n"),
                  F.array_sort(F.collect_list(F.struct("_at", "_digest", *carried))).alias("_nodes")))
    lowest = F.array(F.transform("_nodes", lambda x: x["_digest"])).cast("array<array<string>>")
    return found.withColumn("_levels", F.reduce(F.sequence(F.lit(1), _steps()), lowest, lambda levels, _: F.concat(
        levels, F.array(_parents(F.element_at(levels, -1))))))


def _siblings(levels: Column, place: Column) -> Column:
    """The siblings, per level, of the lowest node at 0-based ``place`` and of the nodes above it."""
    def step(level: Column, height: Column) -> Column:
        own = F.floor(place / F.pow(F.lit(FANOUT), height)).cast("int")
        first = own - own % FANOUT
        return F.struct(F.array_join(F.slice(level, first + 1, own - first), "").alias("left"),
                        F.array_join(F.slice(level, own + 2, first + FANOUT - 1 - own), "").alias("right"))
    return F.transform(F.slice(levels, F.lit(1), F.size(levels) - 1), step)


def _stored_levels(leaves: DataFrame) -> list[DataFrame]:
    """The stored levels of all trees, leaves first; each tree's last one holds its root alone."""
    levels = [leaves]
    while levels[-1].where(F.col("_n") > 1).limit(1).count():
        up = _subtrees(levels[-1].select("_tree", "_n", "_at", "_digest"), []).select(
            "_tree", F.ceil(F.col("_n") / F.lit(FANOUT ** LEVELS_APART)).alias("_n"), F.col("_block").alias("_at"),
            F.element_at(F.element_at("_levels", -1), 1).alias("_digest"))
        levels.append(materialize(up, new_folder(leaves.sparkSession, "manifest-level")))
    return levels


def _roots(levels: Sequence[DataFrame]) -> DataFrame:
    """(_tree, _digest) of every tree."""
    return reduce(DataFrame.unionByName, [x.where(F.col("_n") == 1).select("_tree", "_digest") for x in levels])


def _with_paths(levels: Sequence[DataFrame], above: DataFrame, carried: Sequence[str], given: Sequence[str]) -> DataFrame:
    """The lowest level's nodes with their siblings up to the root.

    ``above`` has a row for each ``_tree``: the siblings ``_path`` of its root and the columns
    ``given``, which every node of the tree receives. Subtrees are regenerated from the top down.
    """
    paths = None
    for height in range(len(levels) - 1, -1, -1):
        own = list(carried) if height == 0 else []
        level = levels[height].select("_tree", "_n", "_at", "_digest", *own)
        # A tree's root takes its siblings from above; it is one row per tree.
        found = level.where(F.col("_n") == 1).join(above, "_tree").drop("_n")
        if paths is not None:
            tops = paths.select("_tree", F.col("_at").alias("_block"), "_path", *given)
            grown = (_subtrees(level, own).join(tops, ["_tree", "_block"])
                     .select("_tree", "_path", *given, F.explode(F.transform("_nodes", lambda x, i: F.struct(
                         x.alias("node"), _siblings(F.col("_levels"), i).alias("path")))).alias("_each")))
            found = found.unionByName(grown.select(
                "_tree", "_each.node.*", F.concat("_each.path", "_path").alias("_path"), *given))
        paths = found
    return paths


def with_proofs(rows: DataFrame, part: str, row_id: str, digest: str) -> DataFrame:
    """Adds to every row its ``subroot``, the ``root`` and ``path``, the siblings from its leaf to the root.

    ``part`` names the column of part names, ``row_id`` that of the ids and ``digest`` that of the
    leaf digests. All columns of ``rows`` are kept under their names; they are stored with the
    digests, so give only what the result needs. ``folded(leaf, path)`` gives the root again.
    """
    names = rows.columns
    plain = [f"_c{i}" for i in range(len(names))]  # names that clash with no other
    at = dict(zip(names, plain))
    leaves = rows.toDF(*plain).withColumns({
        # Null comes first; Spark compares strings by their bytes.
        "_tree": F.coalesce(F.concat(F.lit("="), F.col(at[part]).cast("string")), F.lit("")),
        "_digest": F.col(at[digest])})
    leaves = materialize(leaves, new_folder(rows.sparkSession, "manifest-leaves"))
    # The last column only lets rows that are equal in all others spread over partitions.
    leaves = _numbered(leaves.withColumn("_copy", F.monotonically_increasing_id()), [at[row_id], "_digest", "_copy"])
    levels = _stored_levels(leaves)

    subroots = _roots(levels).select(F.lit("").alias("_tree"), F.col("_tree").alias("_part"), "_digest")
    parts = _stored_levels(_numbered(materialize(subroots, new_folder(rows.sparkSession, "manifest-subroots")), ["_part"]))
    top = _roots(parts).select("_tree", F.array().cast(PATH_TYPE).alias("_path"), F.col("_digest").alias("_root"))
    above = _with_paths(parts, top, ["_part"], ["_root"]).select(
        F.col("_part").alias("_tree"), "_path", "_root", F.col("_digest").alias("_subroot"))
    above = materialize(above, new_folder(rows.sparkSession, "manifest-parts"))
    proofs = _with_paths(levels, above, plain, ["_root", "_subroot"])
    return proofs.select(*[F.col(p).alias(n) for n, p in at.items()], F.col("_subroot").alias("subroot"),
                         F.col("_root").alias("root"), F.col("_path").alias("path"))
