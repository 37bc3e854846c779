"""A Merkle manifest of a dataset: one root that vouches for every row.

Rows are the leaves of a tree, in order of their ids within a group. Every eight
neighbours are hashed to a parent, up to one root for each group and one for the
dataset. A node is labelled with the interval of leaf ranks that it covers. An
ancestor is then a node whose interval contains the leaf's, found by a join on
the interval's place at that level, and siblings are what remains of the parent's
interval. With its siblings up to the root, a row can be checked by itself.

Everything here is built-in Spark SQL. No step gathers more than eight nodes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelens.llm.storage import stored

FAN_OUT = 8

NO_PATH = "array<struct<left:string,right:string>>"


def row_digest(columns: list[str | Column]) -> Column:
    """SHA-256 over the columns of a row, in lower-case hex.

    A value is written as its length in UTF-8 bytes, a colon and the value, a
    null as ``-``, so that no two different rows read the same.
    """
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def _joined(nodes: Column) -> Column:
    return F.array_join(F.transform(nodes, lambda x: x["digest"]), "")


def numbered(leaves: DataFrame) -> DataFrame:
    """Leaves ``(grp, key, digest, ...)`` with their rank ``lo`` in the group, from 0, and its size ``n``.

    Leaves ascend by ``key``, and by digest where keys repeat. They are sorted in
    ranges; a rank is the place in its range plus the sizes of those before it.
    """
    order = ["grp", "key", "digest"]
    placed = stored(leaves.repartitionByRange(*order).sortWithinPartitions(*order)
                    .withColumn("place", F.monotonically_increasing_id()))
    piece = F.shiftright("place", 33)
    pieces = placed.groupBy("grp", piece.alias("piece")).agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("size"))
    group = Window.partitionBy("grp")
    before = group.orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    pieces = stored(pieces.select("grp", "piece", (F.coalesce(F.sum("size").over(before), F.lit(0)) - F.col("first")).alias("shift"),
                                  F.sum("size").over(group).alias("n")))
    return placed.withColumn("piece", piece).join(pieces, ["grp", "piece"]).withColumn(
        "lo", F.col("place") + F.col("shift")).drop("place", "piece", "shift")


def build(leaves: DataFrame) -> list[DataFrame]:
    """The tree over numbered leaves: one table of runs for each level, leaves first.

    A run holds up to ``FAN_OUT`` neighbours as ``nodes`` and is itself the node
    above them, with the interval ``lo`` to ``hi`` (exclusive). A group ends at
    the level where one run is left; a lone leaf is its own root.
    """
    largest = leaves.agg(F.max("n")).first()[0] or 0
    payload = [c for c in leaves.columns if c not in ("grp", "n", "lo", "digest")]
    nodes = leaves.withColumn("hi", F.col("lo") + 1)
    levels, width = [], 1
    while True:
        width *= FAN_OUT
        node = F.struct("lo", "hi", "digest", *(payload if not levels else []))
        runs = nodes.groupBy("grp", F.floor(F.col("lo") / width).alias("run")).agg(
            F.array_sort(F.collect_list(node)).alias("nodes"), F.max("n").alias("n"),
            F.min("lo").alias("lo"), F.max("hi").alias("hi"))
        runs = stored(runs.withColumn("digest", F.when(F.col("n") == 1, F.col("nodes")[0]["digest"]).otherwise(
            F.sha2(_joined(F.col("nodes")), 256))))
        levels.append(runs)
        if largest <= width:
            return levels
        nodes = runs.filter(F.col("n") > width)


def roots(levels: list[DataFrame]) -> DataFrame:
    """``(grp, digest)``: the root of every group."""
    out = None
    for level, runs in enumerate(levels):
        top = runs.filter(F.col("n") <= FAN_OUT ** (level + 1)).select("grp", "digest")
        out = top if out is None else out.union(top)
    return out


def _members(runs: DataFrame) -> DataFrame:
    """The nodes of each run as ``node``, with the siblings on the way up from them as ``path``."""
    one = runs.select("grp", "n", "path", "root", "nodes", F.explode("nodes").alias("node"))
    siblings = F.struct(_joined(F.filter("nodes", lambda x: x["hi"] <= F.col("node.lo"))).alias("left"),
                        _joined(F.filter("nodes", lambda x: x["lo"] >= F.col("node.hi"))).alias("right"))
    return one.select("grp", "node", "root", F.when(F.col("n") == 1, F.col("path")).otherwise(
        F.concat(F.array(siblings), F.col("path"))).alias("path"))


def with_paths(levels: list[DataFrame]) -> DataFrame:
    """``(grp, node, root, path)`` of every leaf.

    From the top down, a run is joined with the node one level up that contains
    its interval and takes over that node's path, so that what many leaves have
    in common is put together once.
    """
    above = None
    for level in range(len(levels) - 1, -1, -1):
        width, runs = FAN_OUT ** (level + 1), levels[level]
        if above is None:
            runs = runs.withColumn("root", F.col("digest")).withColumn("path", F.array().cast(NO_PATH))
        else:
            node = above.select(F.col("grp").alias("_grp"), F.floor(F.col("node.lo") / width).alias("_run"),
                                F.col("node.lo").alias("_lo"), F.col("node.hi").alias("_hi"), "root", "path")
            runs = runs.join(node, (F.col("grp") == F.col("_grp")) & (F.col("run") == F.col("_run"))
                             & (F.col("_lo") <= F.col("lo")) & (F.col("hi") <= F.col("_hi")), "left")
            runs = runs.withColumn("root", F.coalesce("root", "digest")).withColumn(
                "path", F.coalesce("path", F.array().cast(NO_PATH)))
        above = _members(runs)
        if level:
            above = stored(above)
    return above


def folded(digest: Column, path: Column) -> Column:
    """The root that a leaf's digest gives together with its siblings."""
    return F.aggregate(path, digest, lambda acc, s: F.sha2(F.concat(s["left"], acc, s["right"]), 256))


def row_proofs(rows: DataFrame, fields: list[str], group: str, key: str = "doc_id",
               received: dict[str, str] | None = None) -> DataFrame:
    """Each row's place in the manifest, and whether the row as received agrees with it.

    Returns ``key``, ``leaf``, ``subroot`` (of the rows with its ``group``),
    ``root``, ``proof_sha256`` (over all siblings up to the root),
    ``folded_root`` and ``verified``. ``fields`` go into the digest of a row;
    ``received`` names, for some of them, the column with the value that arrived
    elsewhere. Without it, every row is held against itself.

    A null group comes first, then groups in order of their UTF-8 bytes. Null
    keys come first in a group; rows with the same key ascend by their digest.
    No rows give no result.
    """
    arrived = [(received or {}).get(c, c) for c in fields]
    name = F.coalesce(F.concat(F.lit("+"), F.col(group).cast("string")), F.lit(""))
    leaves = stored(rows.select(name.alias("grp"), F.col(key).alias("key"), row_digest(fields).alias("digest"),
                                row_digest(arrived).alias("received")))
    groups = build(numbered(leaves))
    whole = build(numbered(roots(groups).select(F.lit("").alias("grp"), F.col("grp").alias("key"), "digest")))
    upper = stored(with_paths(whole).select(F.col("node.key").alias("grp"), F.col("path").alias("upper"), F.col("root").alias("top")))
    found = with_paths(groups).join(upper, "grp").select(
        "node", F.col("root").alias("subroot"), F.col("top").alias("root"), F.concat("path", "upper").alias("path"))
    siblings = F.array_join(F.transform("path", lambda s: F.concat(s["left"], s["right"])), "")
    return found.select(
        F.col("node.key").alias(key), F.col("node.digest").alias("leaf"), "subroot", "root",
        F.sha2(siblings, 256).alias("proof_sha256"), folded(F.col("node.received"), F.col("path")).alias("folded_root")
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
