"""Row positions, first-per-key and top-k helpers.

Spark has no row order, so "first" is always defined by explicit columns.
Positions over a whole table are computed without a single-task window:
rows are cut into ranges of the ordering key at approximate quantiles,
ranked inside each range in parallel, and shifted by the row count of the
ranges before them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelens.session import materialize
from pricelens.sources.io import written
from pricelens.sources.tables import condensed


def first_by(df: DataFrame, keys: list[str], order: list[Column | str], cols: list[str]) -> DataFrame:
    """One row per ``keys``: the columns of the row lowest in ``order``.

    Written as a partial aggregate (``min_by`` on a struct) so that a hot key
    is reduced map-side instead of sorted in one task.
    """
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    pick = F.min_by(F.struct(*[F.col(c) for c in cols]), F.struct(*order_cols))
    return df.groupBy(*keys).agg(pick.alias("__first")).select(*keys, *[F.col(f"__first.{c}").alias(c) for c in cols])


def top_k_per_group(df: DataFrame, group: list[str], order: list[Column], k: int,
                    rank_col: str = "rank") -> DataFrame:
    """Rows ranked 1..k within each group by ``order`` (a total order).

    The ``row_number() <= k`` filter lets Spark insert a partial
    window-group-limit before the shuffle, so each task ships at most k rows
    per group even when one group holds most of the data.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= k)


def top_k(df: DataFrame, order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first k rows by ``order`` with their rank 1..k.

    ``orderBy().limit(k)`` runs as a per-partition top-k plus a k-row merge;
    the rank window then sees only those k rows.
    """
    limited = df.orderBy(*order).limit(k)
    return limited.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def position_index(df: DataFrame, order_col: str, pos_col: str = "pos",
                   buckets: int | None = None) -> DataFrame:
    """Add ``pos`` = 1-based position of each row in ascending ``order_col``.

    ``order_col`` must be unique and non-NULL. The quantile boundaries are a
    one-row aggregate; the per-range counts have one row per range. The input
    is read three times (bounds, counts, ranks), so it is first written once
    to the checkpoint folder rather than recomputed from its sources.
    """
    spark = df.sparkSession
    df = materialize(df)
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    n = max(1, n)
    fracs = [i / n for i in range(1, n)]
    if fracs:
        bounds = df.agg(F.percentile_approx(order_col, fracs, 10000).alias("__bounds"))
    else:
        bounds = spark.range(1).select(F.array().cast("array<long>").alias("__bounds"))
    key = F.col(order_col)
    tagged = (df.crossJoin(F.broadcast(bounds))
              .withColumn("__bucket", F.size(F.filter("__bounds", lambda b: b < key)))
              .drop("__bounds"))
    local = tagged.withColumn(
        "__local", F.row_number().over(Window.partitionBy("__bucket").orderBy(order_col)))
    counts = tagged.groupBy("__bucket").agg(F.count("*").alias("__n"))
    offsets = counts.withColumn(
        "__offset",
        F.coalesce(F.sum("__n").over(Window.orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0))).drop("__n")
    return (local.join(F.broadcast(offsets), "__bucket")
            .withColumn(pos_col, (F.col("__offset") + F.col("__local")).cast("long"))
            .drop("__bucket", "__local", "__offset"))


def rank_within_groups(df: DataFrame, group: list[str], value: str, tie: str,
                       rank_col: str = "rank", buckets: int | None = None) -> DataFrame:
    """Add ``rank`` = 1-based position of each row within its group, in
    ascending (``value``, ``tie``) order; ``value`` must be non-NULL and
    (group, ``tie``) unique.

    A plain ``row_number`` window sorts each group in one task, so a group
    holding a third of the table would be one task. Here each group's rows are
    cut into ranges of ``value`` at approximate per-group quantiles (a
    partial aggregate, one row per group), ranked inside each (group, range)
    in parallel, and shifted by the row counts of the group's earlier ranges
    (one row per group and range). Equal values fall in one range, so the
    order across ranges is exact.
    """
    return _ranked(materialize(df), group, value, tie, rank_col, buckets)


def _ranked(df: DataFrame, group: list[str], value: str, tie: str, rank_col: str = "rank",
            buckets: int | None = None) -> DataFrame:
    """``rank_within_groups`` over rows that are written already."""
    n = max(1, buckets or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    fracs = [i / n for i in range(1, n)] or [0.5]
    # Ranges and offsets are few beside the rows. Written, their size is known, and
    # rows need not move to meet them: all rows of a group would go to one task.
    bounds = written(df.groupBy(*group).agg(F.percentile_approx(value, fracs, 10000).alias("__bounds")), "ranges")
    key = F.col(value)
    tagged = (df.join(condensed(bounds, bounds), group)
              .withColumn("__bucket", F.size(F.filter("__bounds", lambda b: b < key)))
              .drop("__bounds"))
    local = tagged.withColumn(
        "__local", F.row_number().over(Window.partitionBy(*group, "__bucket").orderBy(value, tie)))
    counts = tagged.groupBy(*group, "__bucket").agg(F.count("*").alias("__n"))
    before = Window.partitionBy(*group).orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = written(counts.withColumn("__offset", F.coalesce(F.sum("__n").over(before), F.lit(0))).drop("__n"), "ranges")
    return (local.join(condensed(offsets, offsets), [*group, "__bucket"])
            .withColumn(rank_col, (F.col("__offset") + F.col("__local")).cast("long"))
            .drop("__bucket", "__local", "__offset"))


# Rows of an answer that one task hands out.
ANSWER_ROWS = 10_000_000


def ranked_lists(askers: DataFrame, df: DataFrame, key: str, value: str, tie: str) -> DataFrame:
    """For each row of ``askers``, the whole list of its ``key``: the rows of ``df``
    with that key and their ``rank``, as in ``rank_within_groups``.

    Very many askers may want the same long list, so the answer can be far larger
    than both tables. It is therefore counted first, and the ranked rows are dealt
    by ``tie`` into parts that make about ``ANSWER_ROWS`` rows each.
    """
    df = materialize(df)
    asked = askers.groupBy(key).agg(F.count("*").alias("askers"))
    listed = df.groupBy(key).agg(F.count("*").alias("rows"))
    total = listed.join(asked, key).agg(F.sum(F.col("askers") * F.col("rows"))).first()[0] or 0
    parts = max(df.sparkSession.sparkContext.defaultParallelism, -(-total // ANSWER_ROWS))
    # Askers are only keys and ids. Each part meets all of them, so that no task gets a whole long list.
    return _ranked(df, [key], value, tie).repartition(parts, key, tie).join(condensed(askers, askers), key)


def running_totals(df: DataFrame, group: list[str], order: list[str], totals: dict[str, Column]) -> DataFrame:
    """Add, under each name of ``totals``, the sum of its column over the earlier rows of the group.

    (``group``, ``order``) must be unique and non-NULL. Rows are sorted in ranges
    and summed inside each one; the sums of earlier ranges are added from a table
    with one row per group and range. So a group that holds most rows is spread
    over many tasks.
    """
    keys = [*group, *order]
    placed = materialize(df.withColumns({f"__sum_{name}": value for name, value in totals.items()})
                         .repartitionByRange(*keys).sortWithinPartitions(*keys)
                         .withColumn("__place", F.monotonically_increasing_id()))
    placed = placed.withColumn("__range", F.shiftright("__place", 33))
    earlier = Window.partitionBy(*group).orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    inside = Window.partitionBy(*group, "__range").orderBy("__place").rowsBetween(Window.unboundedPreceding, -1)
    ranges = placed.groupBy(*group, "__range").agg(*[F.sum(f"__sum_{name}").alias(f"__sum_{name}") for name in totals]).select(
        *group, "__range", *[F.coalesce(F.sum(f"__sum_{name}").over(earlier), F.lit(0)).alias(name) for name in totals])
    local = placed.withColumns({f"__sum_{name}": F.coalesce(F.sum(f"__sum_{name}").over(inside), F.lit(0)) for name in totals})
    return local.join(ranges, [*group, "__range"]).select(
        *df.columns, *[(F.col(name) + F.col(f"__sum_{name}")).alias(name) for name in totals])


# Most distinct values of a group whose counts one task holds, and the parts that
# a range of values is cut into when there are more.
COUNTED_VALUES = 100_000
_PARTS = 1024


def exact_quantiles(df: DataFrame, by: list[str], value: str, fractions: list[float],
                    most: int = COUNTED_VALUES) -> DataFrame:
    """``(*by, q)``: exact quantiles of the non-NULL values of each group, by linear interpolation.

    Values are first counted. If some group has more than ``most`` different
    ones, the range that holds a quantile is cut into parts, whose counts tell in
    which of them it lies. That is repeated until a single value is left, so no
    task ever holds a group's values. Without ``by`` there is one row, with a
    NULL ``q`` if there are no values.
    """
    counted = written(df.filter(F.col(value).isNotNull()).groupBy(*by, F.col(value).cast("double").alias("__v"))
                      .agg(F.count("*").alias("__n")), "quantiles")
    widest = counted.groupBy(*by).agg(F.count("*").alias("values")).agg(F.max("values")).first()[0] or 0
    if widest <= most:
        return counted.groupBy(*by).agg(F.percentile("__v", fractions, F.col("__n")).alias("q"))

    counted = counted.select(F.struct(F.lit(0), *by).alias("__grp"), "__v", "__n")
    position = F.transform(F.array(*[F.lit(float(p)) for p in fractions]), lambda p: p * (F.col("total") - 1))
    ranks = F.array_distinct(F.flatten(F.transform(position, lambda h: F.array(F.floor(h), F.ceil(h)))))
    totals = written(counted.groupBy("__grp").agg(F.sum("__n").alias("total"), F.min("__v").alias("lo"), F.max("__v").alias("hi")), "quantiles")
    ranges = totals.select("__grp", F.explode(ranks).alias("rank"), "lo", "hi", F.lit(0).cast("long").alias("below"))
    while not (ranges := written(ranges, "quantiles")).filter("lo < hi").isEmpty():
        part = F.when(F.col("lo") == F.col("hi"), 0).otherwise(F.least(
            F.floor((F.col("__v") - F.col("lo")) / (F.col("hi") - F.col("lo")) * _PARTS), F.lit(_PARTS - 1)))
        parts = (counted.join(ranges, "__grp").filter(F.col("__v").between(F.col("lo"), F.col("hi")))
                 .groupBy("__grp", "rank", "below", part.alias("part"))
                 .agg(F.sum("__n").alias("n"), F.min("__v").alias("lo"), F.max("__v").alias("hi")))
        earlier = Window.partitionBy("__grp", "rank").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
        ranges = (parts.withColumn("below", F.col("below") + F.coalesce(F.sum("n").over(earlier), F.lit(0)))
                  .filter(F.col("rank").between(F.col("below"), F.col("below") + F.col("n") - 1))
                  .select("__grp", "rank", "lo", "hi", "below"))
    found = totals.join(ranges.groupBy("__grp").agg(F.map_from_entries(F.collect_list(F.struct("rank", "lo"))).alias("at")), "__grp")

    def between(h: Column) -> Column:
        low, high = F.element_at("at", F.floor(h)), F.element_at("at", F.ceil(h))
        return F.when(low == high, low).otherwise((F.ceil(h) - h) * low + (h - F.floor(h)) * high)

    return found.select(*[F.col(f"__grp.{c}").alias(c) for c in by], F.transform(position, between).alias("q"))
