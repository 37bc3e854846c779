"""Descriptive statistics, outlier fences, quartile bins, histograms and box plots.

Global statistics are one-row aggregates joined back with a broadcast of that
single row. Grouped statistics are partial aggregates; exact quartiles are found
by narrowing ranges of values where a group has too many different ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.functions.numeric import cents_mean, r2, r3, r4
from pricelens.operators.order import exact_quantiles, first_by
from pricelens.session import materialize
from pricelens.sources.io import written

CORR_VARS = ["price", "hourly_wage_usd", "hours_to_afford"]


def correlation_matrix(df: DataFrame, cols: list[str] = CORR_VARS) -> DataFrame:
    """Pearson r (4 places) for every ordered pair, over pairwise complete rows.

    NULL when either variable is constant on those rows or fewer than two
    rows remain. Computed as covariance over the product of standard
    deviations so that a constant column never raises.
    """
    aggs = []
    pairs = []
    for i, x in enumerate(cols):
        for j, y in enumerate(cols):
            if j < i:
                continue
            both = F.col(x).isNotNull() & F.col(y).isNotNull()
            xv, yv = F.when(both, F.col(x)), F.when(both, F.col(y))
            tag = f"{i}_{j}"
            aggs += [F.covar_samp(xv, yv).alias(f"c_{tag}"), F.stddev_samp(xv).alias(f"sx_{tag}"),
                     F.stddev_samp(yv).alias(f"sy_{tag}"), F.count(xv).alias(f"n_{tag}")]
            pairs.append((i, j, tag))
    one = df.agg(*aggs)
    rows = []
    for i, j, tag in pairs:
        sx, sy, n = F.col(f"sx_{tag}"), F.col(f"sy_{tag}"), F.col(f"n_{tag}")
        ok = (n >= 2) & (sx > 0) & (sy > 0)
        r = F.when(ok, F.lit(1.0) if i == j else r4(F.col(f"c_{tag}") / (sx * sy)))
        rows.append(F.struct(F.lit(cols[i]).alias("x"), F.lit(cols[j]).alias("y"), r.alias("r")))
        if i != j:
            rows.append(F.struct(F.lit(cols[j]).alias("x"), F.lit(cols[i]).alias("y"), r.alias("r")))
    return one.select(F.inline(F.array(*rows)))


def describe(df: DataFrame, by: str, col: str) -> DataFrame:
    """count; mean, median, sample std, min, max (3 places); skewness and
    excess kurtosis (population forms, 4 places), NULL on zero variance."""
    v = F.col(col)
    varp = F.var_pop(v)
    return df.groupBy(by).agg(
        F.count(v).alias("count"), r3(cents_mean(v)).alias("mean"), r3(F.median(v)).alias("median"),
        r3(F.stddev_samp(v)).alias("std"), r3(F.min(v)).alias("min"), r3(F.max(v)).alias("max"),
        F.when(varp > 0, r4(F.skewness(v))).alias("skewness"),
        F.when(varp > 0, r4(F.kurtosis(v))).alias("kurtosis"))


def iqr_bounds(df: DataFrame, col: str = "price", k: float = 1.5) -> DataFrame:
    """Exact quartiles by linear interpolation, IQR and the outlier fences."""
    q = exact_quantiles(df, [], col, [0.25, 0.75])
    return (q.select(F.col("q")[0].alias("q1"), F.col("q")[1].alias("q3"))
            .withColumn("iqr", F.col("q3") - F.col("q1"))
            .withColumn("lower", F.col("q1") - F.lit(k) * F.col("iqr"))
            .withColumn("upper", F.col("q3") + F.lit(k) * F.col("iqr")))


def iqr_outliers(df: DataFrame, bounds: DataFrame, col: str = "price") -> DataFrame:
    """Label each row Outlier (strictly outside the fences) or Normal."""
    # ``bounds`` is a one-row aggregate, so the broadcast is bounded.
    b = F.broadcast(bounds.select("lower", "upper"))
    out = (F.col(col) < F.col("lower")) | (F.col(col) > F.col("upper"))
    return (df.crossJoin(b)
            .withColumn("label", F.when(out, F.lit("Outlier")).otherwise(F.lit("Normal")))
            .drop("lower", "upper"))


QUARTILE_LABELS = ["Q1 (Lowest)", "Q2", "Q3", "Q4 (Highest)"]


def region_wages(aff: DataFrame) -> DataFrame:
    """Each region's wage, from its row with the lowest (offer_id, country_code)."""
    return first_by(aff, ["region"], ["offer_id", "country_code"], ["hourly_wage_usd"])


def wage_quartiles(wages: DataFrame, col: str = "hourly_wage_usd") -> DataFrame:
    """Bin each value at the quartile values; right-closed, minimum in Q1.

    When edges coincide a value goes to the lowest bin that holds it.
    """
    edges = exact_quantiles(wages, [], col, [0.25, 0.5, 0.75]).withColumnRenamed("q", "e")
    v = F.col(col)
    label = (F.when(v <= F.col("e")[0], F.lit(QUARTILE_LABELS[0]))
             .when(v <= F.col("e")[1], F.lit(QUARTILE_LABELS[1]))
             .when(v <= F.col("e")[2], F.lit(QUARTILE_LABELS[2]))
             .otherwise(F.lit(QUARTILE_LABELS[3])))
    # One-row edges: bounded broadcast.
    return wages.crossJoin(F.broadcast(edges)).withColumn("quartile", label).drop("e")


def quartile_summary(q: DataFrame) -> DataFrame:
    return q.groupBy("quartile").agg(
        r2(cents_mean("hourly_wage_usd")).alias("mean_wage"), r2(F.min("hourly_wage_usd")).alias("min_wage"),
        r2(F.max("hourly_wage_usd")).alias("max_wage"), F.count("*").alias("regions"))


def histogram(df: DataFrame, chart: str, by: str, col: str, bins: int,
              shared_range: bool = False) -> DataFrame:
    """Equal-width bin counts per group; only non-empty bins are returned.

    Bin i covers [lo + (i-1)w, lo + iw); the last bin also holds the maximum
    and a zero range puts every value in bin 1.
    """
    # The rows are counted per value in one pass; ranges and bins come from the counts.
    vals = written(
        df.select(F.col(by).cast("string").alias("grp"), F.col(col).alias("v"))
        .filter(F.col("v").isNotNull() & F.col("grp").isNotNull())
        .groupBy("grp", "v").agg(F.count("*").alias("n")), "histogram")
    edges = [F.min("v").alias("lo_"), F.max("v").alias("hi_")]
    joined = vals.crossJoin(vals.agg(*edges)) if shared_range else vals.join(vals.groupBy("grp").agg(*edges), "grp")
    width = (F.col("hi_") - F.col("lo_")) / F.lit(float(bins))
    idx = F.when(F.col("hi_") == F.col("lo_"), F.lit(1)).otherwise(
        F.least(F.floor((F.col("v") - F.col("lo_")) / width).cast("int") + 1, F.lit(bins)))
    counted = (joined.withColumn("bin", idx)
               .groupBy("grp", "bin", "lo_", "hi_").agg(F.sum("n").alias("count")))
    w = (F.col("hi_") - F.col("lo_")) / F.lit(float(bins))
    return counted.select(
        F.lit(chart).alias("chart"), "grp", F.col("bin").cast("int").alias("bin"),
        (F.col("lo_") + (F.col("bin") - 1) * w).alias("lo"),
        (F.col("lo_") + F.col("bin") * w).alias("hi"), "count")


def box_summary(df: DataFrame, chart: str, by: str, col: str) -> DataFrame:
    """Quartiles, whiskers (furthest values within 1.5 IQR) and outlier counts.

    The two-column values are read twice (quartiles, then whiskers), so they
    are written once to the checkpoint folder instead of being recomputed.
    """
    vals = materialize(
        df.select(F.col(by).cast("string").alias("grp"), F.col(col).cast("double").alias("v"))
        .filter(F.col("v").isNotNull() & F.col("grp").isNotNull()))
    q = (exact_quantiles(vals, ["grp"], "v", [0.25, 0.5, 0.75])
         .select("grp", F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"),
                 F.col("q")[2].alias("q3")))
    lo_f = F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))
    hi_f = F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))
    inside = (F.col("v") >= lo_f) & (F.col("v") <= hi_f)
    agg = vals.join(written(q, "box_quartiles"), "grp").groupBy("grp", "q1", "median", "q3").agg(
        F.min(F.when(inside, F.col("v"))).alias("whisker_lo"),
        F.max(F.when(inside, F.col("v"))).alias("whisker_hi"),
        F.count_if(~inside).alias("outliers"))
    return agg.select(F.lit(chart).alias("chart"), "grp", "q1", "median", "q3",
                      "whisker_lo", "whisker_hi", "outliers")


def outlier_share_by(labelled: DataFrame, by: str = "region") -> DataFrame:
    """Rows, outliers and their share (4 places) per group."""
    return labelled.groupBy(by).agg(
        F.count("*").alias("rows"), F.count_if(F.col("label") == "Outlier").alias("outliers")) \
        .withColumn("share", r4(F.col("outliers") / F.col("rows")))
