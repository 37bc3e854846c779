"""Title keywords by mean TF-IDF, overall or per group, computed relationally.

Each titled row is a document. Identical titles give identical vectors, so
the work runs over distinct (group, title) pairs weighted by how many rows
carry them: term frequencies, vocabulary, document frequencies and L2
norms are computed once per distinct title. A hot title that fills a tenth
of the table costs one row here. Vocabulary, N and IDF are per group, all in
one plan, so per-group fitting needs no driver loop.

Weights follow the smoothed form: idf = ln((1 + N) / (1 + df)) + 1, weight =
count * idf, L2-normalised per document over the kept terms; a term's score
is the sum of its weights over all documents divided by N.
"""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelens.functions.numeric import cents_mean, r3, r6
from pricelens.session import materialize

TOKEN_PATTERN = r"\b[a-z]{2,}\b"


@lru_cache(maxsize=1)
def english_stop_words() -> tuple[str, ...]:
    """Spark ML's default English stop-word list."""
    from pyspark.ml.feature import StopWordsRemover

    return tuple(StopWordsRemover.loadDefaultStopWords("english"))


def title_tokens(col: str, stop_words: tuple[str, ...] | None = None) -> F.Column:
    """Lower-cased word tokens of a title with stop words removed, in order."""
    stops = F.array(*[F.lit(w) for w in (stop_words or english_stop_words())])
    return F.filter(F.regexp_extract_all(F.lower(F.col(col)), F.lit(TOKEN_PATTERN), 0),
                    lambda t: ~F.array_contains(stops, t))


def with_bigrams(tokens: F.Column) -> F.Column:
    """Tokens followed by the bigrams of adjacent tokens.

    ``tokens`` should be a column reference (tokens computed in an earlier
    projection), since it is read several times here.
    """
    rest = F.slice(tokens, 2, F.greatest(F.size(tokens) - 1, F.lit(0)))
    pairs = F.zip_with(tokens, rest, lambda a, b: F.concat(a, F.lit(" "), b))
    return F.concat(tokens, F.filter(pairs, lambda x: x.isNotNull()))


def top_keywords(docs: DataFrame, text: str = "title", by: list[str] | None = None,
                 max_features: int = 500, n: int = 30, min_docs: int = 1) -> DataFrame:
    """Top ``n`` terms per group by mean TF-IDF weight (score to 6 places).

    ``docs`` holds one row per document; rows with a NULL text are ignored,
    and so are groups (when ``by`` is given) with fewer than ``min_docs``
    documents. The distinct
    (group, text) counts are written once to the checkpoint folder: every
    later step reads them, and they are far smaller than ``docs``.
    """
    by = by or []
    d = docs.filter(F.col(text).isNotNull())
    distinct = materialize(d.groupBy(*by, text).agg(F.count("*").alias("m")))
    n_docs = distinct.groupBy(*by).agg(F.sum("m").alias("N")) if by else \
        distinct.agg(F.sum("m").alias("N"))
    if by and min_docs > 1:
        n_docs = n_docs.filter(F.col("N") >= min_docs)
        distinct = distinct.join(n_docs.select(*by), by, "left_semi")

    toks = distinct.select(*by, text, "m", title_tokens(text).alias("__toks"))
    # A text is one row here, so its terms are counted in place, without a shuffle.
    terms = toks.select(*by, text, "m", with_bigrams(F.col("__toks")).alias("__terms"))
    counted = F.transform(F.array_distinct("__terms"), lambda t: F.struct(
        t.alias("term"), F.size(F.filter("__terms", lambda x: x == t)).cast("long").alias("tf")))
    tf = terms.select(*by, text, "m", F.inline(counted))
    totals = tf.groupBy(*by, "term").agg(F.sum(F.col("tf") * F.col("m")).alias("total"),
                                         F.sum("m").alias("df"))
    if by:
        w = Window.partitionBy(*by).orderBy(F.col("total").desc(), F.col("term"))
        vocab = totals.withColumn("__r", F.row_number().over(w)).filter(F.col("__r") <= max_features)
        vocab = vocab.join(n_docs, by)
    else:
        vocab = totals.orderBy(F.col("total").desc(), F.col("term")).limit(max_features) \
            .crossJoin(F.broadcast(n_docs))
    vocab = vocab.withColumn("idf", F.log((1 + F.col("N")) / (1 + F.col("df"))) + 1) \
        .select(*by, "term", "idf", "N")

    weighted = tf.join(vocab, [*by, "term"]).withColumn("w", F.col("tf") * F.col("idf"))
    norms = weighted.groupBy(*by, text).agg(F.sqrt(F.sum(F.col("w") * F.col("w"))).alias("norm"))
    scored = (weighted.join(norms, [*by, text])
              .groupBy(*by, "term", "N")
              .agg(F.sum(F.col("w") / F.col("norm") * F.col("m")).alias("s"))
              .withColumn("score", r6(F.col("s") / F.col("N"))))
    order = [F.col("score").desc(), F.col("term")]
    w2 = Window.partitionBy(*by).orderBy(*order) if by else Window.orderBy(*order)
    if by:
        ranked = scored.withColumn("rank", F.row_number().over(w2)).filter(F.col("rank") <= n)
    else:
        top = scored.orderBy(*order).limit(n)
        ranked = top.withColumn("rank", F.row_number().over(w2))
    return ranked.select(*by, F.col("rank").cast("int"), "term", "score")


def discount_group(df: DataFrame) -> DataFrame:
    return df.withColumn("grp", F.when(F.col("discount") < 0, F.lit("Discounted"))
                         .otherwise(F.lit("Full Price")))


def keywords_by_discount(games: DataFrame, max_features: int = 300, n: int = 20) -> DataFrame:
    return top_keywords(discount_group(games), by=["grp"], max_features=max_features, n=n)


def keywords_by_region(games: DataFrame, min_docs: int = 5, max_features: int = 300,
                       n: int = 15) -> DataFrame:
    """Top keywords per store region with at least ``min_docs`` titled rows."""
    return top_keywords(games, by=["region_name"], max_features=max_features, n=n,
                        min_docs=min_docs)


PATTERN_GRID = [("has_number", "Yes"), ("has_number", "No"), ("has_colon", "Yes"), ("has_colon", "No")]


def naming_patterns(features: DataFrame) -> DataFrame:
    """Original-price statistics by digit / colon flags; always four rows."""
    long = features.select(
        "original_price",
        F.inline(F.array(
            F.struct(F.lit("has_number").alias("pattern"), F.col("has_number").alias("flag")),
            F.struct(F.lit("has_colon").alias("pattern"), F.col("has_colon").alias("flag")))))
    long = long.withColumn("value", F.when(F.col("flag") == 1, F.lit("Yes")).otherwise(F.lit("No")))
    stats = long.groupBy("pattern", "value").agg(
        F.count("original_price").alias("count"), r3(cents_mean("original_price")).alias("mean"),
        r3(F.median("original_price")).alias("median"),
        r3(F.stddev_samp("original_price")).alias("std"))
    grid = features.sparkSession.createDataFrame(PATTERN_GRID, "pattern string, value string")
    return (grid.join(stats, ["pattern", "value"], "left")
            .select("pattern", "value", F.coalesce("count", F.lit(0)).cast("long").alias("count"),
                    "mean", "median", "std"))
