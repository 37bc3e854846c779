"""Region features, clustering, projection and the price / pay-off models.

All fitting uses Spark MLlib estimators over DataFrames; category encoders
live inside each saved ``PipelineModel`` so scoring needs no side tables.
The hold-out split is a pure hash of the seed and the row key, so every
model and every run sees the same split without materialising it.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import PCA, Bucketizer, Imputer, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelens.functions.numeric import r3, r4, r5
from pricelens.session import materialize
from pricelens.sources.io import written

SEED = 42
TEST_SHARE = 0.25
FEATURES = ["avg_price", "median_price", "std_price", "wage", "avg_hours", "platforms"]
PAYOFF_FEATURES = ["original_filled", "discount_pct", "days_since_release", "hourly_wage_usd",
                   "region_code_n", "os_code_n"]


# --- region features, scaling, clustering, projection -------------------------


def region_features(aff: DataFrame) -> DataFrame:
    agg = aff.groupBy("region").agg(
        F.avg("price").alias("avg_price"), F.median("price").alias("median_price"),
        F.coalesce(F.stddev_samp("price"), F.lit(0.0)).alias("std_price"),
        F.min_by("hourly_wage_usd", F.struct("offer_id", "country_code")).alias("wage"),
        F.avg("hours_to_afford").alias("avg_hours"),
        F.count_distinct("platform").alias("platforms"))
    return agg.fillna(0, FEATURES)


def standardize(features: DataFrame, cols: list[str] = FEATURES) -> DataFrame:
    """z = (x - mean) / population std over all rows; a constant column gives 0."""
    stats = features.agg(*[F.avg(c).alias(f"m_{c}") for c in cols],
                         *[F.stddev_pop(c).alias(f"s_{c}") for c in cols])
    # One-row statistics: a bounded broadcast.
    j = features.crossJoin(F.broadcast(stats))
    z = [F.when(F.col(f"s_{c}") > 0, (F.col(c) - F.col(f"m_{c}")) / F.col(f"s_{c}"))
         .otherwise(F.lit(0.0)).alias(f"z_{c}") for c in cols]
    return j.select("region", *z)


def _vectors(df: DataFrame, cols: list[str], out: str = "features") -> DataFrame:
    return VectorAssembler(inputCols=cols, outputCol=out).transform(df)


def _nearest(x: str, centres: list[list[list[float]]]) -> Column:
    """Per start, ``(distance, cluster)`` of the centre nearest to the vector ``x`` (squared Euclidean)."""
    def distance(c):
        return F.aggregate(F.zip_with(F.col(x), c, lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda s, d: s + d)

    return F.transform(F.lit(centres), lambda start: F.array_min(F.transform(
        start, lambda c, i: F.struct(distance(c).alias("distance"), i.alias("cluster")))))


def _first_centres(data: DataFrame, k: int, restarts: int, seed: int) -> list[list[list[float]]]:
    """``k`` centres for each start, drawn one by one with a chance that grows with
    the squared distance to those before. Each draw is one pass for all starts."""
    centres = [[] for _ in range(restarts)]
    for step in range(k):
        near = _nearest("x", centres) if step else None
        draws = []
        for start in range(restarts):
            chance = (F.pmod(F.xxhash64("region", F.lit(seed), F.lit(start), F.lit(step)), F.lit(1 << 30)) + 0.5) / (1 << 30)
            weight = near[start]["distance"] if step else F.lit(1.0)
            # The least of exponential variates with these rates is such a draw.
            wait = F.when(weight > 0, -F.log(chance) / weight).otherwise(F.lit(float("inf")))
            draws.append(F.min_by("x", F.struct(wait, F.col("region"))).alias(f"c{start}"))
        for start, drawn in enumerate(data.agg(*draws).first()):
            centres[start].append(list(drawn))
    return centres


def cluster_regions(scaled: DataFrame, k: int = 4, restarts: int = 10, seed: int = SEED,
                    order_by: str = "z_avg_hours", passes: int = 100) -> DataFrame:
    """K-means, best of ``restarts`` seeded starts (lowest sum of squared distances);
    clusters renumbered by their centroid's ``order_by`` value.

    All starts move on together: a pass over the data assigns every row in each
    of them and averages the new centres, until none moves.
    """
    zcols = [c for c in scaled.columns if c.startswith("z_")]
    data = materialize(scaled.select("region", F.array(*[F.col(c).cast("double") for c in zcols]).alias("x")))
    if data.isEmpty():
        return data.select("region", F.lit(0).alias("cluster"))
    centres, costs = _first_centres(data, k, restarts, seed), []
    for _ in range(passes):
        assigned = data.select("x", F.posexplode(_nearest("x", centres)).alias("start", "near"))
        means = F.array(*[F.avg(F.get("x", j)) for j in range(len(zcols))])
        found = assigned.groupBy("start", "near.cluster").agg(means.alias("centre"), F.sum("near.distance").alias("cost")).collect()
        moved = [[list(c) for c in start] for start in centres]  # a centre without rows stays
        costs = [0.0] * restarts
        for r in found:
            moved[r["start"]][r["cluster"]] = list(r["centre"])
            costs[r["start"]] += r["cost"]
        if all(abs(a - b) < 1e-12 for old, new in zip(centres, moved) for c, d in zip(old, new) for a, b in zip(c, d)):
            break
        centres = moved
    best = centres[min(range(restarts), key=costs.__getitem__)]
    best = sorted(best, key=lambda c: c[zcols.index(order_by)])
    return data.select("region", _nearest("x", [best])[0]["cluster"].cast("int").alias("cluster"))


def project_pca(scaled: DataFrame, k: int = 2) -> DataFrame:
    """Leading principal components, each signed so its largest-magnitude
    loading is positive, with explained-variance ratios."""
    zcols = [c for c in scaled.columns if c.startswith("z_")]
    data = _vectors(scaled, zcols)
    model = PCA(k=k, inputCol="features", outputCol="pcs").fit(data)
    pc = model.pc.toArray()
    signs = []
    for j in range(k):
        col = pc[:, j]
        big = max(range(len(col)), key=lambda i: abs(col[i]))
        signs.append(1.0 if col[big] >= 0 else -1.0)
    ratios = list(model.explainedVariance.toArray())
    arr = vector_to_array(F.col("pcs"))
    return model.transform(data).select(
        "region", *[(arr[j] * F.lit(signs[j])).alias(f"pc{j + 1}") for j in range(k)],
        *[F.lit(float(ratios[j])).alias(f"ratio{j + 1}") for j in range(k)])


def cluster_profiles(clusters: DataFrame, features: DataFrame) -> DataFrame:
    return (clusters.join(features, "region").groupBy("cluster").agg(
        F.count("*").alias("regions"), r3(F.avg("avg_price")).alias("avg_price"),
        r3(F.avg("wage")).alias("wage"), r3(F.avg("avg_hours")).alias("avg_hours"),
        r3(F.avg("platforms")).alias("platforms")))


# --- encodings and split --------------------------------------------------------


def category_codes(df: DataFrame, col: str, name: str | None = None,
                   null_as_empty: bool = False) -> DataFrame:
    """Zero-based codes of the sorted distinct values; NULL gets -1."""
    v = F.coalesce(F.col(col), F.lit("")) if null_as_empty else F.col(col)
    distinct = df.select(v.alias("value")).distinct()
    known = distinct.filter(F.col("value").isNotNull())
    w = Window.partitionBy(F.lit(name or col)).orderBy("value")
    coded = known.withColumn("code", (F.row_number().over(w) - 1).cast("int"))
    nulls = distinct.filter(F.col("value").isNull()).withColumn("code", F.lit(-1))
    return coded.unionByName(nulls).select(F.lit(name or col).alias("col"), "value", "code")


def is_test(*keys: Column | str, seed: int = SEED, share: float = TEST_SHARE) -> Column:
    """Deterministic hold-out flag: a hash of the seed and the row key."""
    h = F.xxhash64(F.lit(seed), *[F.col(k) if isinstance(k, str) else k for k in keys])
    return F.pmod(h, F.lit(10000)) < F.lit(int(share * 10000))


def indexer(col: str, out: str) -> StringIndexer:
    """Sorted-order codes; unseen and NULL values share one extra code."""
    return StringIndexer(inputCol=col, outputCol=out, stringOrderType="alphabetAsc",
                         handleInvalid="keep")


def as_numbers(*codes: str) -> SQLTransformer:
    """Category codes as plain numbers (``<code>_n``).

    Trees then split them like any other number, so the number of categories
    has no limit.
    """
    columns = ", ".join(f"`{c}` + 0 AS `{c}_n`" for c in codes)
    return SQLTransformer(statement=f"SELECT *, {columns} FROM __THIS__")


def exact_median(df: DataFrame, col: str) -> DataFrame:
    return df.agg(F.median(col).alias("m"))


def impute_median(df: DataFrame, col: str, train_flag: str | None = None,
                  out: str | None = None) -> DataFrame:
    """Fill NULLs of ``col`` with the exact median over the training rows."""
    src = df.filter(~F.col(train_flag)) if train_flag else df
    m = exact_median(src, col)
    # One-row median: a bounded broadcast.
    return (df.crossJoin(F.broadcast(m))
            .withColumn(out or col, F.coalesce(F.col(col), F.col("m"))).drop("m"))


# --- models -----------------------------------------------------------------------


# Forests remember each row's node in every tree, so a pass over deep trees does not
# lead all rows down from the root again. The trees are the same.


def _forest_regressor(trees: int, subset: str, label: str) -> RandomForestRegressor:
    return RandomForestRegressor(numTrees=trees, featureSubsetStrategy=subset, maxDepth=12, maxBins=64,
                                 cacheNodeIds=True, labelCol=label, featuresCol="features", seed=SEED)


def _forest_classifier(trees: int, subset: str, label: str) -> RandomForestClassifier:
    return RandomForestClassifier(numTrees=trees, featureSubsetStrategy=subset, maxDepth=12, maxBins=64,
                                  cacheNodeIds=True, labelCol=label, featuresCol="features", seed=SEED)


def _bins(rows: DataFrame, cols: list[str], most: int) -> Bucketizer:
    """Bins for number columns: one for each value if there are at most ``most``,
    else ranges that hold about equally many rows. Outputs are named ``<col>_bin``."""
    few = {}
    for c in cols:
        values = [r[0] for r in rows.select(c).filter(F.col(c).isNotNull() & ~F.isnan(c)).distinct().limit(most + 1).collect()]
        if len(values) <= most:
            few[c] = sorted(values)
    many = [c for c in cols if c not in few]
    ranges = dict(zip(many, rows.approxQuantile(many, [k / most for k in range(1, most)], 0.1 / most))) if many else {}
    splits = []
    for c in cols:
        if c in few:
            values = few[c]
            cuts = [(a + b) / 2 for a, b in zip(values, values[1:])] or values or [0.0]
        else:
            cuts = ranges[c]
        splits.append([float("-inf"), *sorted(set(cuts)), float("inf")])
    return Bucketizer(splitsArray=splits, inputCols=cols, outputCols=[f"{c}_bin" for c in cols], handleInvalid="keep")


# Parts into which rows with equal bins are dealt before a forest draws its samples.
SAMPLE_PARTS = 16


def _spread(groups: DataFrame) -> DataFrame:
    """Groups written once, in as many parts as there are cores: each pass over them is short."""
    return materialize(groups.repartition(groups.sparkSession.sparkContext.defaultParallelism))


def fit_trees(train: DataFrame, encoders: list, features: list[str], estimator, key: list[str]) -> PipelineModel:
    """Fit a tree ensemble on counted groups of rows that are alike to its trees.

    Trees see a feature only by its bin. So training rows are grouped by their
    bins first, and each group is one row with a weight; boosting, which makes
    hundreds of passes, then reads these groups and not the table. Regression
    groups carry their mean target, which leaves splits and leaves as they are.
    Forests draw samples of rows: for them groups are dealt by ``key`` into parts,
    and classes are kept apart.

    The result scores rows that have the encoders' input columns.
    """
    label, boosted = estimator.getLabelCol(), isinstance(estimator, GBTRegressor)
    encoding = Pipeline(stages=encoders).fit(train)
    part = F.lit(0) if boosted else F.pmod(F.xxhash64(*key), F.lit(SAMPLE_PARTS))
    encoded = materialize(encoding.transform(train).select(*[F.col(c).cast("double").alias(c) for c in features],
                                                           F.col(label).cast("double").alias(label), part.alias("part")))
    bins = _bins(encoded, features, estimator.getMaxBins())
    names = bins.getOutputCols()
    classes = [label] if isinstance(estimator, RandomForestClassifier) else []
    groups = bins.transform(encoded).groupBy(*names, *classes, "part").agg(
        *([] if classes else [F.avg(label).alias(label)]), F.count("*").cast("double").alias("weight"))
    vectors = VectorAssembler(inputCols=names, outputCol="features", handleInvalid="keep")
    groups = _spread(vectors.transform(groups).select("features", label, "weight"))
    return PipelineModel([*encoding.stages, bins, vectors, estimator.setWeightCol("weight").fit(groups)])


def predict(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """``rows`` with the ``prediction`` of a tree ensemble that has few features.

    Many rows are then alike to the trees. Each set of equal features is led through
    all trees once, and its prediction is joined back to the rows.
    """
    *encoders, vectors, trees = model.stages
    features = vectors.getInputCols()
    encoded = PipelineModel(encoders).transform(rows)
    alike = PipelineModel([vectors, trees]).transform(encoded.select(*features).distinct())
    alike = written(alike.select(*[F.col(c).alias(f"__{c}") for c in features], "prediction"), "predictions")
    same = [F.col(c).eqNullSafe(F.col(f"__{c}")) for c in features]
    return encoded.join(alike, same).drop(*[f"__{c}" for c in features])


def price_model_rows(aff: DataFrame) -> DataFrame:
    rows = aff.filter((F.col("price") > 0) & F.col("hourly_wage_usd").isNotNull())
    return rows.withColumn("is_test", is_test("offer_id", "country_code"))


def fit_price_model(aff: DataFrame, trees: int = 150):
    """Forest of price on wage, platform code and plan-tier code.

    Returns (model, test predictions with actual and r3 predicted).
    """
    rows = price_model_rows(aff)
    rows = materialize(rows.select("offer_id", "country_code", "platform", "plan_tier", "hourly_wage_usd", "price", "is_test"))
    # Offers of a country share its wage, so there are few different features: equal
    # ones are one weighted row, dealt into parts from which the forest draws its samples.
    part = F.pmod(F.xxhash64("offer_id", "country_code"), F.lit(SAMPLE_PARTS))
    groups = _spread(rows.filter(~F.col("is_test")).groupBy("platform", "plan_tier", "hourly_wage_usd", part.alias("part")).agg(
        F.avg("price").alias("price"), F.count("*").cast("double").alias("weight")))
    pipe = Pipeline(stages=[
        indexer("platform", "platform_code"), indexer("plan_tier", "tier_code"),
        as_numbers("platform_code", "tier_code"),
        VectorAssembler(inputCols=["hourly_wage_usd", "platform_code_n", "tier_code_n"], outputCol="features"),
        _forest_regressor(trees, "all", "price").setWeightCol("weight")])
    model = pipe.fit(groups)
    pred = model.transform(rows.filter(F.col("is_test"))).select(
        "offer_id", "country_code", F.col("price").alias("actual"),
        r3("prediction").alias("predicted"))
    return model, pred


DISCOUNT_LABELS = ["Discounted", "Full Price"]


def discount_model_rows(games: DataFrame) -> DataFrame:
    rows = games.withColumn("is_test", is_test("listing_id")) \
        .withColumn("os", F.coalesce(F.col("platforms"), F.lit("")))
    rows = impute_median(rows, "original_price", train_flag="is_test", out="original_filled")
    return rows.withColumn("label", (F.col("discount") < 0).cast("double"))


def fit_discount_model(games: DataFrame, trees: int = 150):
    games = materialize(games.select("listing_id", "region_name", "platforms", "original_price", "discount"))
    rows = discount_model_rows(games)
    model = fit_trees(
        rows.filter(~F.col("is_test")),
        [indexer("region_name", "region_code"), indexer("os", "os_code"), as_numbers("region_code", "os_code")],
        ["original_filled", "region_code_n", "os_code_n"], _forest_classifier(trees, "sqrt", "label"), ["listing_id"])
    def lab(c: Column) -> Column:
        return F.when(c == 1.0, F.lit(DISCOUNT_LABELS[0])).otherwise(F.lit(DISCOUNT_LABELS[1]))

    pred = predict(model, rows.filter(F.col("is_test"))).select(
        "listing_id", lab(F.col("label")).alias("actual"), lab(F.col("prediction")).alias("predicted"))
    pred = pred.withColumn("result", F.when(F.col("actual") == F.col("predicted"), F.lit("Correct"))
                           .otherwise(F.lit("Wrong")))
    return model, pred


def payoff_model_rows(payoff_view: DataFrame) -> DataFrame:
    """Pay-off rows with a positive price and no NULL feature, with the
    hold-out flag and the buy-now label."""
    rows = (payoff_view.filter(F.col("current_price") > 0)
            .withColumn("os", F.coalesce(F.col("platforms"), F.lit("")))
            .dropna(subset=["original_price", "discount_pct", "hourly_wage_usd", "region"])
            # On its own, Spark leaves this check out where the days can't be NULL, and parses each date once.
            .filter(F.col("days_since_release").isNotNull()))
    buy = ((F.col("discount_pct") >= 20) | (F.col("original_price") <= 15)).cast("double")
    return rows.withColumn("is_test", is_test("listing_id", "country_code")) \
        .withColumn("buy_now", buy)


def _fit_payoff(rows: DataFrame, estimator) -> tuple[PipelineModel, DataFrame]:
    """The model fitted on the training rows, and the test rows with its predictions."""
    rows = materialize(rows.select("listing_id", "country_code", "region", "os", "original_price", "discount_pct",
                                   "days_since_release", "hourly_wage_usd", "is_test", estimator.getLabelCol()))
    encoders = [
        indexer("region", "region_code"), indexer("os", "os_code"), as_numbers("region_code", "os_code"),
        # Rows to score may lack a price: they get the median of the training rows.
        Imputer(inputCols=["original_price"], outputCols=["original_filled"], strategy="median")]
    model = fit_trees(rows.filter(~F.col("is_test")), encoders, PAYOFF_FEATURES, estimator, ["listing_id", "country_code"])
    return model, model.transform(rows.filter(F.col("is_test")))


def fit_payoff_regressor(rows: DataFrame, target: str, rounds: int = 200):
    gbt = GBTRegressor(maxIter=rounds, stepSize=0.05, maxDepth=4, maxBins=32, labelCol=target,
                       featuresCol="features", seed=SEED)
    model, scored = _fit_payoff(rows, gbt)
    pred = scored.select(
        "listing_id", "country_code", F.col(target).alias("actual"), F.col("prediction").alias("predicted"))
    return model, pred


def fit_buy_now(rows: DataFrame, trees: int = 150):
    rf = _forest_classifier(trees, "sqrt", "buy_now")
    model, scored = _fit_payoff(rows, rf)
    pred = scored.select(
        "listing_id", "country_code", F.col("buy_now").cast("int").alias("actual"),
        F.col("prediction").cast("int").alias("predicted"))
    return model, pred


# --- evaluation --------------------------------------------------------------------


def regression_metrics(pred: DataFrame, name: str) -> DataFrame:
    e = F.col("actual") - F.col("predicted")
    agg = pred.agg(
        F.avg(F.abs(e)).alias("mae"), F.sum(e * e).alias("sse"),
        F.var_pop("actual").alias("vp"), F.count("*").alias("n"),
        F.least(F.min("actual"), F.min("predicted")).alias("lo"),
        F.greatest(F.max("actual"), F.max("predicted")).alias("hi"))
    return agg.select(F.lit(name).alias("model"), r4("mae").alias("mae"),
                      r4(F.lit(1.0) - F.col("sse") / (F.col("vp") * F.col("n"))).alias("r2"),
                      "lo", "hi")


def accuracy(pred: DataFrame, name: str) -> DataFrame:
    ok = (F.col("actual").cast("string") == F.col("predicted").cast("string")).cast("double")
    return pred.agg(r5(F.avg(ok)).alias("accuracy")).select(F.lit(name).alias("model"), "accuracy")


def confusion_matrix(pred: DataFrame, name: str, labels: list[str]) -> DataFrame:
    spark = pred.sparkSession
    grid = spark.createDataFrame([(a, p) for a in labels for p in labels], "actual string, predicted string")
    counts = (pred.select(F.col("actual").cast("string").alias("actual"),
                          F.col("predicted").cast("string").alias("predicted"))
              .groupBy("actual", "predicted").agg(F.count("*").alias("count")))
    return (grid.join(counts, ["actual", "predicted"], "left")
            .select(F.lit(name).alias("model"), "actual", "predicted",
                    F.coalesce("count", F.lit(0)).cast("long").alias("count")))


def feature_importances(spark, model: PipelineModel, names: list[str], label: str) -> DataFrame:
    """Normalised impurity importances (5 places), ranked descending."""
    imp = model.stages[-1].featureImportances.toArray()
    total = float(sum(imp)) or 1.0
    rows = [(label, n, float(v) / total) for n, v in zip(names, imp)]
    df = spark.createDataFrame(rows, "model string, feature string, importance double")
    w = Window.partitionBy("model").orderBy(F.col("importance").desc(), F.col("feature"))
    return df.select("model", "feature", r5("importance").alias("importance"),
                     F.row_number().over(w).cast("int").alias("rank"))



def against_naive_guess(name: str, rows: DataFrame, pred: DataFrame, target: str, classes: bool = False) -> DataFrame:
    """Mean error of test predictions beside that of one constant guess, as one row.

    The guess is the training rows' exact median, or their commoner label (1 if
    equal) for 0/1 ``classes``, where the error is the share of wrong answers.
    """
    train = rows.filter(~F.col("is_test"))
    guess = train.agg(F.when(F.avg(target) >= 0.5, 1.0).otherwise(0.0).alias("guess") if classes else F.median(target).alias("guess"),
                      F.count("*").alias("train_rows"))
    # The guess is a single row.
    errors = pred.crossJoin(F.broadcast(guess)).groupBy("train_rows").agg(
        F.count("*").alias("test_rows"), F.avg(F.abs(F.col("actual") - F.col("predicted"))).alias("error"),
        F.avg(F.abs(F.col("actual") - F.col("guess"))).alias("naive_error"))
    return errors.select(F.lit(name).alias("model"), "train_rows", "test_rows", "error", "naive_error")
