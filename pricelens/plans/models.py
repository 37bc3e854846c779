"""Model jobs: region clustering and projection, price and pay-off models,
their evaluation, persistence and batch what-if scoring."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.operators import explore, models as m
from pricelens.operators.affordability import game_payoff, payoff_table
from pricelens.operators.order import first_by
from pricelens.plans.inputs import Inputs
from pricelens.session import materialize, new_work_dir, side_by_side
from pricelens.sources.io import read_metrics, write_metrics, write_table

PAYOFF_MODELS = ("work_hours", "play_hours", "buy_now")


def _scaled(inp: Inputs) -> tuple[DataFrame, DataFrame]:
    feats = m.region_features(inp.aff).persist()
    return feats, m.standardize(feats)


def region_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return m.region_features(Inputs(spark, data_dir).aff)


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    return m.standardize(m.region_features(Inputs(spark, data_dir).aff))


def cluster_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    _, scaled = _scaled(Inputs(spark, data_dir))
    return m.cluster_regions(scaled)


def project_pca(spark: SparkSession, data_dir: str) -> DataFrame:
    _, scaled = _scaled(Inputs(spark, data_dir))
    return m.project_pca(scaled)


def cluster_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    feats, scaled = _scaled(Inputs(spark, data_dir))
    return m.cluster_profiles(m.cluster_regions(scaled), feats)


def encode_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted zero-based codes of the categorical model inputs."""
    inp = Inputs(spark, data_dir)
    return (m.category_codes(inp.aff, "platform")
            .unionByName(m.category_codes(inp.aff, "affordability_tier"))
            .unionByName(m.category_codes(inp.payoff, "region"))
            .unionByName(m.category_codes(inp.payoff, "platforms", null_as_empty=True)))


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    # The median and the rows to fill both read the cleaned games: these are written once.
    games = materialize(Inputs(spark, data_dir).games.select("listing_id", "original_price"))
    return (m.impute_median(games, "original_price", out="original_filled")
            .select("listing_id", "original_price", "original_filled"))


def _training_inputs(spark: SparkSession, data_dir: str) -> Inputs:
    """Inputs whose games are cleaned and written once, for all models and joins that read them."""
    inp = Inputs(spark, data_dir)
    inp.games = materialize(inp.games)
    return inp


def _payoff_rows(inp: Inputs) -> DataFrame:
    return m.payoff_model_rows(payoff_table(inp.payoff, keep=("platforms",)))


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _payoff_rows(Inputs(spark, data_dir))
    return rows.select("listing_id", "country_code", "is_test")


def fit_price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return m.fit_price_model(Inputs(spark, data_dir).aff)[1]


def fit_discount_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return m.fit_discount_model(Inputs(spark, data_dir).games)[1]


def fit_work_hours_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return m.fit_payoff_regressor(_payoff_rows(_training_inputs(spark, data_dir)), "work_hours_to_afford")[1]


def fit_play_hours_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return m.fit_payoff_regressor(_payoff_rows(_training_inputs(spark, data_dir)), "play_hours_to_payoff")[1]


def fit_buy_now_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return m.fit_buy_now(_payoff_rows(_training_inputs(spark, data_dir)))[1]


def _materialise(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write predictions once so that metrics read fixed rows."""
    write_table(df, path)
    return spark.read.parquet(path)


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = _training_inputs(spark, data_dir)
    out = new_work_dir(spark, "regression_metrics")
    rows = materialize(_payoff_rows(inp))
    preds = side_by_side(spark, {
        "fit_price_model": lambda: m.fit_price_model(inp.aff)[1],
        "fit_work_hours_model": lambda: m.fit_payoff_regressor(rows, "work_hours_to_afford")[1],
        "fit_play_hours_model": lambda: m.fit_payoff_regressor(rows, "play_hours_to_payoff")[1],
    })
    result = None
    for name, pred in preds.items():
        part = m.regression_metrics(_materialise(spark, pred, f"{out}/{name}"), name)
        result = part if result is None else result.unionByName(part)
    return result


def _class_predictions(spark: SparkSession, inp: Inputs, out: str) -> tuple[DataFrame, DataFrame]:
    """Test predictions of the discount and the buy-now model, written below ``out``."""
    found = side_by_side(spark, {
        "discount": lambda: _materialise(spark, m.fit_discount_model(inp.games)[1], f"{out}/discount"),
        "buy_now": lambda: _materialise(spark, m.fit_buy_now(_payoff_rows(inp))[1], f"{out}/buy_now"),
    })
    return found["discount"], found["buy_now"]


def accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = _training_inputs(spark, data_dir)
    out = new_work_dir(spark, "accuracy")
    disc, buy = _class_predictions(spark, inp, out)
    return m.accuracy(disc, "fit_discount_model").unionByName(m.accuracy(buy, "fit_buy_now_model"))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = _training_inputs(spark, data_dir)
    out = new_work_dir(spark, "confusion")
    disc, buy = _class_predictions(spark, inp, out)
    return (m.confusion_matrix(disc, "fit_discount_model", m.DISCOUNT_LABELS)
            .unionByName(m.confusion_matrix(buy, "fit_buy_now_model", ["1", "0"])))


def feature_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    price_model, _ = m.fit_price_model(inp.aff)
    disc_model, _ = m.fit_discount_model(inp.games)
    return (m.feature_importances(spark, price_model, ["hourly_wage_usd", "platform_code", "tier_code"],
                                  "fit_price_model")
            .unionByName(m.feature_importances(spark, disc_model,
                                               ["original_filled", "region_code", "os_code"], "fit_discount_model")))


def train_payoff_models(spark: SparkSession, data_dir: str, out: str, inp: Inputs | None = None) -> DataFrame:
    """Fit, score and save the three pay-off models with their encodings
    (inside each pipeline), the metrics file and the pay-off table used.

    ``inp`` are inputs of ``data_dir`` that the caller has already."""
    inp = inp or _training_inputs(spark, data_dir)
    rows = materialize(_payoff_rows(inp))
    write_table(rows.drop("is_test", "buy_now"), f"{out}/payoff_table")
    counts = rows.groupBy().agg(F.count_if(~F.col("is_test")).alias("train"),
                                F.count_if(F.col("is_test")).alias("test")).first()
    fitted = side_by_side(spark, {
        "work_hours": lambda: m.fit_payoff_regressor(rows, "work_hours_to_afford"),
        "play_hours": lambda: m.fit_payoff_regressor(rows, "play_hours_to_payoff"),
        "buy_now": lambda: m.fit_buy_now(rows),
    })
    metrics = []
    for name, (model, pred) in fitted.items():
        model.write().overwrite().save(f"{out}/models/{name}")
        pred = _materialise(spark, pred, f"{out}/predictions/{name}")
        if name == "buy_now":
            value = m.accuracy(pred, name).first()["accuracy"]
        else:
            value = m.regression_metrics(pred, name).first()["r2"]
        metrics.append((name, float(value) if value is not None else None,
                        int(counts["train"]), int(counts["test"])))
    result = spark.createDataFrame(metrics, "model string, metric double, train_rows bigint, test_rows bigint")
    write_metrics(result.select(F.col("model").alias("name"), F.col("metric").alias("value")),
                  f"{out}/metrics.json")
    return result


def model_training_job(spark: SparkSession, data_dir: str) -> DataFrame:
    out = new_work_dir(spark, "payoff_models")
    # One metrics row per fitted model, built from the fits' own results.
    return train_payoff_models(spark, data_dir, out)


FORWARD_CHECK_SCHEMA = "model string, train_rows bigint, test_rows bigint, error double, naive_error double"


def model_forward_check(spark: SparkSession, data_dir: str, rounds: int = 200) -> DataFrame:
    """Train the pay-off models on past scrapes and test them on the newest one.

    ``rounds`` is the number of boosting rounds of the two hours models.
    A random split would let a model see the day that it is tested on. With a
    single scrape date there is nothing to test, and so no row.
    """
    inp, out = _training_inputs(spark, data_dir), new_work_dir(spark, "model_forward_check")
    payoff = game_payoff(inp.games, inp.code_maps, inp.wages, keep=("scraped_ts",))
    rows = m.payoff_model_rows(payoff_table(payoff, keep=("platforms", "scraped_ts")))
    rows = _materialise(spark, rows.withColumn("scrape_date", F.to_date("scraped_ts")), f"{out}/rows")
    dates = rows.agg(F.min("scrape_date").alias("first"), F.max("scrape_date").alias("last")).first()
    if dates["first"] == dates["last"]:
        return spark.createDataFrame([], FORWARD_CHECK_SCHEMA)
    rows = rows.withColumn("is_test", F.col("scrape_date") == F.lit(dates["last"]))
    fitted = side_by_side(spark, {
        "work_hours": lambda: m.fit_payoff_regressor(rows, "work_hours_to_afford", rounds),
        "play_hours": lambda: m.fit_payoff_regressor(rows, "play_hours_to_payoff", rounds),
        "buy_now": lambda: m.fit_buy_now(rows),
    })
    checks = []
    for name, target in (("work_hours", "work_hours_to_afford"), ("play_hours", "play_hours_to_payoff"), ("buy_now", "buy_now")):
        pred = _materialise(spark, fitted[name][1], f"{out}/predictions/{name}")
        checks.append(m.against_naive_guess(name, rows, pred, target, classes=name == "buy_now"))
    return checks[0].unionByName(checks[1]).unionByName(checks[2])


def load_payoff_models(path: str) -> dict[str, PipelineModel]:
    return {name: PipelineModel.load(f"{path}/models/{name}") for name in PAYOFF_MODELS}


def saved_metrics(spark: SparkSession, path: str) -> DataFrame:
    return read_metrics(spark, f"{path}/metrics.json")


WAGE_RANGE = (0.1, 500.0)
DEFAULT_WAGE = 10.0


def score_requests(spark: SparkSession, inp: Inputs, requests: DataFrame,
                   models: dict[str, PipelineModel]) -> DataFrame:
    """Per request: the first pay-off row (lowest listing_id) of a matched
    title in the requested store region or country, re-scored at the
    request's wage (kept within 0.1-500, else 10)."""
    matches = explore.search_catalog(requests, inp.games).select("request_id", "title")
    view = payoff_table(inp.payoff, keep=("platforms", "country_name"))
    # Only a title's first row in a store can answer, so a title with very many
    # rows is reduced before it meets its requests.
    view = first_by(view, ["title", "region", "country_name"], ["listing_id", "country_code"],
                    ["listing_id", "country_code", "platforms", "original_price", "discount_pct", "days_since_release"])
    req = requests.select("request_id", F.col("region").alias("req_region"),
                          F.col("hourly_wage_usd").alias("req_wage"))
    cand = (matches.join(view, "title").join(req, "request_id")
            .filter((F.col("region") == F.col("req_region")) | (F.col("country_name") == F.col("req_region"))))
    first = first_by(cand, ["request_id"], ["listing_id", "country_code"],
                     ["listing_id", "country_code", "region", "platforms", "original_price",
                      "discount_pct", "days_since_release", "req_wage"])
    lo, hi = WAGE_RANGE
    wage = F.when(F.col("req_wage").between(lo, hi), F.col("req_wage")).otherwise(F.lit(DEFAULT_WAGE))
    rows = (first.withColumn("hourly_wage_usd", wage)
            .withColumn("os", F.coalesce(F.col("platforms"), F.lit(""))))
    scored = rows
    for name, out_col in (("work_hours", "work_hours"), ("play_hours", "play_hours"), ("buy_now", "buy")):
        scored = (models[name].transform(scored)
                  .withColumnRenamed("prediction", out_col)
                  .drop("features", "region_code", "os_code", "region_code_n", "os_code_n", "original_filled", "rawPrediction", "probability",
                        *[f"{c}_bin" for c in m.PAYOFF_FEATURES]))
    return scored.select(
        "request_id", "listing_id", F.col("hourly_wage_usd").alias("wage_used"), "work_hours",
        (F.col("work_hours") * 60).alias("work_minutes"), "play_hours",
        F.when(F.col("buy") == 1.0, F.lit("Buy now")).otherwise(F.lit("Wait")).alias("decision"))


def score_what_if(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Batch what-if scoring; trains and saves the models first when no
    saved model folder is given."""
    inp = _training_inputs(spark, data_dir)
    path = model_dir
    if path is None:
        path = new_work_dir(spark, "payoff_models")
        train_payoff_models(spark, data_dir, path, inp)
    return score_requests(spark, inp, inp.raw("what_if_requests"), load_payoff_models(path))
