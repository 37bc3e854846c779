"""Model invariants on small made-up data: planted clusters, importances,
save/load and the deterministic split."""

import random
import tempfile

from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from pricelens.operators import models as m
from pricelens.plans import models


def test_kmeans_recovers_planted_clusters(spark):
    rnd = random.Random(7)
    rows = []
    for c, centre in enumerate([(-5, -5), (5, 5), (-5, 5), (5, -5)]):
        for i in range(15):
            x, y = centre[0] + rnd.gauss(0, 0.3), centre[1] + rnd.gauss(0, 0.3)
            rows.append((f"r{c}_{i}", x, y, 0.0, 0.0, 0.0, float(c)))
    df = spark.createDataFrame(rows, "region string, z_avg_price double, z_median_price double, "
                                     "z_std_price double, z_wage double, z_platforms double, z_avg_hours double")
    out = {r.region: r.cluster for r in m.cluster_regions(df, restarts=3).collect()}
    for c in range(4):
        labels = {out[f"r{c}_{i}"] for i in range(15)}
        assert len(labels) == 1
    assert len(set(out.values())) == 4


def test_split_is_deterministic_and_near_a_quarter(spark):
    df = spark.range(20000).withColumn("cc", F.lit("X"))
    a = df.select(m.is_test("id", "cc").alias("t"))
    share = a.filter("t").count() / 20000
    assert abs(share - 0.25) < 0.02
    assert a.collect() == df.select(m.is_test("id", "cc").alias("t")).collect()


def test_forest_importances_and_save_load(spark):
    rnd = random.Random(3)
    rows = [(i, "C", ["A", "B"][i % 2], ["T1", "T2", "T3"][i % 3], 1.0 + rnd.random() * 20,
             float(5 + (i % 3) * 4 + rnd.random())) for i in range(400)]
    aff = spark.createDataFrame(rows, "offer_id bigint, country_code string, platform string, "
                                      "plan_tier string, hourly_wage_usd double, price double")
    model, pred = m.fit_price_model(aff, trees=10)
    imp = m.feature_importances(spark, model, ["hourly_wage_usd", "platform_code", "tier_code"], "price")
    total = sum(r.importance for r in imp.collect())
    assert abs(total - 1.0) < 1e-4
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/model"
    model.write().save(path)
    rows_df = m.price_model_rows(aff)
    a = [r.prediction for r in model.transform(rows_df).orderBy("offer_id").collect()]
    b = [r.prediction for r in PipelineModel.load(path).transform(rows_df).orderBy("offer_id").collect()]
    assert a == b
    metrics = m.regression_metrics(pred, "price").first()
    assert metrics.r2 > 0.5


def test_training_job_saves_loadable_models_and_metrics(spark, small_dir):
    from pricelens.plans import models as plans

    out = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/payoff"
    result = plans.train_payoff_models(spark, small_dir, out)
    rows = {r.model: r for r in result.collect()}
    assert set(rows) == set(plans.PAYOFF_MODELS)
    assert all(r.train_rows > 0 and r.test_rows > 0 for r in rows.values())
    loaded = plans.load_payoff_models(out)
    assert set(loaded) == set(plans.PAYOFF_MODELS)
    assert all(isinstance(v, PipelineModel) for v in loaded.values())
    saved = {r.name for r in plans.saved_metrics(spark, out).collect()}
    assert saved == set(plans.PAYOFF_MODELS)


def test_clusters_are_as_good_as_ten_separate_fits(spark):
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    rnd = random.Random(12)
    cols = ["z_a", "z_b", "z_avg_hours"]
    rows = [(f"r{k}", *(rnd.gauss(k % 6, 1.2) for _ in cols)) for k in range(150)]
    df = spark.createDataFrame(rows, f"region string, {', '.join(f'{c} double' for c in cols)}")
    cluster = {r.region: r.cluster for r in m.cluster_regions(df).collect()}
    groups = {c: [r[1:] for r in rows if cluster[r[0]] == c] for c in range(4)}
    centres = {c: [sum(v) / len(g) for v in zip(*g)] for c, g in groups.items()}

    def gap(row, c):
        return sum((a - b) ** 2 for a, b in zip(row[1:], centres[c]))

    assert all(gap(r, cluster[r[0]]) <= min(gap(r, c) for c in centres) + 1e-9 for r in rows)
    assert [centres[c][2] for c in range(4)] == sorted(centres[c][2] for c in range(4))
    data = VectorAssembler(inputCols=cols, outputCol="features").transform(df)
    best = min(KMeans(k=4, seed=s, maxIter=100).fit(data).summary.trainingCost for s in range(10))
    assert sum(gap(r, cluster[r[0]]) for r in rows) <= best * 1.02


def test_standardize_and_profiles_by_hand(spark):
    features = spark.createDataFrame([("a", 1.0, 5.0), ("b", 3.0, 5.0), ("c", 5.0, 5.0)], "region string, p double, q double")
    z = {r.region: (round(r.z_p, 6), r.z_q) for r in m.standardize(features, ["p", "q"]).collect()}
    assert z == {"a": (-1.224745, 0.0), "b": (0.0, 0.0), "c": (1.224745, 0.0)}  # population deviation sqrt(8 / 3)
    clusters = spark.createDataFrame([("a", 0), ("b", 1), ("c", 1)], "region string, cluster int")
    full = features.selectExpr("region", "p AS avg_price", "q AS wage", "p * 2 AS avg_hours", "2 AS platforms")
    assert sorted(map(tuple, m.cluster_profiles(clusters, full).collect())) == [(0, 1, 1.0, 5.0, 2.0, 2.0), (1, 2, 4.0, 5.0, 8.0, 2.0)]


def test_projection_of_a_line(spark):
    # All points lie on z_b = 2 * z_a, so one component explains everything.
    df = spark.createDataFrame([(f"r{k}", float(k), 2.0 * k) for k in range(-3, 4)], "region string, z_a double, z_b double")
    for r in m.project_pca(df).collect():
        k = int(r.region[1:])
        assert abs(r.pc1 - k * 5 ** 0.5) < 1e-9 and abs(r.pc2) < 1e-9 and abs(r.ratio1 - 1) < 1e-9


def test_training_reads_groups_of_equal_rows(spark, monkeypatch):
    rows = spark.range(6000).selectExpr("id AS listing_id", "'C' AS country_code", "if(id % 2 = 0, 'US', 'DE') AS region", "'win' AS os",
                                        "cast(id % 5 AS double) AS original_price", "0.0D AS discount_pct", "1 AS days_since_release",
                                        "2.0D AS hourly_wage_usd", "id % 4 = 3 AS is_test", "cast(id % 5 + id % 3 AS double) AS target")
    seen, fit = [], m.GBTRegressor._fit

    def counted(self, data):
        seen.append(data.count())
        return fit(self, data)

    monkeypatch.setattr(m.GBTRegressor, "_fit", counted)
    _, pred = m.fit_payoff_regressor(rows, "target", rounds=60)
    assert seen == [10]  # five prices in two regions
    assert pred.count() == 1500
    # The mean of id % 3 is 1 at every price.
    assert all(abs(r.predicted - (r.listing_id % 5 + 1)) < 0.2 for r in pred.collect())


def test_price_model_reads_groups_of_equal_offers(spark, monkeypatch):
    aff = spark.range(4000).selectExpr("id AS offer_id", "'C' AS country_code", "if(id % 2 = 0, 'A', 'B') AS platform", "'T' AS plan_tier",
                                       "5.0D AS hourly_wage_usd", "cast(10 + 10 * (id % 2) + id % 3 AS double) AS price")
    seen, fit = [], m.RandomForestRegressor._fit

    def counted(self, data):
        seen.append((data.count(), data.agg(F.sum("weight")).first()[0]))
        return fit(self, data)

    monkeypatch.setattr(m.RandomForestRegressor, "_fit", counted)
    _, pred = m.fit_price_model(aff, trees=20)
    groups, weight = seen[0]
    assert groups == 2 * m.SAMPLE_PARTS and weight + pred.count() == 4000
    # The mean of id % 3 is 1 on both platforms.
    assert all(abs(r.predicted - (11 + 10 * (r.offer_id % 2))) < 0.2 for r in pred.collect())


def test_models_share_games_that_are_cleaned_once(spark, small_dir):
    from pricelens.plans import models as plans

    inputs = plans._training_inputs(spark, small_dir)
    for rows in (inputs.games, plans._payoff_rows(inputs)):
        assert "store_listings" not in " ".join(rows.inputFiles())
    assert inputs.games.count() == plans.Inputs(spark, small_dir).games.count()


def test_forests_remember_the_nodes_of_rows():
    assert m._forest_classifier(2, "sqrt", "y").getCacheNodeIds() and m._forest_regressor(2, "all", "y").getCacheNodeIds()


def test_filling_prices_cleans_the_games_once(spark, small_dir):
    plan = models.impute_median(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert "parquet" not in plan.lower()


def test_equal_features_are_predicted_once(spark, monkeypatch):
    games = spark.range(3000).selectExpr("id AS listing_id", "if(id % 7 = 0, NULL, if(id % 2 = 0, 'US', 'DE')) AS region_name", "if(id % 3 = 0, NULL, 'win') AS platforms",
                                         "if(id % 5 = 0, NULL, cast(id % 5 AS double)) AS original_price", "if(id % 4 < 2, -10.0D, 0.0D) AS discount")
    seen, write = [], m.written

    def counted(df, job):
        seen.append(write(df, job))
        return seen[-1]

    monkeypatch.setattr(m, "written", counted)
    model, pred = m.fit_discount_model(games.unionByName(games.limit(9)), trees=5)
    assert seen[0].count() <= 4 * 3 * 2  # prices, regions and systems
    rows = m.discount_model_rows(games.unionByName(games.limit(9))).filter("is_test")
    plain = model.transform(rows).selectExpr("listing_id", "if(prediction = 1, 'Discounted', 'Full Price') AS predicted")
    assert sorted(map(tuple, plain.collect())) == sorted(map(tuple, pred.select("listing_id", "predicted").collect()))
