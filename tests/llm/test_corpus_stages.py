"""Stages that pass documents on: which ones stay, and that no column is lost.
All texts are made up."""

import random

import pytest
from pyspark.sql import functions as F

from pricelens.llm import decontamination, language, personal_data, simhash

# Columns with names that the operators use for their own work.
CLASHING = ["doc_key", "_text", "row", "key", "number", "_key", "_base", "id", "fingerprint", "_lang", "_words", "text_"]


def with_clashing_columns(df):
    return df.select("*", *[F.lit(k).alias(c) for k, c in enumerate(CLASHING)])


def prose(seed, n=40):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghij", k=5)) for _ in range(n))


def test_one_document_of_each_group_stays_when_ids_repeat(spark):
    a, b = prose(1), prose(2)
    rows = [(3, a), (5, a), (5, b), (7, b), (7, b), (3, prose(3)), (None, prose(4)), (None, prose(4))]
    kept = simhash.without_near_duplicates(with_clashing_columns(spark.createDataFrame(rows, "doc_id long, text string")))
    assert sorted(map(str, ((r["doc_id"], r["text"]) for r in kept.collect()))) == sorted(
        map(str, [(3, a), (5, b), (3, prose(3)), (None, prose(4))]))
    assert kept.columns == ["doc_id", "text", *CLASHING]


def test_documents_stay_without_labels_and_languages_are_filled_in(spark):
    rows = [(k, "the house and the garden", "en") for k in range(40)] + [(50 + k, "das Haus und der Garten", "de") for k in range(40)]
    rows += [(200, "und das Haus", None), (201, "12 !", "en"), (202, None, "de")]
    docs = with_clashing_columns(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    kept = {r["doc_id"]: r["lang"] for r in language.with_language(docs).collect()}
    assert kept == {**{k: lang for k, _, lang in rows[:80]}, 200: "de"}
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    assert language.with_language(unlabelled).count() == 81


@pytest.mark.parametrize("stage", [
    lambda d: decontamination.without_contaminated(d, d.sparkSession.createDataFrame([(1, prose(5))], "item_id long, text string")),
    personal_data.sanitised])
def test_clashing_columns_pass_through(spark, stage):
    rows = [(1, prose(6), 7), (2, None, None), (2, "", 0), (3, prose(7), 7)]
    docs = with_clashing_columns(spark.createDataFrame(rows, "doc_id long, text string, n_chars int"))
    assert sorted(map(str, stage(docs).collect())) == sorted(map(str, docs.collect()))
