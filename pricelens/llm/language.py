"""Language identification from character n-grams.

Sparse multinomial logistic regression on TF-IDF weights of hashed runs of one
to three characters. It is trained with follow-the-regularised-leader updates
under an elastic-net penalty (most weights stay exactly zero), and its
probabilities are calibrated with a temperature fitted on rows set aside.

Document frequencies come from all labelled texts. The regression itself is
fitted on a bounded sample of them, spread evenly over the languages.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from pricelens.llm.bytesets import sliced
from pricelens.llm.storage import nested
from pricelens.sources.tables import read_table

BUCKETS = 1 << 15

# Rows for the regression, over all languages together.
SAMPLE_ROWS = 4000

# The label of a text without any letter.
UNDETERMINED = "und"

# ASCII characters other than letters count as one space.
_FOLD = np.array([c if chr(c).isalpha() else 0x20 for c in range(128)], np.uint32)


def character_grams(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the character runs in a lower-cased text and how often each occurs."""
    code = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    code = np.where(code < 128, _FOLD[np.minimum(code, 127)], code) * np.uint32(0x9E3779B1)
    pair = (code[:-1] ^ (code[:-1] >> np.uint32(15))) * np.uint32(0x85EBCA6B) + code[1:]
    triple = (pair[:-1] ^ (pair[:-1] >> np.uint32(13))) * np.uint32(0xC2B2AE35) + code[2:]
    counts = np.bincount(np.concatenate([code, pair, triple]) >> np.uint32(17), minlength=BUCKETS)
    found = np.flatnonzero(counts)
    return found, counts[found]


def has_letter(text: str | None) -> bool:
    return any(map(str.isalpha, text or ""))


@dataclass
class LanguageModel:
    """Weights per bucket and language; ``languages`` may be empty."""

    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0

    def features(self, buckets: np.ndarray, counts: np.ndarray) -> np.ndarray:
        value = (1 + np.log(counts)) * self.idf[buckets]
        return value / max(float(np.sqrt(value @ value)), 1e-12)

    def probabilities(self, text: str) -> np.ndarray:
        buckets, counts = character_grams(text)
        logit = self.features(buckets, counts) @ self.weights[buckets] + self.bias
        return softmax(logit / self.temperature)

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its probability."""
        if not self.languages or not has_letter(text):
            return UNDETERMINED, 0.0
        p = self.probabilities(text)
        best = int(p.argmax())
        return self.languages[best], float(min(p[best], 1.0))


def softmax(logit: np.ndarray) -> np.ndarray:
    e = np.exp(logit - logit.max(-1, keepdims=True))
    return e / e.sum(-1, keepdims=True)


def document_frequencies(texts: DataFrame) -> tuple[np.ndarray, int]:
    """In how many of the texts each bucket occurs, and the number of texts."""

    def count(batches):
        seen, rows = np.zeros(BUCKETS + 1, np.int64), 0
        for part in (part for batch in batches for part in sliced(batch, batch.schema.names[0])):
            for text in part.column(0):
                seen[character_grams(text.as_py())[0]] += 1
                rows += 1
        seen[BUCKETS] = rows
        at = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(seen[at])], ["bucket", "n"])

    total = np.zeros(BUCKETS + 1, np.int64)
    for row in texts.mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        total[row["bucket"]] = row["n"]
    return total[:BUCKETS], int(total[BUCKETS])


def fit_language_model(docs: DataFrame, sample_rows: int = SAMPLE_ROWS, doc_id: str = "doc_id",
                       text: str = "text", lang: str = "lang") -> LanguageModel:
    """Learn from the rows of ``docs`` with a text and a language.

    ``sample_rows`` bounds the rows that the regression sees (about as many of
    each language; which ones is decided by a hash of the id). Without a
    labelled row the model has no languages and predicts none.
    """
    labelled = docs.filter(F.col(text).isNotNull() & F.col(lang).isNotNull())
    sizes = {r[0]: r[1] for r in labelled.groupBy(lang).count().collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], np.zeros(BUCKETS), np.zeros((BUCKETS, 0)), np.zeros(0))
    frequency, n = document_frequencies(labelled.select(text))
    idf = np.log((1 + n) / (1 + frequency)) + 1
    share = F.lit(0.0)
    for name, size in sizes.items():
        share = F.when(F.col(lang) == name, min(1.0, sample_rows / len(sizes) / size)).otherwise(share)
    chosen = labelled.filter(F.pmod(F.xxhash64(F.col(doc_id)), F.lit(1_000_000)) < share * 1_000_000)

    def grams(batches):
        for batch in batches:
            found = [character_grams(t.as_py()) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([b.astype(np.int32).tobytes() for b, _ in found], pa.binary()),
                 pa.array([c.astype(np.int32).tobytes() for _, c in found], pa.binary())], ["lang", "buckets", "counts"])

    rows = (chosen.select(F.col(lang).alias("lang"), text)
            .mapInArrow(grams, "lang string, buckets binary, counts binary").collect())
    model = LanguageModel(languages, idf, np.zeros((BUCKETS, len(languages))), np.zeros(len(languages)))
    number = {name: k for k, name in enumerate(languages)}
    examples = sorted((bytes(r["buckets"]), bytes(r["counts"]), number[r["lang"]]) for r in rows)
    examples = [(b := np.frombuffer(x, np.int32), model.features(b, np.frombuffer(c, np.int32)), y)
                for x, c, y in examples]
    order = np.random.default_rng(0).permutation(len(examples))
    aside = order[:len(order) // 5]
    _train(model, [examples[k] for k in order[len(aside):]])
    _calibrate(model, [examples[k] for k in aside])
    return model


def _train(model: LanguageModel, examples: list, passes: int = 3, rate: float = 0.5, l1: float = 0.02,
           l2: float = 0.1) -> None:
    """Follow the regularised leader, one example at a time, with per-weight rates."""
    classes = len(model.languages)
    z, n = np.zeros((BUCKETS + 1, classes)), np.zeros((BUCKETS + 1, classes))

    def weights(z, n):
        return np.where(np.abs(z) > l1, (np.sign(z) * l1 - z) / ((1 + np.sqrt(n)) / rate + l2), 0.0)

    for _ in range(passes):
        for buckets, value, label in examples:
            at, x = np.append(buckets, BUCKETS), np.append(value, 1.0)
            w = weights(z[at], n[at])
            error = softmax(x @ w)
            error[label] -= 1
            gradient = x[:, None] * error
            squared = gradient * gradient
            z[at] += gradient - (np.sqrt(n[at] + squared) - np.sqrt(n[at])) / rate * w
            n[at] += squared
    learned = weights(z, n)
    model.weights, model.bias = learned[:BUCKETS], learned[BUCKETS]


def _calibrate(model: LanguageModel, examples: list) -> None:
    """The temperature under which rows set aside are likeliest."""
    if not examples:
        return
    logits = np.array([x @ model.weights[b] + model.bias for b, x, _ in examples])
    labels = np.array([y for _, _, y in examples])

    def loss(temperature):
        p = softmax(logits / temperature)[np.arange(len(labels)), labels]
        return -np.log(np.maximum(p, 1e-12)).mean()

    model.temperature = float(min(np.geomspace(0.05, 5, 60), key=loss))


def detect_language(docs: DataFrame, model: LanguageModel, keep: list[str], text: str = "text") -> DataFrame:
    """The columns ``keep`` of each row with ``_lang`` and ``_score`` for its whole text.

    A text that is null or has no letter gives ``und`` and 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches):
        for part in (part for batch in batches for part in sliced(batch, "_text")):
            found = [shared.value.predict(t.as_py()) for t in part.column(0)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64()),
                 *part.columns[1:]], ["_lang", "_score", *part.schema.names[1:]])

    shape = StructType([StructField("_lang", StringType()), StructField("_score", DoubleType()), *[docs.schema[c] for c in keep]])
    return docs.select(F.col(text).alias("_text"), *keep).mapInArrow(predict, shape)


def held_out(doc_id: str = "doc_id") -> Column:
    """A fixed quarter of the documents, by a checksum of the id, that no model learns from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def with_language(docs: DataFrame) -> DataFrame:
    """The documents whose language can be told, with all their columns.

    A missing ``lang`` is filled with the predicted one. If no document has a
    language to learn from, those with a letter stay as they are.
    """
    model = fit_language_model(docs.filter(~held_out()))
    if not model.languages:
        return docs.filter(F.rlike("text", F.lit(r"\p{L}")))
    found = detect_language(nested(docs), model, ["row"], "row.text").filter(F.col("_lang") != UNDETERMINED)
    return found.select(*[F.coalesce("row.lang", "_lang").alias(c) if c == "lang" else F.col(f"row.`{c}`") for c in docs.columns])


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document, learned outside the held-out quarter."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_language_model(docs.filter(~held_out()))
    return detect_language(docs, model, ["doc_id"]).select(
        "doc_id", held_out().alias("held_out"), F.col("_lang").alias("lang_pred"), F.col("_score").alias("score"))
