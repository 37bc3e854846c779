"""Personal data in texts: found by form, and by what the corpus gives away.

Mail addresses, network addresses, card numbers and phone numbers are found by
their form. Beside them, words can reveal a protected value without containing
it. How strongly is estimated from co-occurrence over the corpus: a word that
appears (almost) only near one value carries (almost) all of the information
in it. Words above a disclosure threshold are marked as well.

Everything here is built-in Spark SQL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.llm.storage import nested, stored
from pricelens.sources.tables import condensed, read_table

# Patterns of the kinds, in the order in which kinds are listed. They start only
# where a longest match can start and never go back, so that long runs of
# similar characters are read once. Cards hold 14 to 19 digits.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){13,18}+(?![\x20-]?[0-9])",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
KINDS = list(PATTERNS)

# What stands for a value in a cleaned text.
PLACEHOLDERS = {"email": "[EMAIL]", "ip": "[IP]", "card": "[CARD]", "phone": "[PHONE]", "term": "[TERM]"}

# Characters on either side of a value in which words can reveal it.
CONTEXT_CHARS = 60

# A word is marked when it carries this share of a value's information, seen in
# this many different contexts (see ``revealing_terms`` for rarer values).
DISCLOSURE = 0.8
LEAST_CONTEXTS = 3

WORD = r"\p{L}{3,}+"

SPAN = "array<struct<start:int,end:int,kind:int,value:string>>"


def _valid(kind: str, value: Column) -> Column:
    """Whether a match of a kind's pattern is one of its values."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda p: F.length(F.ltrim(p, F.lit("0"))).between(0, 3)
                        & (F.coalesce(F.ltrim(p, F.lit("0")).try_cast("int"), F.lit(0)) <= 255))
    if kind == "phone":
        return F.length(digits).between(10, 15)
    if kind == "card":
        # Luhn: from the right, every second digit counts double, less 9 above 9.
        single = F.split(F.reverse(digits), "")
        doubled = F.split(F.translate(F.reverse(digits), "0123456789", "0246813579"), "")
        total = F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), lambda acc, k: acc + F.when(
            k % 2 == 0, F.get(single, k)).otherwise(F.get(doubled, k)).cast("int"))
        return total % 10 == 0
    return F.lit(True)


def matches(text: Column, pattern: str | Column, kind: int, valid=lambda value: F.lit(True)) -> Column:
    """Positions and values of a pattern's matches: code points, end exclusive.

    The pieces between the matches give the positions.
    """
    pattern = F.lit(pattern)
    found = F.regexp_extract_all(text, pattern, F.lit(0))
    gaps = F.split(text, pattern, -1)
    empty = F.lit(None).cast(SPAN)
    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("spans"))

    def add(acc, k):
        value = F.get(found, k)
        begin = acc["at"] + F.length(F.get(gaps, k))
        end = begin + F.length(value)
        span = F.struct(begin.alias("start"), end.alias("end"), F.lit(kind).alias("kind"), value.alias("value"))
        return F.struct(end.alias("at"), F.concat(acc["spans"], F.array(span)).alias("spans"))

    walked = F.aggregate(F.sequence(F.lit(0), F.size(found) - 1), start, add)["spans"]
    return F.coalesce(F.when(F.rlike(text, pattern), F.filter(walked, lambda s: valid(s["value"]))).otherwise(empty),
                      F.array().cast(SPAN))


def base_spans(text: Column) -> Column:
    """All values found by their form, by start and then kind."""
    each = [matches(text, p, k, lambda v, kind=kind: _valid(kind, v)) for k, (kind, p) in enumerate(PATTERNS.items())]
    return F.array_sort(F.concat(*each), lambda x, y: F.when(x["start"] != y["start"], x["start"] - y["start"])
                        .otherwise(x["kind"] - y["kind"]))


def words_of(text: Column) -> Column:
    """The different words of a text, in lower case."""
    return F.array_distinct(F.transform(written_words(text), F.lower))


def written_words(text: Column) -> Column:
    """The different words of a text as they are written there."""
    return F.array_distinct(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)))


def owners(kind: Column, value: Column) -> Column:
    """What a value stands for: itself, and what it shares with others of one owner.

    Most values are seen once or twice. What surrounds them says more when it is
    pooled over a mail name, a mail domain, a network or a block of phone numbers.
    """
    digits = F.regexp_replace(value, "[^0-9]", "")
    name = F.regexp_replace(F.substring_index(value, "@", 1), r"\+.*|[^a-z]", "")
    return F.when(kind == KINDS.index("email"), F.array(
        value, F.when(name != "", F.concat(name, F.lit("@"))), F.concat(F.lit("@"), F.substring_index(value, "@", -1)))).when(
        kind == KINDS.index("ip"), F.array(value, F.concat(F.substring_index(value, ".", 3), F.lit(".")))).when(
        kind == KINDS.index("phone"), F.array(F.concat(F.lit("+"), digits), F.concat(
            F.lit("+"), F.substring(digits, F.lit(1), F.length(digits) - 2), F.lit("..")))).otherwise(F.array(digits))


def revealing_terms(found: DataFrame, texts: DataFrame, disclosure: float = DISCLOSURE,
                    least_contexts: int = LEAST_CONTEXTS) -> DataFrame:
    """The words, as ``term``, that reveal a protected value or its owner.

    ``found`` has ``doc_key``, ``spans`` and the context texts ``before`` and
    ``after`` of each span; ``texts`` has the whole corpus as ``text``. With
    p(v), p(t) and p(v, t) the shares of documents that hold a value, a word,
    and the word near the value, the word carries
    ``log(p(v, t) / (p(v) p(t)))`` of the value's ``-log p(v)``. The same holds
    for what values have in common (see ``owners``).

    A rare word stands near some value by chance, so it must do so in several
    contexts. Copies of one passage are a single context. For what is seen in
    two contexts only, both suffice if they differ before and after the value.
    The words of a mail name are part of the value and need no further context.
    """
    email = F.col("x.spans.kind") == KINDS.index("email")
    name = F.when(email, words_of(F.substring_index("x.spans.value", "@", 1))).otherwise(F.array().cast("array<string>"))
    around = F.array_union(words_of(F.col("x.before")), words_of(F.col("x.after")))

    def side(text: str) -> Column:
        # Where a text begins or ends, nothing shows that two of them are copies.
        return F.when(F.col(text) == "", F.xxhash64("doc_key")).otherwise(F.xxhash64(text))

    near = found.select("doc_key", F.explode(F.arrays_zip("spans", "before", "after")).alias("x")).select(
        "doc_key", F.explode(F.array_compact(owners(F.col("x.spans.kind"), F.lower("x.spans.value")))).alias("value"),
        F.xxhash64("x.before", "x.after").alias("context"), side("x.before").alias("left"), side("x.after").alias("right"),
        name.alias("name"), F.array_union(name, around).alias("terms"))
    near = near.select("*", F.explode("terms").alias("term")).withColumn("inside", F.array_contains("name", F.col("term")))
    near = stored(near.drop("name", "terms"))
    total = texts.count()
    joint = near.groupBy("value", "term").agg(
        F.countDistinct("context").alias("contexts"), F.countDistinct("doc_key").alias("together"),
        F.max("inside").alias("inside"),
        ((F.min("left") != F.max("left")) & (F.min("right") != F.max("right"))).alias("apart"))
    holders = near.groupBy("value").agg(F.countDistinct("doc_key").alias("holding"), F.countDistinct("context").alias("seen"))
    beside = near.groupBy("term").agg(F.countDistinct("doc_key").alias("documents"))

    def carried(pairs: DataFrame) -> DataFrame:
        share = F.log(F.col("together") * total / (F.col("holding") * F.col("documents"))) / F.log(
            total / F.col("holding"))
        return pairs.filter((F.col("holding") < total) & (share >= disclosure)).drop("documents")

    # A word is in no fewer documents than it is near any value in. What cannot
    # reach the threshold with that number is out before the corpus is counted.
    evident = F.col("inside") | (F.col("contexts") >= least_contexts) | (F.col("apart") & (F.col("seen") == 2))
    able = stored(carried(joint.join(holders, "value").filter(evident).join(beside, "term")))
    words = texts.select(F.explode(words_of(F.col("text"))).alias("term"))
    spread = words.groupBy("term").agg(F.count(F.lit(1)).alias("documents"))
    return stored(carried(able.join(spread, "term")).select("term").distinct())


def term_spans(texts: DataFrame, terms: DataFrame) -> DataFrame:
    """``(doc_key, _terms)``: every place of the words ``terms`` in ``texts``.

    Only documents that hold one of the words are listed, each key once.
    """
    held = texts.select("doc_key", F.explode(written_words(F.col("text"))).alias("word")).withColumn(
        "term", F.lower("word")).join(condensed(terms, terms), "term").groupBy("doc_key").agg(F.collect_set("word").alias("words"))
    held = stored(held).withColumnRenamed("doc_key", "_holder")
    pattern = F.concat(F.lit(r"(?<!\p{L})(?:"), F.array_join("words", "|"), F.lit(r")(?!\p{L})"))
    spans = texts.join(condensed(held, held), F.col("doc_key").eqNullSafe(F.col("_holder"))).select(
        "doc_key", F.transform(matches(F.col("text"), pattern, len(KINDS)), lambda s: F.struct(
            s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"),
            F.lit(None).cast("string").alias("value"))).alias("_terms"))
    return stored(spans.groupBy("doc_key").agg(F.first("_terms").alias("_terms")))


def find_personal_data(docs: DataFrame, keep: list[str], doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The columns ``keep`` of every row with ``_base`` and ``_all``.

    ``_base`` holds the values found by form, ``_all`` also every occurrence of
    the words that reveal one (kind 4), except inside a value. A null text is
    empty. Rows with a repeated id are told apart by their texts.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    key = F.struct(F.col(doc_id).alias("id"), F.xxhash64(text).alias("hash"))
    whole = docs.select(key.alias("doc_key"), body.alias("text"))
    found = docs.select(key.alias("_key"), base_spans(body).alias("_base"), body.alias("_text"), *keep)
    found = stored(found.select(
        "_key", "_base",
        F.transform("_base", lambda s: F.substring(F.col("_text"), F.greatest(s["start"] - CONTEXT_CHARS, F.lit(0)) + 1,
                                                   F.least(s["start"], F.lit(CONTEXT_CHARS)))).alias("_before"),
        F.transform("_base", lambda s: F.substring(F.col("_text"), s["end"] + 1, F.lit(CONTEXT_CHARS))).alias("_after"), *keep))
    some = found.filter(F.size("_base") > 0)
    terms = revealing_terms(some.select(F.col("_key").alias("doc_key"), F.col("_base").alias("spans"),
                                        F.col("_before").alias("before"), F.col("_after").alias("after")), whole)
    outside = F.filter(F.coalesce("_terms", F.array().cast(SPAN)), lambda t: ~F.exists(
        "_base", lambda b: (b["start"] <= t["start"]) & (t["end"] <= b["end"])))
    places = term_spans(whole, terms)
    return found.join(condensed(places, places), F.col("_key").eqNullSafe(F.col("doc_key")), "left").select(
        "_base", F.array_sort(F.concat("_base", outside)).alias("_all"), *keep)


def listed(spans: str) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    names = F.array(*[F.lit(k) for k in [*KINDS, "term"]])
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])))


def sanitised(docs: DataFrame) -> DataFrame:
    """The documents with placeholders for personal data, with all their columns.

    Overlapping values are replaced together, under the first one's kind.
    ``n_chars``, where there is one, follows the text.
    """
    joined = find_personal_data(nested(docs), ["row"], "row.doc_id", "row.text")
    labels = F.array(*[F.lit(p) for p in PLACEHOLDERS.values()])
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def replace(acc, s):
        kept = F.array(F.substring(F.col("row.text"), acc["at"] + 1, s["start"] - acc["at"]), F.get(labels, s["kind"]))
        return F.struct(F.greatest(acc["at"], s["end"]).alias("at"),
                        F.when(s["start"] >= acc["at"], F.concat(acc["parts"], kept)).otherwise(acc["parts"]).alias("parts"))

    clean = F.aggregate("_all", start, replace, lambda acc: F.concat(
        F.array_join(acc["parts"], ""), F.substring(F.col("row.text"), acc["at"] + 1, F.length("row.text"))))
    out = joined.select("row", F.when(F.size("_all") > 0, clean).alias("clean"))
    changed = {"text": F.coalesce("clean", "row.text")}
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        changed["n_chars"] = F.when(F.col("clean").isNull(), F.col("row.n_chars")).otherwise(F.length("clean")).cast(kind)
    return out.select(*[changed[c].alias(c) if c in changed else F.col(f"row.`{c}`") for c in docs.columns])


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """The personal data in every document, counted by kind and listed by position."""
    def count(kind: str) -> Column:
        return F.size(F.filter("_base", lambda s: s["kind"] == KINDS.index(kind))).cast("long").alias(f"n_{kind}")

    found = find_personal_data(read_table(spark, data_dir, "documents"), ["doc_id"])
    counts = [count(kind) for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(listed("_base"), 256).alias("base_sha256"),
                        listed("_all").alias("spans"))
