"""Spelling variants against comparisons of all pairs."""

import random
import re
from collections import Counter

import numpy as np
import plain
import pytest

from pricelens.llm import spelling
from pricelens.llm.suffix_index import SuffixIndex, code_points


def one_letter_apart(a, b):
    a, b = sorted((a, b), key=len)
    k = next((k for k in range(len(a)) if a[k] != b[k]), len(a))
    return a != b and (a[k + 1:] == b[k + 1:] if len(a) == len(b) else a[k:] == b[k + 1:])


def test_search_with_one_error():
    rng = random.Random(1)
    for letters in ["a", "ab", "abé"] * 8:
        words = sorted({"".join(rng.choices(letters, k=rng.randint(1, 7))) for _ in range(40)}, key=lambda _: rng.random())
        asked = [*words, "abz", "zz"]
        exact = np.array([rng.randint(0, len(w)) for w in asked])
        found = SuffixIndex(*code_points(words)).one_error(*code_points(asked), exact)
        assert {(asked[q], words[w]) for q, w in zip(*found)} == {
            (a, b) for a, n in zip(asked, exact.tolist()) for b in words
            if b.endswith(a[len(a) - n:]) and one_letter_apart(a[:len(a) - n], b[:len(b) - n])}


@pytest.mark.parametrize("size", [50_000, 25])
def test_variants(spark, monkeypatch, size):
    monkeypatch.setattr(spelling, "RANGE_WORDS", size)
    monkeypatch.setattr(spelling, "COUNTED_BYTES", 500)
    rng = random.Random(4)
    words = ["".join(rng.choices("abcÉü", k=rng.randint(4, 7))) for _ in range(250)] + ["x" * 900, "x" * 901]
    texts = [" ".join(w.title() if k % 3 else w for w in rng.choices(words, weights=range(1, 253), k=300)) for k in range(12)]
    texts += [None, "", "12 _", "house House1house", " ".join(words[-2:] * 3)]
    docs = spark.createDataFrame([(t, k) for k, t in enumerate(texts)], "text string, n long").repartition(3)
    n = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", plain.ascii_lower(t or "")))
    n = {w: c for w, c in n.items() if len(w) >= 5 and c >= 3}
    near = {a: [b for b in n if one_letter_apart(a, b)] for a in n}
    form = {w: min(near[w], key=lambda x: (-n[x], x), default=None) for w in n}
    form = {w: f if f and n[f] >= 2 * n[w] else None for w, f in form.items()}

    def root(word):
        return root(form[word]) if form[word] else word

    got = {r["word"]: tuple(r)[1:] for r in spelling.spelling_variants(docs).collect()}
    assert got == {w: (form[w], root(w), n[w], len(near[w]), n.get(form[w])) for w in n} and len(got) > 100


def test_last_forms_of_a_chain(spark):
    chain = spark.createDataFrame([(f"w{k}", f"w{k + 1}") for k in range(21)], "word string, form string")
    assert {r["word"]: r["root"] for r in spelling.last_forms(chain).collect()} == {f"w{k}": "w21" for k in range(21)}


def test_no_words(spark):
    assert spelling.spelling_variants(spark.createDataFrame([(None,)], "text string")).count() == 0
