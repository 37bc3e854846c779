import os
import random

import pytest

WORDS = ["the", "of", "and", "river", "Stone", "über", "café", "light", "walked", "slowly", "x1", "2024", "north", "window"]


@pytest.fixture(scope="session")
def tokenizers():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def rows():
    """(doc_id, text) rows made up for the tests: copies, near copies, a shared
    passage, odd characters, a null, an empty and a very long text."""
    rng = random.Random(7)

    def prose(n):
        return " ".join(rng.choice(WORDS) + rng.choice(["", "", "", ",", ".\n"]) for _ in range(n))

    passage = " ".join(f"{w}{k}" for k, w in enumerate(WORDS * 3))
    texts = [None, "", " \n\t ", "one", "Two words", "12 !? 34", "日本語のテキスト", "a b   c…  d", "<|endoftext|> isn't it",
             prose(40), prose(300), prose(9000), "w" * 3000]
    texts += [texts[10]] * 3 + [texts[10] + " more", passage, prose(20) + " " + passage + " " + prose(20), passage.upper()]
    return list(enumerate(texts))


@pytest.fixture(scope="session")
def docs(spark, rows):
    """The rows as a table with further columns, some named like results."""
    return spark.createDataFrame([(k, t, "x", k) for k, t in rows], "doc_id long, text string, spans string, n_tokens long").repartition(3)
