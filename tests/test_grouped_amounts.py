"""Price amounts with thousands separators, checked against a plain-Python
reading of the same rule on made-up price texts."""

import re

import pytest

from pricelens.functions.parsing import CURRENCY_TOKENS, WHITESPACE, grouped_amount_from_text


def python_rule(text):
    if text is None:
        return None
    s = text.strip(WHITESPACE)
    for tok in CURRENCY_TOKENS:
        s = s.replace(tok, "")
    s = re.sub(r"[^0-9.,]", "", s)
    dot, comma = s.rfind("."), s.rfind(",")
    if dot >= 0 and comma >= 0:
        dec = "." if dot > comma else ","
    elif comma >= 0 and s.count(",") == 1 and len(s) - comma - 1 <= 2:
        dec = ","
    elif dot >= 0 and s.count(".") == 1:
        dec = "."
    else:
        dec = ""
    if dec:
        s = s.replace("," if dec == "." else ".", "").replace(",", ".")
    else:
        s = s.replace(".", "").replace(",", "")
    return float(s) if re.fullmatch(r"[0-9]+(\.[0-9]*)?|\.[0-9]+", s) else None


# Made-up price texts, including malformed and empty ones.
TEXTS = ["9,99", "1,260", "1.234,56", "1,234.56", "LBP1,822,090", "1.234.567", "€ 12,5", "R$ 1.299,90",
         "US$1,299.00", "Free", "", None, "  ", "1.2.3,4", ",5", "5,", "12.", "1,23,456", "₹ 84.08",
         "3 990 kr", "1,2,3", "..", "0,00", "CHF 12.50 / month", "1.5,2.5"]


@pytest.mark.parametrize("text", TEXTS)
def test_grouped_amount_matches_python(spark, text):
    df = spark.createDataFrame([(text,)], "v string")
    got = df.select(grouped_amount_from_text("v").alias("a")).first()["a"]
    want = python_rule(text)
    assert got == pytest.approx(want) if want is not None else got is None


def test_known_readings(spark):
    df = spark.createDataFrame([(t,) for t in ["1,260", "1.234,56", "9,99", "1.234.567"]], "v string")
    got = [r[0] for r in df.select(grouped_amount_from_text("v")).collect()]
    assert got == [1260.0, 1234.56, 9.99, 1234567.0]
