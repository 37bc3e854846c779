"""The CSV source: byte-order mark, quoted fields and missing-value tokens,
on a small made-up file written by the test."""

import os
import tempfile

from pricelens.sources.tables import read_csv_table


def write_csv(text: str) -> str:
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    path = os.path.join(folder, "rates.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    return path


# Made-up rows: a BOM before the header, a quoted comma, a quoted line break,
# every missing-value token, and a value that does not fit its type.
CSV = ('\ufeffCountry,Code,Rate\n'
       '"Atlantis, North",ATN,1.5\n'
       'Nowhere,NA,N/A\n'
       '"Two\nLines",TWL,\n'
       'Farland,FRL,not a number\n'
       'Midland, N/A ,2\n')


def test_reads_text_with_missing_tokens_as_null(spark):
    df = read_csv_table(spark, write_csv(CSV))
    assert df.columns == ["Country", "Code", "Rate"]
    rows = [tuple(r) for r in df.collect()]
    assert rows == [("Atlantis, North", "ATN", "1.5"), ("Nowhere", None, None),
                    ("Two\nLines", "TWL", None), ("Farland", "FRL", "not a number"),
                    ("Midland", None, "2")]


def test_types_columns_by_header_name(spark):
    df = read_csv_table(spark, write_csv(CSV), "Rate double, Country string")
    assert df.columns == ["Rate", "Country"]
    assert [tuple(r) for r in df.collect()] == [
        (1.5, "Atlantis, North"), (None, "Nowhere"), (None, "Two\nLines"), (None, "Farland"),
        (2.0, "Midland")]


def test_conform_columns_takes_first_alias_and_tags(spark):
    from pricelens.sources.tables import conform_columns

    # Made-up table with loosely written headers.
    df = spark.createDataFrame([("Nowhere", "9.99", "x")], ["  Country Name ", "Price USD", "Price"])
    out = conform_columns(df, {"region": ["region", "country name"], "price": ["price usd", "price"]},
                          prefix="sub_", tags={"source": "plans", "kind": "subscription"})
    assert out.columns == ["sub_region", "sub_price", "sub_source", "sub_kind"]
    assert tuple(out.first()) == ("Nowhere", "9.99", "plans", "subscription")


def test_conform_columns_fails_without_any_alias(spark):
    import pytest

    from pricelens.sources.tables import conform_columns

    df = spark.createDataFrame([("a",)], ["other"])
    with pytest.raises(ValueError, match="region"):
        conform_columns(df, {"region": ["region", "country"]})
