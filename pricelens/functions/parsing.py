"""Column expressions that parse scraped text: prices, discounts, dates, titles.

Everything here is a built-in Spark expression, so it runs inside whole-stage
code generation with no Python in the hot path.
"""

from __future__ import annotations

import re
from itertools import product

from pyspark.sql import Column
from pyspark.sql import functions as F

# Currency tokens deleted from a subscription price before the number is read,
# and matched by the price-mention patterns, in this order.
CURRENCY_TOKENS = [
    "US$", "CA$", "AU$", "NZ$", "SG$", "R$", "₹", "¥", "€", "£", "$", "₺", "₱", "₩",
    "Rp", "RM", "SAR", "AED", "EGP", "LBP", "CHF", "SEK", "NOK", "DKK", "PLN", "MXN",
    "ARS", "CLP", "COP", "PEN", "kr", "₪",
]

# Symbols deleted from a game price before the number is read.
GAME_PRICE_SYMBOLS = ["€", "£", "¥", "R$", "₹", "$"]

# Characters Python's str.strip() removes: the Unicode white space plus the
# ASCII file, group, record and unit separators.
WHITESPACE = ("\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
              + "".join(chr(c) for c in range(0x2000, 0x200B))
              + "\u2028\u2029\u202f\u205f\u3000")


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Trim white space of any kind at both ends (``trim`` only removes spaces)."""
    return F.btrim(col_of(c), F.lit(WHITESPACE))


def token_pattern(tokens: list[str]) -> str:
    """Regex alternation of literal tokens, tried in the given order."""
    return "|".join(re.escape(t) for t in tokens)


def _delete_tokens(s: Column, tokens: list[str]) -> Column:
    # Tokens are removed one after another, each everywhere, in list order.
    for token in tokens:
        s = F.replace(s, F.lit(token), F.lit(""))
    return s


def amount_from_text(c: Column | str, tokens: list[str] = CURRENCY_TOKENS) -> Column:
    """Read a price text as a number by the decimal-comma rule.

    Trim; delete the currency tokens; when there is no dot and exactly one
    comma with at most two characters after it, the comma is a decimal point;
    keep only ASCII digits and dots; empty text or a second dot gives NULL.

    Each step uses the one before it once: Spark works out a repeated part of
    an expression again for every use.
    """
    s = _delete_tokens(strip_ws(c), tokens)
    s = F.regexp_replace(s, r"\A([^.,]*),([^.,]{0,2})\z", "$1.$2")
    # What is left casts to a number unless it is empty, a lone dot or has two dots.
    return F.regexp_replace(s, "[^0-9.]", "").try_cast("double")


def has_amount(c: Column | str) -> Column:
    """Whether ``amount_from_text`` finds a number: the text has a digit and at most one dot.

    That takes far less work than reading the number. Tokens must hold neither digits nor dots.
    """
    s = col_of(c)
    return s.rlike("[0-9]") & ~s.rlike(r"(?s)\..*\.")


def discount_value(c: Column | str) -> Column:
    """Signed discount from badge text such as ``-75%``; anything else is 0."""
    s = strip_ws(F.replace(col_of(c), F.lit("%"), F.lit("")))
    number = F.regexp_extract(s, r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$", 0)
    return F.coalesce(number.try_cast("double"), F.lit(0.0))


_MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]
# Each month in any mix of cases, the usual one first: a look-up is cheaper than lower-casing.
_MONTH_NUMBERS = {"".join(x): k for cases in (lambda m: [m], lambda m: product(*[(c.lower(), c.upper()) for c in m]))
                  for k, m in enumerate(_MONTHS, start=1) for x in cases(m)}
_DMY = r"^[0-9]{1,2} [A-Za-z]{3}, [0-9]{4}$"


def store_date(c: Column | str) -> Column:
    """Parse a store date of the form ``8 Apr, 2020``; anything else is NULL."""
    s = col_of(c)
    # One format check, then the parts by their place after the day's one or two digits.
    space = F.locate(" ", s)
    day, name, year = F.substr(s, F.lit(1), space - 1), F.substr(s, space + 1, F.lit(3)), F.substr(s, space + 6, F.lit(4))
    months = F.create_map(*[F.lit(x) for pair in _MONTH_NUMBERS.items() for x in pair])
    # make_date raises on 30 Feb under ANSI; a timestamp-free try form avoids it.
    ts = F.try_make_timestamp_ntz(year.try_cast("int"), F.try_element_at(months, name), day.try_cast("int"),
                                  F.lit(0), F.lit(0), F.lit(0))
    return F.when(s.rlike(_DMY), F.to_date(ts))


def release_age(c: Column | str, as_of: str = "2026-04-08") -> Column:
    """Days from a store release date to ``as_of``; 0 when unparsable."""
    d = store_date(c)
    return F.coalesce(F.datediff(F.to_date(F.lit(as_of)), d), F.lit(0)).cast("int")


_TS = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def scrape_time(c: Column | str) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` to a zone-less timestamp; NULL if invalid.

    One format check, then fixed-position fields; an impossible date or time
    (30 Feb, 25:00) gives NULL instead of an error.
    """
    s = col_of(c)
    parts = [F.substring(s, pos, n).cast("int") for pos, n in ((1, 4), (6, 2), (9, 2), (12, 2), (15, 2), (18, 2))]
    return F.when(s.rlike(_TS), F.try_make_timestamp_ntz(*parts))


def clean_title(c: Column | str) -> Column:
    """Remove two mojibake sequences, trim, then delete non-ASCII characters.

    No trim follows the deletion, so edge spaces may remain; an empty result
    becomes NULL.
    """
    s = F.replace(F.replace(col_of(c), F.lit("â„¢"), F.lit("")), F.lit("Â"), F.lit(""))
    s = F.regexp_replace(strip_ws(s), r"[^\x00-\x7F]", "")
    return F.nullif(s, F.lit(""))


def is_blank(c: Column | str) -> Column:
    x = col_of(c)
    return x.isNull() | (strip_ws(x) == "")


def _last_pos(s: Column, ch: str) -> Column:
    """1-based position of the last ``ch`` in ``s``; 0 when absent."""
    back = F.locate(ch, F.reverse(s))
    return F.when(back > 0, F.length(s) - back + 1).otherwise(F.lit(0))


def grouped_amount_from_text(c: Column | str, tokens: list[str] = CURRENCY_TOKENS) -> Column:
    """Read a price text as a number, understanding thousands separators.

    Trim and delete the currency tokens as ``amount_from_text`` does, then
    keep ASCII digits, dots and commas. With both a dot and a comma, the one
    written last is the decimal mark and the other groups thousands
    ("1.234,56" and "1,234.56" are both 1234.56). A lone comma followed by
    one or two digits is a decimal mark ("9,99"); other commas group
    thousands ("1,260", "1,822,090"). A single dot is a decimal mark; several
    dots group thousands ("1.234.567"). Anything left that is not a plain
    decimal number gives NULL.
    """
    s = F.regexp_replace(_delete_tokens(strip_ws(c), tokens), "[^0-9.,]", "")
    dot, comma = _last_pos(s, "."), _last_pos(s, ",")
    n_dots = F.length(s) - F.length(F.replace(s, F.lit("."), F.lit("")))
    n_commas = F.length(s) - F.length(F.replace(s, F.lit(","), F.lit("")))
    decimal = (F.when((dot > 0) & (comma > 0), F.when(dot > comma, F.lit(".")).otherwise(F.lit(",")))
               .when((comma > 0) & (n_commas == 1) & (F.length(s) - comma <= 2), F.lit(","))
               .when((dot > 0) & (n_dots == 1), F.lit("."))
               .otherwise(F.lit("")))
    grouping = F.when(decimal == ".", F.lit(",")).when(decimal == ",", F.lit(".")).otherwise(F.lit(""))
    digits = F.when(grouping == "", F.regexp_replace(s, "[.,]", "")).otherwise(F.replace(s, grouping, F.lit("")))
    number = F.when(decimal == ",", F.replace(digits, F.lit(","), F.lit("."))).otherwise(digits)
    ok = number.rlike(r"^([0-9]+(\.[0-9]*)?|\.[0-9]+)$")
    return F.when(ok, number.try_cast("double"))
