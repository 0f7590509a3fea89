"""Money text to numbers, as Column expressions.

Two dialects are supported.  ``parse_amount`` is the strict reader: it
returns NULL for unreadable text and decides the decimal mark from the
positions of '.' and ','.  ``parse_amount_or_zero`` is the lenient intake
reader: unreadable text gives 0 and a ',' is a decimal mark only before two
final digits.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from claimflow.functions.text import WHITESPACE, strip_ws

# Text that stands for "no amount" in the exports (compared lower-cased).
MISSING_WORDS = ("", "n/a", "na", "null", "none", "-")

# Currency words dropped by the strict reader, with the white space around them.
CURRENCY_PATTERN = r"(?i)" + WHITESPACE + r"*(mad|dh|usd|eur(?:os?)?|dirhams?)" + WHITESPACE + r"*"

# Currency signs dropped by the strict reader.
CURRENCY_SIGNS = "€$£"

# A plain decimal number, as a float reader accepts it.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _once(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once per row, however often ``use`` names it.

    Each step of the readers names the text before it several times; written out, the
    expression grows so large that Spark can't compile it.
    """
    return F.transform(F.array(value), use)[0]


def _read_number(text: Column) -> Column:
    return _once(text, lambda t: F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double")))


def parse_amount(c) -> Column:
    """Strict money reader: double, or NULL when the text is unreadable.

    Examples: '1 234,56 DH' -> 1234.56, '1.234,56' -> 1234.56,
    '1,234.56' -> 1234.56, '12,5' -> 125, '1,234,56' -> NULL, 'N/A' -> NULL.
    """
    raw = _col(c)
    t = strip_ws(raw)
    t = F.regexp_replace(t, CURRENCY_PATTERN, "")
    t = F.translate(t, CURRENCY_SIGNS, "")
    t = F.replace(t, F.lit(" "), F.lit(""))
    digits = F.regexp_replace(_once(t, _plain_decimal), r"[^0-9.\-]", "")
    missing = raw.isNull() | F.lower(strip_ws(raw)).isin(list(MISSING_WORDS))
    return F.when(missing, F.lit(None).cast("double")).otherwise(_read_number(digits))


def _plain_decimal(t: Column) -> Column:
    """An amount without thousands separators and with '.' before its decimals."""
    rev = F.reverse(t)
    last_comma_from_end = F.instr(rev, ",")
    last_dot_from_end = F.instr(rev, ".")
    has_comma = last_comma_from_end > 0
    has_dot = last_dot_from_end > 0
    comma_is_decimal = last_comma_from_end < last_dot_from_end
    no_dots = F.replace(t, F.lit("."), F.lit(""))
    no_commas = F.replace(t, F.lit(","), F.lit(""))
    return (
        F.when(has_comma & has_dot,
               F.when(comma_is_decimal, F.replace(no_dots, F.lit(","), F.lit("."))).otherwise(no_commas))
        .when(has_comma,
              F.when(t.rlike(r",[0-9]{2}$"), F.replace(t, F.lit(","), F.lit("."))).otherwise(no_commas))
        .otherwise(t)
    )


def parse_amount_or_zero(c) -> Column:
    """Lenient money reader: double, 0 when missing or unreadable.

    Examples: '2.500,00 MAD' -> 2500, '1.234,5' -> 1.2345, 'abc' -> 0, and a
    no-break space inside the digits makes the text unreadable (0).
    """
    t = strip_ws(F.lower(_col(c)))
    # letters and signs go; digits, white space, '.', ',', '-' and '+' stay
    t = F.regexp_replace(t, r"[^0-9.,\-+" + WHITESPACE[1:-1] + "]", "")
    t = F.replace(t, F.lit(" "), F.lit(""))
    t = _once(t, lambda t: F.when(t.rlike(r",[0-9]{2}$"), F.replace(F.replace(t, F.lit("."), F.lit("")), F.lit(","), F.lit(".")))
              .otherwise(F.replace(t, F.lit(","), F.lit(""))))
    t = strip_ws(t)
    return F.coalesce(_read_number(t), F.lit(0.0))


def amount_or_zero(c) -> Column:
    """Strict reader with NULL read as 0, the usual input of features and gains."""
    return F.coalesce(parse_amount(c), F.lit(0.0))
