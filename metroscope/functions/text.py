"""Text cleaning and decoding expressions.

The raw tables carry numbers as published text: padded with spaces, ``-`` for
a missing figure, and the odd non-numeric note.  These helpers turn such text
into typed columns without Python UDFs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, ASCII digits, at most one point.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
DIGITS_PATTERN = r"^[0-9]+$"
MISSING_MARK = "-"
METRO_SUFFIX = " Metro Area"


def col_(c: str | Column) -> Column:
    """A column from a name or an existing column."""
    return F.col(c) if isinstance(c, str) else c


def clean(c: str | Column) -> Column:
    """Remove surrounding spaces; nulls stay null."""
    return F.trim(col_(c))


def is_digits(c: str | Column) -> Column:
    """True when the text is one or more ASCII digits."""
    return col_(c).rlike(DIGITS_PATTERN)


def digits_to_int(c: str | Column) -> Column:
    """Integer value of an all-digit text (leading zeros allowed), else null."""
    c = col_(c)
    return F.when(is_digits(c), c.try_cast("int"))


def is_decimal_text(c: str | Column) -> Column:
    """True when the text is a plain decimal number (sign, digits, at most one point)."""
    return col_(c).rlike(DECIMAL_PATTERN)


def is_readable_value(c: str | Column) -> Column:
    """A published value is readable if it is the missing mark or a number."""
    c = col_(c)
    return (c == MISSING_MARK) | is_decimal_text(c)


def decimal_value(c: str | Column) -> Column:
    """Exact decimal of a readable value; the missing mark counts as 0."""
    c = col_(c)
    return F.when(c == MISSING_MARK, F.lit(0).cast("decimal(18,4)")).otherwise(
        c.try_cast("decimal(18,4)")
    )


def scaled_whole(value: str | Column, scale: int) -> Column:
    """``value * scale`` truncated toward zero, as a long (exact decimal math)."""
    return (col_(value) * F.lit(scale)).cast("long")


def cents(value: str | Column) -> Column:
    """Dollar amount as whole cents (a long), truncating sub-cent digits."""
    return (col_(value) * F.lit(100)).cast("long")


def area_label(name: str | Column, code: str | Column) -> Column:
    """``Name(code)``, with no space before the parenthesis."""
    return F.concat(col_(name), F.lit("("), col_(code).cast("string"), F.lit(")"))


def strip_metro_suffix(label: str | Column) -> Column:
    """Remove every ' Metro Area' from a population label."""
    return F.replace(col_(label), F.lit(METRO_SUFFIX), F.lit(""))


def code_from_label(label: str | Column) -> Column:
    """The integer inside a label's last parentheses, or -1.

    Names may contain their own parentheses, so the last group is the code.
    """
    inner = F.regexp_extract(col_(label), r"\(([^()]*)\)[^()]*$", 1)
    return F.coalesce(digits_to_int(inner), F.lit(-1))
