"""Column expressions for blank tests, label fills and reading numbers from text.

All of them are built-in Spark expressions, so they run inside whole-stage code generation and the
optimiser can push them around like any other column.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Label that replaces a missing category, so that "missing" counts as one distinct value.
NOT_SPECIFIED = "NotSpecified"

# Characters removed by "removing white space": space, tab, line feed, vertical tab, form feed,
# carriage return.
_WHITE = " \t\n\x0b\x0c\r"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_white(c: str | Column) -> Column:
    """Text with leading and trailing white space removed."""
    return F.trim(col_of(c), F.lit(_WHITE))


def is_blank(c: str | Column) -> Column:
    """True when the text is NULL or empty after removing white space."""
    c = col_of(c)
    return c.isNull() | (strip_white(c) == F.lit(""))


def is_missing(c: str | Column, tokens: tuple[str, ...] = ()) -> Column:
    """Blank, or exactly one of ``tokens`` (such as ``'nan'`` or ``'N/A'``)."""
    c = col_of(c)
    test = is_blank(c)
    if tokens:
        test = test | c.isin(*tokens)
    return test


def fill_label(c: str | Column, tokens: tuple[str, ...] = (), label: str = NOT_SPECIFIED) -> Column:
    """The text as written, or ``label`` when it is missing (see :func:`is_missing`)."""
    c = col_of(c)
    return F.when(is_missing(c, tokens), F.lit(label)).otherwise(c)


def null_if_missing(c: str | Column, tokens: tuple[str, ...] = ()) -> Column:
    """The text as written, or NULL when it is missing; kept values are not trimmed."""
    c = col_of(c)
    return F.when(~is_missing(c, tokens), c)


def to_number(c: str | Column) -> Column:
    """Text read as a double after trimming; NULL when it is not a number (NaN included)."""
    value = strip_white(c).try_cast("double")
    return F.when(~F.isnan(value), value)


def to_integer(c: str | Column) -> Column:
    """Text read as an integer after trimming; NULL when it is not an integer."""
    return strip_white(c).try_cast("int")


def rescale(c: str | Column, divisor: float) -> Column:
    """A measure in other units, such as counts in hundreds: ``c / divisor``."""
    return col_of(c).cast("double") / F.lit(float(divisor))
