"""Split raw CSV lines into positional fields with built-in regex and array functions.

Exports whose column layout changed between releases cannot be read with one fixed CSV schema, so
lines are kept as text and split here. The split is a single linear regex scan per line inside the
JVM (no Python per row): a field is either a double-quoted run, where a doubled quote stands for
one quote and commas are data, or any run of non-commas. Wrapping quotes are then removed and
doubled quotes undone. Nothing is trimmed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from citygrid.functions.text import col_of

# A field starts at the line start or right after a comma, and is a quoted run or a non-comma run.
# Possessive repeats keep the match flat, so a quoted field may be of any length.
_FIELD = r'(?<=^|,)("(?:[^"]++|"")*+"|[^,]*)'


def csv_fields(line: str | Column) -> Column:
    """The line's fields as ``array<string>``; a line of k commas gives k + 1 empty strings.

    A line without any double quote is split on every comma (the common, cheap case); only lines
    holding quotes take the quote-aware scan.
    """
    line = col_of(line)
    plain = F.split(line, ",", -1)
    quoted = F.transform(F.regexp_extract_all(line, F.lit(_FIELD), 1), _unquote)
    return F.when(F.instr(line, '"') == 0, plain).otherwise(quoted)


def _unquote(field: Column) -> Column:
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.substring(field, F.lit(2), F.length(field) - 2)
    return F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def field_at(fields: Column, position: int | Column) -> Column:
    """Field at a 0-based position, NULL when the line is shorter."""
    pos = position if isinstance(position, Column) else F.lit(position)
    return F.try_element_at(fields, pos + 1)


def project_fields(fields: Column, positions: dict[int, str]) -> list[Column]:
    """Named columns picked from positional fields: ``{position: name}``, NULL past the end."""
    return [field_at(fields, pos).alias(name) for pos, name in positions.items()]
