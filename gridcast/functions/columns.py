"""Column-level rules shared by every job: missing values, years and player name keys.

All of them are native Column expressions, so they stay inside whole-stage code
generation and never call back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(c: str | Column, floating: bool = True) -> Column:
    """True for null and, on floating-point columns, for NaN; never null itself."""
    col = _col(c)
    if floating:
        return col.isNull() | F.isnan(col)
    return col.isNull()


def is_present(c: str | Column, floating: bool = True) -> Column:
    return ~is_missing(c, floating)


def calendar_year(date_col: str | Column) -> Column:
    """Calendar year of a date as an integer; January games count for the next year."""
    return F.year(_col(date_col)).cast("int")


def year_text(year_col: str | Column) -> Column:
    """A numeric year as four digits of text; doubles such as 2014.0 become ``2014``."""
    return _col(year_col).cast("double").cast("int").cast("string")


def strip_whitespace(c: str | Column) -> Column:
    """Remove leading and trailing white space, keeping inner spaces as they are."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


# The second name part is the first run of white space followed by word characters, with
# the white space kept. (?U) makes \s and \w Unicode-aware, so accented letters count.
SECOND_WORD_PATTERN = r"(?U)\s+\w+"


def short_name_key(name_col: str | Column) -> Column:
    """Play-log style short name of a full name: ``Alex Stone`` becomes ``A.Stone``.

    First character, one space, then the first white-space-plus-word match of the name
    (or the text ``NA`` when there is none), and finally every pair of spaces becomes a
    dot. The key is lossy on purpose: it is how the play feed abbreviates names.
    """
    name = _col(name_col)
    initial = F.coalesce(F.substring(name, 1, 1), F.lit("NA"))
    second = F.coalesce(F.regexp_substr(name, F.lit(SECOND_WORD_PATTERN)), F.lit("NA"))
    return F.replace(F.concat(initial, F.lit(" "), second), F.lit("  "), F.lit("."))
