"""Parsing ';'-separated text lines held in a string column.

Fields split on ';' outside double quotes; a quoted field loses its quotes and '""'
inside stands for '"'. Parsing uses Spark's CSV parser through ``from_csv``, so it
runs in the JVM on each line independently.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from wattlens.functions.expressions import col_of

# An unquoted empty field is read as null, a quoted one ("") as the empty string.
NEVER_PRESENT = "\u0000"

# Plain or exponent notation; a cast alone would also take '1.5f', 'NaN' or ' 1.5 '.
NUMBER = r"\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

CSV_OPTIONS = {
    "sep": ";",
    "quote": '"',
    "escape": '"',
    "nullValue": NEVER_PRESENT,
    "emptyValue": "",
    # A quoted field may hold line breaks, which stay as they are.
    "multiLine": "true",
    "mode": "PERMISSIVE",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "maxCharsPerColumn": "-1",
}


def strip_line_end(line) -> Column:
    """Removes one trailing carriage return."""
    return F.regexp_replace(col_of(line), "\r$", "")


def strip_bom(line) -> Column:
    return F.regexp_replace(col_of(line), "^\ufeff", "")


def field_count(line) -> Column:
    """Number of ';'-separated fields, ignoring ';' inside quoted fields.

    Removing every quoted span first leaves only the separating semicolons; a
    doubled inner quote splits a span in two, which removes the same text.
    """
    bare = F.regexp_replace(col_of(line), '"[^"]*"', "")
    return (F.length(bare) - F.length(F.regexp_replace(bare, ";", "")) + 1).cast("int")


def split_fields(line, names: Sequence[str]) -> Column:
    """Struct of the first ``len(names)`` fields of the line as strings.

    Missing trailing fields are null; fields beyond the names are ignored.
    """
    schema = ", ".join(f"`{n}` string" for n in names)
    # The parser takes a buffer for each line; its usual size is for whole files.
    return F.from_csv(col_of(line), schema, CSV_OPTIONS | {"inputBufferSize": "4096"})


def missing_token(field, tokens: Sequence[str]) -> Column:
    """True when a text field is empty or one of the missing-value tokens; null when it is null.

    The tokens are one constant array: a comparison for each would make the code generated for 43 columns too
    large to compile.
    """
    return F.array_contains(F.array(F.lit(""), *[F.lit(t) for t in tokens]), col_of(field))
