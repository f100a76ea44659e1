"""Column expressions for delimited text, all JVM-side.

The feeds were produced for a JVM consumer, so splitting and number parsing
follow JVM rules rather than Spark's more lenient ones:

* splitting drops trailing empty pieces but keeps inner and leading ones,
  a line of only delimiters gives no pieces and an empty line gives one;
* a number is an optional sign and ASCII digits that fit the type; Spark's
  cast would also accept surrounding blanks, so casts are guarded.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign followed by ASCII digits: the only text accepted as a number.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"


def literal_regex(delimiter: str) -> str:
    """A Java regex that matches ``delimiter`` literally."""
    return "".join(ch if ch.isalnum() else "\\" + ch for ch in delimiter)


def jvm_split(value: Column, delimiter: str = ",") -> Column:
    """Split on a literal delimiter, dropping trailing empty pieces."""
    if delimiter == "":
        raise ValueError("delimiter must not be empty")
    pattern = literal_regex(delimiter)
    # \z is the absolute end; $ would also match before a trailing \r.
    stripped = F.regexp_replace(value, f"(?:{pattern})+\\z", "")
    return (
        F.when(value.isNull(), F.lit(None))
        .when(value == "", F.array(F.lit("")))
        # Most lines have nothing to strip, and need no search for it.
        .when(~value.endswith(delimiter), F.split(value, pattern, -1))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(F.split(stripped, pattern, -1))
    )


def strict_int(text: Column, type_name: str = "int") -> Column:
    """Parse text as ``int`` or ``bigint`` only when it is sign and digits in range."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast(type_name))


def first_two(pieces: Column) -> tuple[Column, Column]:
    """First and second piece when there are at least two, else both null."""
    enough = F.size(pieces) >= 2
    return (F.when(enough, F.get(pieces, 0)), F.when(enough, F.get(pieces, 1)))


# Epoch milliseconds that fit Spark's microsecond timestamp.
_MAX_MILLIS = 9_223_372_036_854_775


def millis_to_timestamp(millis: Column) -> Column:
    """UTC timestamp of epoch milliseconds; null when out of the timestamp range."""
    return F.when(millis.between(-_MAX_MILLIS, _MAX_MILLIS), F.timestamp_millis(millis))
