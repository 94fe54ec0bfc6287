"""Column expressions for the dump text format.

All of these are built-in Spark expressions, so they run inside whole-stage
code generation on the executors; none calls back into Python.

The format: fields separated by single tabs with no quoting or escaping,
trailing empty fields dropped (a trailing tab is harmless), ``\\N`` as a whole
field meaning null, and comma-separated lists with trailing empty elements
dropped.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NULL_MARKER = "\\N"

# Optional sign, then ASCII digits only; \z so a trailing line break fails.
INT_TEXT = r"^[+-]?[0-9]+\z"
# Optional sign; a decimal with optional fraction and exponent, NaN or Infinity.
FLOAT_TEXT = r"^[+-]?(NaN|Infinity|([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)\z"
NAN_TEXT = r"^[+-]?NaN\z"


def empty_list() -> Column:
    """An empty string list."""
    return F.array().cast("array<string>")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_fields(line: Column | str) -> Column:
    """Split a line at every tab, then drop trailing empty fields.

    A blank line gives one empty field and a line of only tabs gives an empty
    list; quotes, spaces and carriage returns stay as text.
    """
    line = _col(line)
    stripped = F.regexp_replace(line, r"\t+\z", "")
    return (
        F.when(line == "", F.array(F.lit("")))
        .when(stripped == "", empty_list())
        .otherwise(F.split(stripped, "\t", -1))
    )


def decode_null_marker(field: Column | str) -> Column:
    """A field equal to ``\\N`` becomes null; anything else is unchanged."""
    return F.nullif(_col(field), F.lit(NULL_MARKER))


def split_list(field: Column | str) -> Column:
    """Split a comma list without trimming, dropping trailing empty elements.

    Null stays null, an empty field gives one empty-string element, and a
    commas-only field gives an empty list.
    """
    field = _col(field)
    stripped = F.regexp_replace(field, r",+\z", "")
    return (
        F.when(field.isNull(), F.lit(None).cast("array<string>"))
        .when(field == "", F.array(F.lit("")))
        .when(stripped == "", empty_list())
        .otherwise(F.split(stripped, ",", -1))
    )


def is_int_text(field: Column | str) -> Column:
    """True when the text is a strict 32-bit integer (sign, ASCII digits)."""
    field = _col(field)
    return field.rlike(INT_TEXT) & field.try_cast("int").isNotNull()


def is_float_text(field: Column | str) -> Column:
    """True when the text is a decimal number, NaN or Infinity."""
    return _col(field).rlike(FLOAT_TEXT)


def parse_int(field: Column | str) -> Column:
    """Strict text to 32-bit integer; null where the text is not valid."""
    field = _col(field)
    return F.when(is_int_text(field), field.try_cast("int"))


def parse_float(field: Column | str) -> Column:
    """Strict text to 32-bit float (round to nearest); null where invalid."""
    field = _col(field)
    return (
        F.when(field.rlike(NAN_TEXT), F.lit(float("nan")).cast("float"))
        .when(is_float_text(field), field.try_cast("float"))
    )


def float_text(value: Column | str) -> Column:
    """32-bit float as the shortest decimal text that reads back the same.

    Uses the JVM's float formatting, so 7.5 gives ``7.5``, 8.0 gives ``8.0``
    and NaN gives ``NaN``.
    """
    return _col(value).cast("string")


def int_text(value: Column | str) -> Column:
    """Integer as plain decimal digits, with a leading '-' if negative."""
    return _col(value).cast("string")


def join_fields(*fields: Column) -> Column:
    """Join already formatted fields with tabs, writing null as ``\\N``."""
    return F.concat_ws("\t", *[F.coalesce(f, F.lit(NULL_MARKER)) for f in fields])


def join_list(values: Column | str) -> Column:
    """Comma-join a string list; a null list stays null."""
    return F.array_join(_col(values), ",")


def decade_digit(year: Column | str) -> Column:
    """Tens digit of a year: 1900-1909 give 0 and 1990-1999 give 9."""
    return F.pmod(F.floor(_col(year) / 10), F.lit(10)).cast("int")


def decade_start(year: Column | str) -> Column:
    """First year of the year's decade: 2016 gives 2010."""
    return (F.floor(_col(year) / 10) * 10).cast("int")


def genres_or_empty(genres: Column | str) -> Column:
    """The list unchanged, or an empty list when it is null."""
    return F.coalesce(_col(genres), empty_list())


def not_nan(value: Column | str) -> Column:
    """True for a number, false for NaN or null."""
    value = _col(value)
    return value.isNotNull() & ~F.isnan(value)


def lower_spaced(name: str | Column) -> Column:
    """A name in lower case, each run of white space as one blank and none at the ends."""
    return F.trim(F.regexp_replace(F.lower(name), r"\s+", " "))
