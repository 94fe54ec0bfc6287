"""Column expressions: text parsing and formatting, date buckets, list helpers."""

from cinetab.functions.text import (
    decade_digit,
    decade_start,
    decode_null_marker,
    float_text,
    genres_or_empty,
    int_text,
    is_float_text,
    is_int_text,
    join_fields,
    join_list,
    not_nan,
    parse_float,
    parse_int,
    split_fields,
    split_list,
)

__all__ = [
    "decade_digit",
    "decade_start",
    "decode_null_marker",
    "float_text",
    "genres_or_empty",
    "int_text",
    "is_float_text",
    "is_int_text",
    "join_fields",
    "join_list",
    "not_nan",
    "parse_float",
    "parse_int",
    "split_fields",
    "split_list",
]
