"""Expressions that split CSV text into fields and parse fields into typed values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    FloatType,
    IntegralType,
    LongType,
)

# The strings that pandas treats as missing values by default.
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "<NA>",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Possessive quantifiers keep matching linear-time and avoid stack overflows on long fields.
_FIELD_AND_COMMA = r'\G("(?:[^"]++|"")*+"|[^,"]*+),'
_INTEGER = r"\A *+[+-]?+[0-9]++ *+\z"
_DECIMAL = r"\A *+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+ *+\z"

_FITS_INTEGER = 1
_FITS_NUMBER = 2
_FITS_BOOLEAN = 4


def split_record(line: Column) -> Column:
    """Split a line into RFC 4180 fields, keeping quotes and stopping at the first malformed one."""
    return F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(_FIELD_AND_COMMA), 1)


def is_fully_parsed(fields: Column, line: Column) -> Column:
    """Return whether `split_record` consumed the whole line, which means its quoting is valid."""
    return F.array_join(fields, ",") == line


def unquote(field: Column) -> Column:
    """Strip the outer quotes from a well-formed field and unescape doubled quotes."""
    inner = F.substr(field, F.lit(2), F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def nullify_missing_tokens(text: Column) -> Column:
    """Replace text that exactly matches one of `MISSING_TOKENS` with null."""
    return F.when(F.find_in_set(text, F.lit(",".join(MISSING_TOKENS))) == 0, text)


def parse_value(
    text: Column, data_type: DataType, allow_whole_floats: bool = False
) -> Column:
    """Parse the text as `data_type`, returning null if it is invalid.

    This is stricter than a cast, which would accept `1d`, `Infinity`, `0x1p3` or `yes`. Tools that
    lack nullable integers, such as pandas, write 3 as 3.0; `allow_whole_floats` accepts that form.
    """
    if allow_whole_floats and isinstance(data_type, IntegralType):
        text = F.regexp_replace(text, r"\.0*+ *+\z", "")
    value = text.try_cast(data_type)
    if isinstance(data_type, IntegralType):
        return F.when(text.rlike(_INTEGER), value)
    if isinstance(data_type, (FloatType, DoubleType)):
        return F.when(text.rlike(_DECIMAL) & (F.abs(value) < float("inf")), value)
    if isinstance(data_type, BooleanType):
        return F.when(text.rlike(r"(?i)\A(?:true|false)\z"), value)
    return value


def inferred_type(text: Column) -> Column:
    """Aggregate to the narrowest of bigint, double, boolean and string that fits every value.

    Missing values must be null. As in pandas, a single null widens integers to double and booleans
    to string.
    """
    type_mask = (
        F.when(text.isNull(), _FITS_NUMBER)
        .when(parse_value(text, LongType()).isNotNull(), _FITS_INTEGER | _FITS_NUMBER)
        .when(parse_value(text, DoubleType()).isNotNull(), _FITS_NUMBER)
        .when(parse_value(text, BooleanType()).isNotNull(), _FITS_BOOLEAN)
        .otherwise(0)
    )
    common_mask = F.bit_and(type_mask)
    return (
        F.when(common_mask == (_FITS_INTEGER | _FITS_NUMBER), "bigint")
        .when(common_mask == _FITS_NUMBER, "double")
        .when(common_mask == _FITS_BOOLEAN, "boolean")
        .otherwise("string")
    )
