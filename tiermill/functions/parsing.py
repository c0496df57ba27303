"""Strict field parsers. Malformed values become null, or raise an error with ``cast_or_fail``.

Spark's built-in casts are too lenient for ingestion. They accept ``1e5``, ``NaN``, ``12d`` and
padded strings as numbers, and ``2021`` as a date, so the parsers validate the format first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegralType, StringType, StructField

from tiermill.functions import ColumnOrName, as_column

# Accepted string format for each supported type.
_TYPE_PATTERNS = {
    "int": r"\A[+-]?[0-9]+\z",
    "bigint": r"\A[+-]?[0-9]+\z",
    "double": r"\A[+-]?[0-9]+(?:\.[0-9]+)?\z",
    "date": r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z",
}


def blank_to_null(text: ColumnOrName) -> Column:
    """Replace empty strings with null, leaving all other strings unchanged."""
    return F.nullif(as_column(text), F.lit(""))


def parse_as(text: ColumnOrName, type_name: str) -> Column:
    """Parse text as ``string``, ``int``, ``bigint``, ``double`` or ``date`` (``yyyy-MM-dd``)."""
    text = as_column(text)
    if type_name == "string":
        return blank_to_null(text)
    return F.when(text.rlike(_TYPE_PATTERNS[type_name]), text.try_cast(type_name))


def cast_or_fail(field: StructField, target_type: DataType) -> Column:
    """Cast a column to ``target_type``, failing the job on any value the type cannot represent.

    Blank strings become null. Only whole numbers, such as ``2.0``, can be cast to an integer type.
    """
    value = F.col("`" + field.name.replace("`", "``") + "`")
    if field.dataType == target_type:
        return value
    result = value.try_cast(target_type)
    is_missing = value.isNull()
    if field.dataType == StringType():
        is_missing |= F.trim(value) == ""
        result = F.coalesce(
            result, F.regexp_replace(value, r"\.0+\z", "").try_cast(target_type)
        )
    elif isinstance(target_type, IntegralType):
        result = F.when(result == value, result)
    error_message = F.concat(
        F.lit(f"{field.name} cannot hold the value "), value.cast("string")
    )
    return F.when(~is_missing, F.coalesce(result, F.raise_error(error_message))).alias(
        field.name
    )


def parse_decimal_comma(text: ColumnOrName) -> Column:
    """Parse a number with a decimal comma or point, ignoring leading and trailing spaces."""
    return parse_as(F.replace(F.trim(text), F.lit(","), F.lit(".")), "double")


def parse_minute_of_day(text: ColumnOrName) -> Column:
    """Parse ``HH:MM`` or HHMM with up to four digits (705 is 07:05) into minutes since midnight."""
    text = as_column(text)
    is_valid_format = text.rlike(r"\A(?:[0-9]{2}:[0-9]{2}|[0-9]{1,4})\z")
    hhmm = F.replace(text, F.lit(":")).try_cast("int")
    hours = (hhmm / 100).cast("int")
    minutes = hhmm % 100
    return F.when(is_valid_format & (hours < 24) & (minutes < 60), hours * 60 + minutes)
