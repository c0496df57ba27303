"""Extract typed values from JSON strings that may be malformed or vary in schema."""

from __future__ import annotations

import secrets
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, StructField, StructType

from tiermill.functions import ColumnOrName, as_column

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_CORRUPT_RECORD_OPTIONS = {
    **_STRICT_JSON_OPTIONS,
    "columnNameOfCorruptRecord": "rejected",
}
# The key is random so that an input document cannot spoof the envelope that wraps it.
_SENTINEL = f"seal_{secrets.token_hex(16)}"


def parse_json_object(text: ColumnOrName, schema: str) -> Column:
    """Parse a JSON object into the struct ``schema``; null unless the whole string is valid JSON.

    On its own, ``from_json`` returns partial results for truncated documents and ignores trailing
    content. To detect both, the text is wrapped in an array and followed by a sentinel, which
    parses as the second element only if the text is exactly one valid value. The few documents
    that do not match the schema are parsed again, nulling only the fields with the wrong type.
    """
    struct_type = StructType.fromDDL(schema)
    envelope = F.concat(
        F.lit(f'{{"{_SENTINEL}":['),
        as_column(text),
        F.lit(f',{{"{_SENTINEL}":true}}]}}'),
    )

    def parse_envelope(fields: list[StructField]) -> Column:
        item_type = StructType([*fields, StructField(_SENTINEL, BooleanType())])
        envelope_type = (
            StructType().add(_SENTINEL, ArrayType(item_type)).add("rejected", "string")
        )

        def extract_document(parsed: Column) -> Column:
            is_valid = (
                parsed["rejected"].isNull() & F.get(parsed[_SENTINEL], 1)[_SENTINEL]
            )
            return F.when(is_valid, parsed[_SENTINEL][0])

        return _evaluate_once(
            F.from_json(envelope, envelope_type, _CORRUPT_RECORD_OPTIONS),
            extract_document,
        )

    # VARIANT tolerates type mismatches but rejects duplicate keys, which from_json accepts.
    variant_result = F.try_variant_get(F.try_parse_json(text), "$", schema)
    lenient_result = F.coalesce(
        variant_result, F.from_json(text, schema, _STRICT_JSON_OPTIONS)
    )
    strict_result = _evaluate_once(
        parse_envelope(struct_type.fields), lambda doc: doc.dropFields(_SENTINEL)
    )
    return F.coalesce(
        strict_result, F.when(parse_envelope([]).isNotNull(), lenient_result)
    )


def get_json_field(text: ColumnOrName, path: str, type_name: str) -> Column:
    """Extract a typed field by JSON path, e.g. ``$.notice.level``; null if missing or invalid."""
    return F.try_variant_get(F.try_parse_json(text), path, type_name)


def get_json_value_by_key(text: ColumnOrName, key: str, type_name: str) -> Column:
    """Extract the value of ``key`` from a JSON object or array of objects.

    Uses the first occurrence of the key. Returns null if the value cannot be cast to the type.
    """

    def get_from_variant(variant: Column) -> Column:
        array_values = F.try_variant_get(
            variant, "$", f"array<struct<`{key}`:variant>>"
        )[key]
        object_value = F.try_variant_get(variant, f"$['{key}']", "variant")
        first_value = F.coalesce(object_value, F.get(F.array_compact(array_values), 0))
        return F.try_variant_get(first_value, "$", type_name)

    # VARIANT rejects duplicate keys, so fall back to parsing each object as a map, which is slower.
    items = F.coalesce(F.from_json(text, "array<string>"), F.array(text))
    objects = F.transform(items, lambda item: F.from_json(item, "map<string, string>"))
    first_match = F.get(F.filter(objects, lambda obj: F.map_contains_key(obj, key)), 0)
    fallback = first_match[key].try_cast(type_name)
    return _evaluate_once(
        F.try_parse_json(text),
        lambda v: F.when(v.isNull(), fallback).otherwise(get_from_variant(v)),
    )


def _evaluate_once(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to an expensive ``expr``, evaluating it once however often it is used."""
    return F.transform(F.array(expr), func)[0]
