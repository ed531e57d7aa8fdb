"""Strict JSON parsing that requires exactly one object but tolerates field type mismatches.

``from_json`` ignores trailing content after the first value, so it would accept ``{} junk``. The
text is therefore wrapped in an envelope, as the first element of an array whose second element is
a sentinel. The parser reaches the sentinel only if the text is a single value. The array and
sentinel field names are randomly generated so that the input cannot spoof them.
"""

import secrets

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_size,
    concat,
    from_json,
    get,
    lit,
    map_from_arrays,
    regexp_extract,
    schema_of_variant,
    substring,
    to_json,
    try_parse_json,
    when,
)

FIELD_MAP_TYPE = "map<string,variant>"

_PARSER_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
}
_ITEMS, _END_MARK = (f"_{secrets.token_hex(8)}" for _ in range(2))
# Maps Spark variant type names to JSON type names.
_JSON_TYPES = {
    "STRING": "string",
    "BIGINT": "number",
    "DECIMAL": "number",
    "DOUBLE": "number",
    "BOOLEAN": "boolean",
    "VOID": "null",
    "OBJECT": "object",
    "ARRAY": "array",
}


def parse_envelope(text: Column, *fields: str) -> Column:
    """Parse ``text`` with DDL ``fields``, for ``is_json_object`` and ``envelope_content``."""
    item_schema = ", ".join([*fields, f"{_END_MARK} boolean"])
    envelope = concat(lit(f'{{"{_ITEMS}":'), _wrap_with_sentinel(text), lit("}"))
    return from_json(
        envelope,
        f"{_ITEMS} array<struct<{item_schema}>>, fault string",
        _PARSER_OPTIONS,
    )


def is_object(text: Column, envelope: Column) -> Column:
    """Return whether ``text``, parsed as ``envelope``, is exactly one JSON object. Never null."""
    # A corrupt record means a type mismatch or a malformed string. Only the latter also fails a
    # parse with no requested fields, and that second parse runs only for the few corrupt records.
    is_well_formed = (
        envelope["fault"].isNull() | parse_envelope(text)[_ITEMS].isNotNull()
    )
    return (
        envelope_content(envelope).isNotNull()
        & _is_single_value(envelope[_ITEMS])
        & is_well_formed
    )


def envelope_content(envelope: Column) -> Column:
    """Return the struct of requested fields, with nulls for missing or mistyped fields."""
    return get(envelope[_ITEMS], 0)


def parse_schemaless(text: Column) -> Column:
    """Parse ``text`` without a schema, for ``object_fields``."""
    return try_parse_json(_wrap_with_sentinel(text)).try_cast(
        f"array<{FIELD_MAP_TYPE}>"
    )


def object_fields(items: Column) -> Column:
    """Return the parsed fields as a map of variants; null unless the text is one JSON object."""
    return when(_is_single_value(items), get(items, 0))


def json_type(schema: Column) -> Column:
    """Map a ``schema_of_variant`` result to string, number, boolean, null, object or array."""
    type_name = regexp_extract(schema, "^[A-Z]+", 0)
    return map_from_arrays(lit(list(_JSON_TYPES)), lit(list(_JSON_TYPES.values())))[
        type_name
    ]


def as_number(value: Column, number_type: str) -> Column:
    """Cast a numeric variant to ``number_type``; quoted numbers and other types become null."""
    # Serializing to JSON keeps the quotes around strings, so only JSON numbers cast successfully.
    return to_json(value).try_cast(number_type)


def as_text(field: Column, text: Column, parent: str, name: str) -> Column:
    """Return ``field``, parsed from ``parent.name`` in ``text``; null unless a string or number."""
    # The parser returns other JSON types as their raw text. Only values that look like an object,
    # array or boolean are parsed a second time to determine their original type.
    is_ambiguous = substring(field, 1, 1).isin("{", "[") | field.isin("true", "false")
    reparsed = from_json(text, f"{parent} struct<{name} variant>", _PARSER_OPTIONS)
    source_type = schema_of_variant(reparsed[parent][name])
    return when(is_ambiguous & ~source_type.eqNullSafe("STRING"), None).otherwise(field)


def _wrap_with_sentinel(text: Column) -> Column:
    return concat(lit("["), text, lit(f',{{"{_END_MARK}":true}}]'))


def _is_single_value(items: Column) -> Column:
    return get(items, 1)[_END_MARK].isNotNull() & (array_size(items) == 2)
