"""SQL expressions for parsing and updating schemaless JSON payloads.

``from_json`` cannot distinguish a missing key from JSON null, or a number from a numeric string, and log consumers
depend on both. Fields are therefore decoded as VARIANT: a missing key is SQL null, and values keep their JSON type.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

# Maps the type name that Spark reports for a VARIANT to its JSON type.
_JSON_TYPES = {
    "STRING": "string",
    "BIGINT": "number",
    "DECIMAL": "number",
    "DOUBLE": "number",
    "BOOLEAN": "boolean",
    "VOID": "null",
    "ARRAY": "array",
    "OBJECT": "object",
}
_JSON_TYPE_BY_PREFIX = "map({})".format(
    ", ".join(
        f"'{spark_type[:2]}', '{json_type}'"
        for spark_type, json_type in _JSON_TYPES.items()
    )
)

_DECIMAL_TEXT = r"\A\s*[+-]?(\d++\.?+\d*+|\.\d++)([eE][+-]?\d++)?\s*\z"
# A quote after a letter or digit can only close a string, and a colon after that makes the string a key.
_NUMBER_AFTER_KEY = r'"(?<=\w")\s*+:\s*+(-?\d[\d.eE+-]*+)'

ALL_FIELDS_SCHEMA = "MAP<STRING, VARIANT>"


def schema_for_fields(field_names: Iterable[str]) -> str:
    """Build a STRUCT schema that reads only the given top-level keys, each as VARIANT."""
    return "STRUCT<{}>".format(", ".join(f"`{name}`: VARIANT" for name in field_names))


def parse_with_sentinel(json_text: str) -> str:
    """Parse ``json_text`` with its hash appended as a sentinel, because Spark's parser ignores trailing garbage."""
    return f"try_parse_json(concat('[', {json_text}, ',', xxhash64({json_text}), ']'))"


def extract_json_object(parsed: str, json_text: str, schema: str) -> str:
    """Extract the ``parse_with_sentinel`` result as ``schema``; null unless ``json_text`` is a single JSON object."""
    sentinel_matches = (
        f"try_variant_get({parsed}, '$[1]', 'BIGINT') = xxhash64({json_text})"
    )
    return (
        f"IF({sentinel_matches}, try_variant_get({parsed}, '$[0]', '{schema}'), NULL)"
    )


def kind(field: str) -> str:
    """Return the field's JSON type: 'string', 'number', 'boolean', 'null', 'array' or 'object'; SQL null if missing."""
    return (
        f"try_element_at({_JSON_TYPE_BY_PREFIX}, left(schema_of_variant({field}), 2))"
    )


def text(field: str, absent: str = "NULL") -> str:
    """Decode the field as a string. ``absent`` is the default for a missing key only; JSON null stays null."""
    return f"IF({field} IS NULL, {absent}, try_cast({field} AS STRING))"


def parse_boolean(field: str) -> str:
    """Decode the field as a boolean. Return false if it is missing and null if it has any other JSON type."""
    return f"CASE WHEN {field} IS NULL THEN false WHEN {kind(field)} = 'boolean' THEN try_cast({field} AS BOOLEAN) END"


def coerce_number(field: str) -> str:
    """Cast a JSON number or a decimal string to DOUBLE. Return null for anything else."""
    is_numeric = f"{kind(field)} = 'number' OR try_cast({field} AS STRING) RLIKE r'{_DECIMAL_TEXT}'"
    return f"IF({is_numeric}, try_cast({field} AS DOUBLE), NULL)"


def quote_numbers(json_text: str) -> str:
    """Quote numeric field values in JSON text, so that parsing preserves their formatting, such as 2.50 or 1e3."""
    return f"""regexp_replace({json_text}, r'{_NUMBER_AFTER_KEY}', '":"$1"')"""


def format_field(field: str, quoted_field: str, absent: str = "NULL") -> str:
    """Format the field for notifications. ``quoted_field`` is the same field parsed after ``quote_numbers``."""
    return f"""CASE {kind(field)}
        WHEN 'string' THEN try_cast({field} AS STRING)
        WHEN 'number' THEN try_cast({quoted_field} AS STRING)
        WHEN 'boolean' THEN IF(try_cast({field} AS BOOLEAN), 'True', 'False')
        WHEN 'null' THEN 'None'
        ELSE {text(field, absent)}
    END"""


def set_fields(json_text: str, body: str, values: Mapping[str, str]) -> str:
    """Set ``values`` as the last fields of the JSON object ``json_text``, which must have at least one other key.

    The original text is preserved byte for byte unless it already contains one of the keys, in which case it is parsed
    and reserialized without them. ``body`` is the decoded payload and must include those keys.
    """
    has_conflict = " OR ".join(f"{body}.{name} IS NOT NULL" for name in values)
    key_list = ", ".join(f"'{name}'" for name in values)
    other_fields = f"map_filter(try_cast(try_parse_json({json_text}) AS {ALL_FIELDS_SCHEMA}), (name, _) -> name NOT IN ({key_list}))"
    json_prefix = rf"regexp_replace(IF({has_conflict}, to_json({other_fields}), {json_text}), r'\}}\s*\z', '')"
    struct_args = ", ".join(f"'{name}', {value}" for name, value in values.items())
    return f"concat({json_prefix}, ',', substr(to_json(named_struct({struct_args}), map('ignoreNullFields', 'false')), 2))"
