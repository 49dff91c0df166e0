"""Strict JSON parsing that rejects trailing content.

``from_json`` stops after the first value and ignores anything after it. To detect trailing content,
the input is wrapped as the first entry of a map, followed by a sentinel entry. The sentinel is
parsed next only if the input was exactly one value. Its key is random, so input cannot spoof it.
"""

import secrets

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, MapType, StringType, StructType

# ``to_json`` options that keep null fields, so every object has all its keys.
KEEP_NULLS = {"ignoreNullFields": "false"}
JSON_NUMBER = r"-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "faulty",
}
_SENTINEL_KEY = secrets.token_hex(8)


def _parse_envelope(text: Column, schema: DataType) -> Column:
    """Parse the envelope into a one-element array, so a lambda can reuse it without reparsing."""
    envelope_schema = (
        StructType()
        .add("map", MapType(StringType(), schema))
        .add("faulty", StringType())
    )
    wrapped = F.concat(
        F.lit('{"map":{"value":'), text, F.lit(f',"{_SENTINEL_KEY}":null}}}}')
    )
    return F.array(F.from_json(wrapped, envelope_schema, _STRICT_JSON_OPTIONS))


def _is_valid_envelope(envelope: Column) -> Column:
    return F.map_keys(envelope["map"]).eqNullSafe(F.lit(["value", _SENTINEL_KEY]))


def is_json(text: Column) -> Column:
    """Check whether the text is exactly one valid JSON value of any type."""
    return F.exists(
        _parse_envelope(text, StringType()),
        lambda envelope: _is_valid_envelope(envelope) & envelope["faulty"].isNull(),
    )


def parse_json(text: Column, schema: DataType) -> Column:
    """Parse JSON, returning null if it is malformed or its structure does not match ``schema``.

    A field with a type mismatch becomes null without affecting other fields. The result is a
    generator that yields exactly one row and must be selected as a top-level column. Filters cannot
    be pushed down past a generator, so the text is not reparsed for each field reference.
    """

    def extract_value(envelope: Column) -> Column:
        # Spark skips a field the same way for a syntax error as for a type mismatch. Only the few
        # records flagged as corrupt are reparsed to distinguish the two cases.
        is_well_formed = envelope["faulty"].isNull() | is_json(text)
        return F.when(
            _is_valid_envelope(envelope) & is_well_formed, envelope["map"]["value"]
        )

    return F.explode(F.transform(_parse_envelope(text, schema), extract_value))


def get_raw_field(parsed: Column, text: Column, field_name: str) -> Column:
    """Return the string field ``parsed``, restoring its original number formatting from ``text``.

    Spark parses fractional numbers as doubles, which turns 1.10 into 1.1. The few values that look
    like formatted doubles are re-extracted from the text after quoting that field's number.
    """
    looks_like_double = parsed.contains(".") & parsed.rlike(r"^-?\d+\.\d+(E-?\d+)?\z")
    quoted = F.regexp_replace(
        text, rf'("{field_name}"\s*:\s*)({JSON_NUMBER})', '$1"$2"'
    )
    needs_reparse = looks_like_double | parsed.endswith('Infinity"')
    return F.when(
        needs_reparse, F.get_json_object(quoted, f"$.{field_name}")
    ).otherwise(parsed)
