"""The provider's JSON answers: ``{"observations": [{"date": "...", "value": "..."}, ...]}``."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    concat,
    from_json,
    get,
    json_object_keys,
    lit,
    size,
    transform,
    when,
    xxhash64,
)

ELEMENT_SCHEMA = "struct<date: string, value: string>"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}


def observations(body: Column, null_is_empty: bool = False) -> Column:
    """Parse a response body into an array of ``(date, value)`` strings, preserving order.

    Returns an empty array if the body has no ``observations`` field. Returns null if the body is
    not exactly one JSON object or the field is not an array; ``null_is_empty`` treats a JSON null
    in that field as empty. Non-object elements yield a null date and value. Only bodies with such
    elements fall back to the slower per-element parsing.
    """
    raw_elements = _parse_observation_array(body, "string", null_is_empty)
    fallback = transform(
        raw_elements, lambda element: from_json(element, ELEMENT_SCHEMA)
    )
    return coalesce(
        _parse_observation_array(body, ELEMENT_SCHEMA, null_is_empty), fallback
    )


def _parse_observation_array(
    body: Column, element_schema: str, null_is_empty: bool
) -> Column:
    # from_json stops after the first value, so it would accept trailing garbage. Inside an
    # envelope, garbage either fails the parse or stops it before the final field. That field holds
    # the body's checksum, so a body that closes the envelope early cannot forge it.
    checksum = xxhash64(body)
    envelope = concat(lit('{"bodies":['), body, lit('],"seal":'), checksum, lit("}"))
    schema = (
        f"bodies array<struct<observations: array<{element_schema}>>>,"
        " seal bigint, corrupt string"
    )
    keys = json_object_keys(body)
    allow_null = (
        keys.isNotNull() if null_is_empty else ~array_contains(keys, "observations")
    )

    def unwrap(parsed: Column) -> Column:
        is_intact = (parsed["seal"] == checksum) & parsed["corrupt"].isNull()
        is_valid = is_intact & (size(parsed["bodies"]) == 1)
        elements = get(parsed["bodies"], 0)["observations"]
        return when(is_valid, coalesce(elements, when(allow_null, array())))

    # The one-element array binds the parsed value to a lambda variable, so parsing runs only once.
    return transform(array(from_json(envelope, schema, _STRICT_JSON_OPTIONS)), unwrap)[
        0
    ]
