"""Vectorized Arrow fast path for parsing simple, well-formed history responses.

Arrow parses and casts JSON several times faster than Spark, but one invalid value fails the whole
batch. Only bodies that pass regex validation are parsed with Arrow; the rest fall back to Spark.
"""

import io

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import json
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from tenorline.conventions import INDICATOR_TYPE, MISSING_VALUE

_VALID_DATE = (
    r"[12]\d\d\d-((0[1-9]|1[0-2])-(0[1-9]|1\d|2[0-8])|(0[13-9]|1[0-2])-(29|30)|(0[13578]|1[02])-31)"
    r"|([12]\d(0[48]|[2468][048]|[13579][26])|2000)-02-29"
)
_STORABLE_OR_MISSING = r"-?\d{1,7}(\.\d{1,11})?|\."
_JSON_STRING = r'"[\x20!#-\[\]-~]*"'

# Spaces in these patterns match optional whitespace. An element's extra field names need at least
# six characters, which excludes "date" and "value".
_FIELD = rf'"\w{{1,40}}" : ({_JSON_STRING}|0|[1-9]\d{{0,17}})'
_EXTRA_FIELD = rf'"\w{{6,40}}" : {_JSON_STRING}'
_DATE = f'"date" : "({_VALID_DATE})"'
_VALUE = f'"value" : "({_STORABLE_OR_MISSING})"'
_ELEMENT = rf"\{{ ({_EXTRA_FIELD} , )*({_DATE} , {_VALUE}|{_VALUE} , {_DATE})( , {_EXTRA_FIELD})* \}}"
_OBSERVATIONS_ARRAY = rf'"observations" : \[ {_ELEMENT}( , {_ELEMENT})* \]'
_PLAIN_BODY = (
    rf"\A \{{ ({_FIELD} , )*{_OBSERVATIONS_ARRAY}( , {_FIELD})* \}} \z".replace(
        " ", r"[ \t\r\n]*"
    )
)

_ELEMENT_TYPE = pa.struct({"date": pa.string(), "value": pa.string()})
_EXACT = pa.decimal128(19, 11)
_ROUNDED = pa.decimal128(10, 2)
_POINT_TYPE = pa.struct({"obs_date": pa.date32(), "obs_value": _ROUNDED})


def plain_points(body: Column) -> Column:
    """Parse a plain body into rounded ``(obs_date, obs_value)`` structs, dropping missing values.

    A body is plain if it is flat JSON without escapes, and every element has a valid date and a
    missing or short decimal value. Returns null for any other body, even a valid one.
    """
    return_type = f"array<struct<obs_date: date, obs_value: {INDICATOR_TYPE}>>"
    return arrow_udf(_parse_plain_points, return_type)(body.cast("binary"))


def _parse_plain_points(bodies: pa.Array) -> pa.Array:
    key_is_unique = pc.equal(pc.count_substring_regex(bodies, '"observations"'), 1)
    is_plain = pc.and_(
        pc.match_substring_regex(bodies, _PLAIN_BODY), key_is_unique
    ).fill_null(False)
    if not is_plain.true_count:
        return pa.nulls(len(bodies), pa.list_(_POINT_TYPE))
    points = _cast_elements(_parse_elements(bodies.filter(is_plain)))
    return points.take(pc.if_else(is_plain, _prefix_counts(is_plain)[:-1], None))


def _parse_elements(bodies: pa.Array) -> pa.ListArray:
    json_bytes = b"\n".join(bodies.to_pylist())
    schema = pa.schema({"observations": pa.list_(_ELEMENT_TYPE)})
    table = json.read_json(
        io.BytesIO(json_bytes),
        json.ReadOptions(use_threads=False, block_size=len(json_bytes) + 1),
        json.ParseOptions(
            schema, newlines_in_values=True, unexpected_field_behavior="ignore"
        ),
    )
    return table["observations"].combine_chunks()


def _cast_elements(elements: pa.ListArray) -> pa.ListArray:
    dates, values = elements.flatten().flatten()
    has_value = pc.not_equal(values, MISSING_VALUE)
    rounded = pc.round(
        values.filter(has_value).cast(_EXACT), 2, "half_towards_infinity"
    )
    fields = dates.filter(has_value).cast(pa.date32()), rounded.cast(_ROUNDED)
    points = pa.StructArray.from_arrays(fields, fields=list(_POINT_TYPE))
    return pa.ListArray.from_arrays(
        _prefix_counts(has_value).take(elements.offsets), points
    )


def _prefix_counts(mask: pa.Array) -> pa.Array:
    """Return the exclusive prefix sum of a boolean ``mask``, followed by the total."""
    return pc.cumulative_sum(
        pa.concat_arrays([pa.array([False]), mask]).cast(pa.int32())
    )
