"""JSON serialization for published documents."""

from pyspark.sql import Column
from pyspark.sql.functions import struct, to_json

_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx",
}


def make_struct(**fields: Column) -> Column:
    """Build a struct with the given field names, in order."""
    return struct(*(value.alias(name) for name, value in fields.items()))


def to_json_document(**fields: Column) -> Column:
    """Serialize ``fields`` as a JSON object with explicit nulls and ISO-8601 UTC timestamps."""
    return to_json(make_struct(**fields), _JSON_OPTIONS)
