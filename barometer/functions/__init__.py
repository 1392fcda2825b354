"""Column builders.  Each returns a ``Column`` evaluated inside Spark's codegen."""

from barometer.functions.clock import (
    ambiguous_local_time,
    event_date,
    event_time,
    local_text,
    local_to_utc,
    nonexistent_local_time,
)
from barometer.functions.names import canonical_city, strip_unicode
from barometer.functions.payload import (
    archive_reading,
    as_integer,
    as_measure,
    as_number,
    as_string,
    decode_text,
    field_number,
    field_string,
    field_type,
    is_other_json,
    json_kind,
    payload_field,
    payload_is_object,
    strict_payload,
)

__all__ = [
    "ambiguous_local_time", "archive_reading", "as_integer", "as_measure", "as_number", "as_string",
    "canonical_city", "decode_text", "event_date", "event_time", "field_number", "field_string",
    "field_type", "is_other_json", "json_kind", "local_text", "local_to_utc", "nonexistent_local_time",
    "payload_field", "payload_is_object", "strict_payload", "strip_unicode",
]
