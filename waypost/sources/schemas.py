"""Schema definitions and schema validation for the input tables."""

from collections.abc import Mapping

from pyspark.sql.types import StructType

Schema = Mapping[str, str]

EVENTS: Schema = {
    "event_id": "bigint",
    "user_id": "bigint",
    "event_type": "string",
    "time_utc": "timestamp_ntz",
    "latitude": "double",
    "longitude": "double",
    "timezone": "string",
    "channel_id": "bigint",
    "recipient_id": "bigint",
    "reaction_id": "bigint",
    "subscription_id": "bigint",
    "registration_id": "bigint",
    "load_date": "date",
}
DELIVERIES: Schema = {"record_id": "bigint", **EVENTS}
FIXES: Schema = {
    "fix_id": "bigint",
    "event_id": "bigint",
    "latitude": "double",
    "longitude": "double",
    "computed_at": "timestamp_ntz",
}
OFFERS: Schema = {
    "offer_id": "bigint",
    "partner_id": "bigint",
    "category": "string",
    "latitude": "double",
    "longitude": "double",
    "radius_km": "double",
    "valid_from": "timestamp_ntz",
    "valid_to": "timestamp_ntz",
}
CITIES: Schema = {
    "city": "string",
    "latitude": "double",
    "longitude": "double",
    "timezone": "string",
}
TEXT_LINES: Schema = {"line_no": "bigint", "line_text": "string"}

# Stored types that the Parquet reader losslessly widens to a declared type. Timezone-aware timestamps are read as UTC.
_TYPE_PROMOTIONS = {
    "tinyint": "bigint",
    "smallint": "bigint",
    "int": "bigint",
    "float": "double",
    "timestamp": "timestamp_ntz",
}


class SchemaError(ValueError):
    """Raised when a required input column is missing or has the wrong type."""


def to_ddl(schema: Schema) -> str:
    return ", ".join(f"{name} {dtype}" for name, dtype in schema.items())


def check_schema(actual: StructType, expected: Schema, source: str) -> None:
    """Raise :class:`SchemaError` if any columns are missing or have the wrong type, listing all of them.

    Without this check, reading with a declared schema would silently fill a missing column with nulls.
    """
    actual_types = {
        field.name.lower(): field.dataType.simpleString() for field in actual
    }
    errors = []
    for name, dtype in expected.items():
        if name not in actual_types:
            errors.append(f"column {name} is missing")
        elif dtype not in (
            actual_types[name],
            _TYPE_PROMOTIONS.get(actual_types[name]),
        ):
            errors.append(f"column {name} is {actual_types[name]}, expected {dtype}")
    if errors:
        raise SchemaError(f"{source}: {'; '.join(errors)}")
