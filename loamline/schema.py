"""Column groups and table schemas shared by every job."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Natural key of a reading. It uses the raw timestamp string, so different formats are distinct keys.
READING_KEY = ("sensor_id", "timestamp", "reading_type")

# Keys for a time series (one probe on one sensor) and for one local date of that series.
SERIES_KEY = ("sensor_id", "reading_type")
SERIES_DAY_KEY = (*SERIES_KEY, "date")

# Sort key for arrival order. It also uniquely identifies an ingested row.
ARRIVAL_ORDER = ("source_file", "file_row")

# Sort key for event-time order, with arrival order as the tiebreaker.
TIME_ORDER = ("instant", *ARRIVAL_ORDER)


def with_fields(schema: StructType, **fields: DataType) -> StructType:
    """Return a copy of ``schema`` with nullable ``fields`` appended."""
    return StructType(
        [*schema, *(StructField(name, dtype) for name, dtype in fields.items())]
    )


# Required columns in a gateway file.
FILE_SCHEMA = with_fields(
    StructType(),
    sensor_id=StringType(),
    timestamp=StringType(),
    reading_type=StringType(),
    value=DoubleType(),
    battery_level=DoubleType(),
)

# Schema of ingested rows: the file columns plus lineage columns.
READINGS_SCHEMA = with_fields(
    FILE_SCHEMA, source_file=StringType(), file_row=LongType()
)

# Schema of the processed store.
PROCESSED_SCHEMA = with_fields(
    FILE_SCHEMA,
    source_file=StringType(),
    value_calibrated=DoubleType(),
    zscore=DoubleType(),
    value_corrected=DoubleType(),
    anomalous_reading=BooleanType(),
    timestamp_ist=TimestampNTZType(),
    timestamp_iso=StringType(),
    date=DateType(),
    hour=TimestampNTZType(),
    daily_avg=DoubleType(),
    rolling_7d=DoubleType(),
)


def reading_fields(*names: str) -> StructType:
    """Return a schema of the named ``READINGS_SCHEMA`` fields, in the given order."""
    return StructType([READINGS_SCHEMA[name] for name in names])
