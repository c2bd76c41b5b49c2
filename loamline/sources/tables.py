"""Readers for plain Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loamline import filesystem
from loamline.rules import Rules
from loamline.schema import READINGS_SCHEMA

# Declaring a schema avoids the job that infers it from a Parquet footer on every read.
DECLARED_SCHEMAS = {
    "readings": READINGS_SCHEMA,
    "backfill_readings": READINGS_SCHEMA,
    "retrofit_readings": READINGS_SCHEMA,
    "raw_files": "file_name string, content binary",
    "next_files": "file_name string, content binary",
    "processed_files": "file_name string",
    "calibration_rules": "reading_type string, multiplier double, value_offset double",
    "expected_ranges": "reading_type string, min_value double, max_value double",
}


def read_as_stored(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, inferring the schema from its files."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, using its declared schema if it has one."""
    if name not in DECLARED_SCHEMAS:
        return read_as_stored(spark, data_dir, name)
    return spark.read.schema(DECLARED_SCHEMAS[name]).parquet(
        f"{data_dir}/{name}.parquet"
    )


def read_rules(spark: SparkSession, data_dir: str, ranges: bool = True) -> Rules:
    """Load rules from ``calibration_rules`` and, if ``ranges`` is true, ``expected_ranges``."""
    return Rules.from_tables(
        read_table(spark, data_dir, "calibration_rules"),
        read_table(spark, data_dir, "expected_ranges") if ranges else None,
    )


def create_empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognises as an empty relation."""
    null_columns = (
        F.lit(None).cast(field.dataType).alias(field.name) for field in schema
    )
    return spark.range(1).select(*null_columns).filter(F.lit(False))


def read_if_present(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the Parquet table at ``path``, or return an empty DataFrame if it does not exist."""
    if not filesystem.exists(spark, path):
        return create_empty_table(spark, schema)
    return spark.read.schema(schema).parquet(path)
