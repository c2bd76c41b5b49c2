"""Read gateway files known to match the declared schema with Spark's native Parquet source.

Use these batch and streaming readers for trusted feeds. An invalid file fails the job; use
:class:`~loamline.sources.landing.LandingFolder` for folders that may contain one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from loamline.schema import FILE_SCHEMA

# By default, a file stream ignores files more than a week older than the newest one it has seen.
UNLIMITED_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}


def read_gateway_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the files in ``folder``, adding the ``source_file`` and ``file_row`` lineage columns."""
    return _read_with_lineage(spark.read, folder)


def stream_gateway_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the same rows as :func:`read_gateway_files` as a streaming DataFrame."""
    return _read_with_lineage(
        spark.readStream.options(**UNLIMITED_FILE_AGE_OPTIONS), folder
    )


def read_ignoring_corrupt_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read ``paths``, silently skipping corrupt data. The caller must verify the row counts."""
    options = {
        "ignoreCorruptFiles": "true",
        "parquet.page.verify-checksum.enabled": "true",
    }
    return _read_with_lineage(spark.read.options(**options), *paths)


def _read_with_lineage(
    reader: DataFrameReader | DataStreamReader, *paths: str
) -> DataFrame:
    df = (
        reader.schema(FILE_SCHEMA).option("pathGlobFilter", "*.parquet").parquet(*paths)
    )
    # The file name is percent-encoded except for "+", which url_decode would turn into a space.
    file_name = F.url_decode(F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B")))
    row_index = F.col("_metadata.row_index")
    return df.select(
        *FILE_SCHEMA.names, file_name.alias("source_file"), row_index.alias("file_row")
    )
