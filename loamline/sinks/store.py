"""A partitioned Parquet table with the write modes that incremental jobs need.

Any Parquet reader can read a store. It assumes a single writer at a time. Every write except a
plain append is idempotent, so it can be retried after a failure without losing or duplicating rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import cached_property

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, NullType, StringType, StructField, StructType

from loamline import filesystem
from loamline.filesystem import StagingDirectory
from loamline.functions.names import safe_partition_name
from loamline.operators.relational import null_safe_join, hint_shuffle_join
from loamline.operators.sieve import BloomFilter, join_with_bloom_filter
from loamline.schema import PROCESSED_SCHEMA, SERIES_KEY
from loamline.scratch import (
    materialize,
    materialize_with_join_hint,
    materialize_and_check_broadcast,
)
from loamline.sinks import open_files, small_files
from loamline.sinks.appending import with_isolated_append
from loamline.sources.tables import create_empty_table

# Partition layouts for the processed store. Partitioning by sensor suits small fleets, as each
# partition holds one file per day.
BY_DATE = ("date",)
BY_TYPE = ("date", "reading_type")
BY_SENSOR = ("date", "sensor_id", "reading_type")

TARGET_FILE_BYTES = 128 * 1024 * 1024

_NULL_PARTITION = small_files.NULL_PARTITION
_FILE_LISTING_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)

# On a mounted disk Hadoop writes a sidecar checksum per file, though Parquet has its own checksums.
_NO_CHECKSUM_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}

# New partitions are staged in the store's _PENDING subdirectory before they are swapped in. A full
# overwrite is staged in a sibling directory: the store's path with _PENDING as a suffix.
_PENDING = "_pending"
_READY = "_READY"
_APPLIED = "_APPLIED"


class Store:
    """A Parquet table at ``path`` with the given ``schema``, partitioned by ``partition_by``.

    The first partition column must be a date or a low-cardinality number: jobs use it to prune
    partitions. A string column is partitioned through a derived ``<name>_folder`` column, and the
    original stays in the data files so that any string round-trips exactly. ``compression`` for
    new files is ``snappy`` or ``zstd``; the latter compresses the timestamps of a single reading
    type far better.

    Rows are shuffled by partition before a write unless the caller sets ``gathered``, meaning that
    each date is already colocated in a few tasks of bounded size, as it is after the transform.
    The shuffle is also skipped if there are enough rows for every task to fill a file for every
    partition.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType = PROCESSED_SCHEMA,
        partition_by: Sequence[str] = BY_DATE,
        compression: str = "snappy",
    ):
        self._spark = spark
        self._compression = compression
        self.path = path.rstrip("/")
        self.schema = StructType([StructField(f.name, f.dataType) for f in schema])
        self.partition_by = tuple(partition_by)
        self._text = [
            n for n in self.partition_by if schema[n].dataType == StringType()
        ]
        self._folders = [
            f"{n}_folder" if n in self._text else n for n in self.partition_by
        ]
        self._is_deep = len(self._folders) > 2
        if self.partition_by[0] in self._text:
            raise ValueError("The first partition column must not be text")

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> Store:
        """Open an existing store, inferring its layout and schema from one of its partitions."""
        [current_path] = _list_pending_swaps(spark, path.rstrip("/") + _PENDING) or [
            path
        ]
        leaf_dir, partition_cols = _find_any_partition(spark, current_path)
        if not partition_cols:
            raise FileNotFoundError(f"No store at {path}")
        inferred_schema = (
            spark.read.option("basePath", current_path).parquet(leaf_dir).schema
        )
        derived_cols = [name for name in partition_cols if name.endswith("_folder")]
        # Spark cannot infer the partition column's type from the null date partition.
        fields = [
            (
                StructField(field.name, DateType())
                if field.dataType == NullType()
                else field
            )
            for field in inferred_schema
            if field.name not in derived_cols
        ]
        return cls(
            spark,
            path,
            StructType(fields),
            [n.removesuffix("_folder") for n in partition_cols],
        )

    def read(
        self, partitions: Iterable[object] | None = None, **filters: str
    ) -> DataFrame:
        """Read the store, or only the given ``partitions`` (values of the first partition column).

        ``filters`` are equality filters on string columns that prune partitions where the layout
        allows. Prefer these arguments to filtering the result, which may scan every sensor
        directory.
        """
        partitions = None if partitions is None else list(partitions)
        if self._is_deep and not filters and (df := self._read_in_tasks(partitions)):
            return df
        df = self._current(partitions)
        for name, value in filters.items():
            df = df.filter(F.col(name) == value)
            if name in self._text:
                df = df.filter(
                    F.col(f"{name}_folder") == safe_partition_name(F.lit(value))
                )
        return df.select(*self.schema.names)

    def read_with_files(self, partitions: Iterable[object] | None = None) -> DataFrame:
        """Read like :meth:`read`, adding a ``data_file`` column with each row's file name."""
        return self._current(partitions).select(*self.schema.names, "data_file")

    def partition_folders(self) -> dict[str | None, str]:
        """Map each top-level partition value, as passed to :meth:`read`, to its directory name."""
        dirs = {name.partition("=")[2]: name for name in self._partition_names()}
        return {
            None if value == _NULL_PARTITION else value: name
            for value, name in dirs.items()
        }

    def partitions_of(self, df: DataFrame) -> list[str | None]:
        """Return the distinct top-level partition values in ``df``, as passed to :meth:`read`."""
        values_df = df.select(self.partition_by[0]).distinct()
        return [
            row[0] for row in values_df.select(values_df[0].cast("string")).collect()
        ]

    def append(self, df: DataFrame, rebalance: bool = True) -> None:
        """Append ``df`` as new files: a few per partition, or without ``rebalance`` one per task."""
        self._begin_write()
        self._write(
            self._balanced(df) if rebalance else self._with_folders(df), "append"
        )

    def insert_new(
        self,
        df: DataFrame,
        key_cols: Sequence[str],
        extent: DataFrame | None = None,
        gathered: bool = False,
    ) -> None:
        """Insert the rows whose key is not in the store yet, without modifying existing files.

        ``key_cols`` must determine the supplied partition columns, as a timestamp determines its
        date. Only existing keys in the same partitions and series are compared, after a Bloom
        filter check. This takes extra passes over ``df``, or over ``extent`` if given: a DataFrame
        that covers ``df`` and is cheaper to compute.
        """
        self._begin_write()
        if self._partition_names():
            extent = extent or df
            pruning_cols = {
                *self.partition_by,
                *set(key_cols).intersection(SERIES_KEY),
            } & {*extent.columns}
            affected_df, can_broadcast_affected = materialize_and_check_broadcast(
                extent.select(*sorted(pruning_cols)).distinct()
            )
            existing_df = self._stored_beside(affected_df)
            if can_broadcast_affected:
                existing_df = null_safe_join(
                    existing_df,
                    F.broadcast(affected_df),
                    affected_df.columns,
                    "left_semi",
                )
            bloom_filter = BloomFilter.of_shared(
                extent if {*key_cols} <= {*extent.columns} else df,
                existing_df,
                key_cols,
            )
            existing_keys_df, can_broadcast_keys = materialize_and_check_broadcast(
                bloom_filter.split(existing_df.select(*key_cols))[1]
            )
            if can_broadcast_keys:
                df = null_safe_join(
                    df, F.broadcast(existing_keys_df), key_cols, "left_anti"
                )
            else:
                new_df, possible_duplicates_df = bloom_filter.split(df)
                false_positives_df = null_safe_join(
                    possible_duplicates_df,
                    hint_shuffle_join(existing_keys_df),
                    key_cols,
                    "left_anti",
                )
                false_positives_df = (
                    false_positives_df.hint("rebalance", self.partition_by[0])
                    if gathered
                    else false_positives_df
                )
                df = new_df.unionByName(false_positives_df)
        self._write(self._balanced(df, gathered), "append")

    def upsert(self, df: DataFrame, key_cols: Sequence[str]) -> None:
        """Upsert ``df``, replacing all existing rows that match on ``key_cols``.

        The key must determine the partition. Partitions with no incoming rows are left unchanged.
        """
        self._begin_write()
        if self._partition_names():
            df = materialize(df.select(*self.schema.names))
            df = self._kept_beside(df, key_cols).unionByName(df)
        with self._saved_for_rewrite(df) as staged_df:
            self._write(self._balanced(staged_df), "dynamic")

    def overwrite_partitions(
        self,
        df: DataFrame,
        including: Iterable[str | None] = (),
        gathered: bool = False,
    ) -> None:
        """Overwrite the partitions present in ``df`` and leave all others unchanged.

        Partitions listed in ``including``, in the format returned by :meth:`partitions_of`, are
        truncated if ``df`` has no rows for them.
        """
        self._begin_write()
        if not (partition_dirs := self.partition_folders()):
            self._write(self._balanced(df, gathered), "append")
            return
        with self._saved_for_rewrite(df) as staged_df:
            self._write(self._balanced(staged_df), "dynamic")
            if to_truncate := partition_dirs.keys() & including:
                to_truncate -= set(self.partitions_of(staged_df))
        empty_df = self._with_folders(
            create_empty_table(self._spark, self.schema)
        ).drop(self._folders[0])
        writer = empty_df.write.mode("overwrite").option(
            "partitionOverwriteMode", "static"
        )
        for value in to_truncate:
            writer.parquet(
                f"{self.path}/{partition_dirs[value]}", partitionBy=self._folders[1:]
            )

    def overwrite_all(self, df: DataFrame, gathered: bool = False) -> None:
        """Overwrite the entire store. Fail if the directory contains anything other than a store.

        Spark's overwrite deletes existing data before writing, so the new data is first staged in
        a sibling directory. Reads then use the staged copy, and if the job is interrupted, the
        next write completes the swap.
        """
        allowed_pattern = f"{self._folders[0]}=.*|{_PENDING}"
        filesystem.validate_directory_contents(
            self._spark, self.path, allowed_pattern, "store"
        )
        self._finish_replacement()
        if not (self._partition_names() or self._unfinished_rewrites()):
            self._write(self._balanced(df, gathered), "static")
            return
        staging = StagingDirectory(self._spark, self.path + _PENDING, "replacement")
        self._at(staging.path)._write(self._balanced(df, gathered), "append")
        with self._standing_in(staging):
            self._replace_by(staging.path)

    def file_counts(self) -> DataFrame:
        """Return the number of ``files`` and ``bytes`` per partition, using only the listing."""
        fields = StructType.fromDDL(_FILE_LISTING_SCHEMA).fields + self._folder_fields(
            self.partition_by
        )
        return (
            self._scan(self._spark.read.format("binaryFile"), StructType(fields), None)
            .groupBy(*self._folders)
            .agg(F.count("*").alias("files"), F.sum("length").alias("bytes"))
        )

    def compact(self, target_bytes: int = TARGET_FILE_BYTES) -> None:
        """Compact the partitions that have more files than needed at ``target_bytes`` per file."""
        self._begin_write()
        target_file_count = F.ceil(F.col("bytes") / target_bytes)
        fragmented_df = self.file_counts().filter(F.col("files") > target_file_count)
        plan_df = materialize_with_join_hint(
            fragmented_df.select(*self._folders, target_file_count.alias("_files"))
        )
        if not (partitions := self.partitions_of(plan_df)):
            return
        df = null_safe_join(
            self._with_folders(self.read(partitions)),
            plan_df,
            self._folders,
            "left_semi",
        )
        with self._saved_for_rewrite(df) as staged_df:
            file_index = F.pmod(F.xxhash64(*self.schema.names), F.col("_files"))
            joined_df = null_safe_join(
                self._with_folders(staged_df), plan_df, self._folders, "inner"
            )
            self._write(
                joined_df.repartition(*self._folders, file_index).drop("_files"),
                "dynamic",
            )

    def _at(self, path: str) -> Store:
        return Store(
            self._spark, path, self.schema, self.partition_by, self._compression
        )

    def _current(self, partitions: Iterable[object] | None) -> DataFrame:
        """Read rows with partition and file name columns, as if all pending swaps were applied."""
        for replacement_path in _list_pending_swaps(self._spark, self.path + _PENDING):
            return self._at(replacement_path)._current(partitions)
        partition_values = _format_partition_values(partitions)
        storage_schema = StructType([*self.schema, *self._folder_fields(self._text)])
        df = self._scan(
            self._spark.read.format("parquet"), storage_schema, partition_values
        )
        for staging_path in self._unfinished_rewrites():
            staged_df = self._with_folders(
                self._spark.read.schema(self.schema).parquet(staging_path)
            )
            staged_df = staged_df.withColumn("data_file", F.col("_metadata.file_name"))
            if partition_values is not None:
                partition_col = F.coalesce(
                    F.col(self._folders[0]).cast("string"), F.lit(_NULL_PARTITION)
                )
                staged_df = staged_df.filter(partition_col.isin(*partition_values))
            staged_partitions_df = materialize_with_join_hint(
                staged_df.select(*self._folders).distinct()
            )
            df = null_safe_join(
                df, staged_partitions_df, self._folders, "left_anti"
            ).unionByName(staged_df)
        return df

    def _read_in_tasks(self, partitions: Iterable[object] | None) -> DataFrame | None:
        """Read many small partitions with Arrow, or return None to fall back to Spark's reader."""
        if self._unfinished_rewrites() or _list_pending_swaps(
            self._spark, self.path + _PENDING
        ):
            return None
        dir_names = self._partition_names(_format_partition_values(partitions))
        path_cols = [name for name in self.partition_by if name not in self._text]
        read_args = self._spark, self.path, dir_names, self.schema, path_cols
        return (
            small_files.read(*read_args)
            if small_files.should_read(*read_args)
            else None
        )

    def _stored_beside(self, df: DataFrame) -> DataFrame:
        """Read existing rows, pruning by the date and numeric partition values in ``df``."""
        pruning_cols = [
            n for n in self.partition_by if n in df.columns and n not in self._text
        ]
        cast_cols = [F.col(name).cast("string") for name in pruning_cols]
        partition_rows = df.select(*cast_cols).distinct().collect()
        existing_df = self.read({row[0] for row in partition_rows})
        for level, col in enumerate(cast_cols[1:], start=1):
            existing_df = existing_df.filter(
                col.isNull() | col.isin(*{row[level] for row in partition_rows})
            )
        return existing_df

    def _kept_beside(self, df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
        """Return the existing rows in the affected partitions whose key has no match in ``df``."""
        existing_df = self._stored_beside(df)
        if len(self.partition_by) > 1:
            affected_df = materialize_with_join_hint(
                df.select(*self.partition_by).distinct()
            )
            existing_df = null_safe_join(
                existing_df, affected_df, self.partition_by, "left_semi"
            )
        return join_with_bloom_filter(
            existing_df, df.select(*key_cols).distinct(), key_cols, "left_anti"
        )

    def _partition_names(self, partition_values: set[str] | None = None) -> list[str]:
        prefix = f"{self._folders[0]}="
        names = [
            n
            for n in filesystem.list_directory(self._spark, self.path)
            if n.startswith(prefix)
        ]
        return [
            name
            for name in names
            if partition_values is None or name.removeprefix(prefix) in partition_values
        ]

    def _folder_fields(self, columns: Sequence[str]) -> list[StructField]:
        folder_cols = dict(zip(self.partition_by, self._folders))
        return [
            StructField(folder_cols[name], self.schema[name].dataType)
            for name in columns
        ]

    def _scan(
        self,
        reader: DataFrameReader,
        schema: StructType,
        partition_values: set[str] | None,
    ) -> DataFrame:
        if not (dir_names := self._partition_names(partition_values)):
            return create_empty_table(self._spark, schema).withColumn(
                "data_file", F.lit("")
            )
        paths = [f"{self.path}/{name}" for name in dir_names]
        df = reader.schema(schema).option("basePath", self.path).load(paths)
        return df.withColumn("data_file", F.col("_metadata.file_name"))

    def _with_folders(self, df: DataFrame) -> DataFrame:
        folder_cols = (
            safe_partition_name(F.col(name)).alias(f"{name}_folder")
            for name in self._text
        )
        return df.select(*self.schema.names, *folder_cols)

    def _balanced(self, df: DataFrame, gathered: bool = False) -> DataFrame:
        """Colocate each partition's rows for writing, splitting skewed partitions across tasks.

        Layouts deeper than two levels are range-partitioned. Each top-level directory is then
        written by only a few tasks, so the commit renames it in one step instead of merging its
        sensor directories one by one. File count dominates the cost of these layouts, so tasks
        are not coalesced, however small they are. ``gathered`` input skips the range shuffle when
        tasks write and commit the files themselves.
        """
        df = self._with_folders(df)
        if self._is_deep:
            if gathered and small_files.can_append(df, self.path, self._folders):
                return df
            num_tasks = int(self._spark.conf.get("spark.sql.shuffle.partitions"))
            return df.repartitionByRange(
                num_tasks, *self._folders, F.xxhash64(*self.schema.names)
            )
        if gathered:
            return df
        if num_tasks := open_files.choose_write_task_count(df, self._folders):
            return open_files.skip_write_sort(df.coalesce(num_tasks))
        return df.hint("rebalance", *self._folders)

    def _write(self, df: DataFrame, mode: str) -> None:
        """Write ``df`` as an ``append``, or as a ``dynamic`` or ``static`` partition overwrite."""
        is_small_file_append = self._is_deep and mode == "append"
        if is_small_file_append and small_files.can_append(
            df, self.path, self._folders
        ):
            small_files.append(df, self.path, self._folders, self._compression)
            return
        writer = df.write.partitionBy(*self._folders).option(
            "compression", self._compression
        )
        if self._is_deep:
            writer = writer.options(**_NO_CHECKSUM_OPTIONS)
        if mode == "append":
            with_isolated_append(writer).parquet(self.path)
        else:
            writer.mode("overwrite").option("partitionOverwriteMode", mode).parquet(
                self.path
            )

    @contextmanager
    def _saved_for_rewrite(self, df: DataFrame) -> Iterator[DataFrame]:
        """Stage a complete copy of the new partitions while the ``with`` block swaps them in.

        Spark deletes a partition before moving its replacement into place. If the job fails in
        between, the staged copy remains: reads use it, and the next write completes the swap.
        """
        if undeclared_cols := self._undeclared_columns:
            raise ValueError(
                f"Rewriting {self.path} would lose its columns {undeclared_cols}"
            )
        staging = StagingDirectory(self._spark, f"{self.path}/{_PENDING}", "rewrite")
        df.select(*self.schema.names).write.parquet(staging.path, compression="zstd")
        with self._standing_in(staging):
            yield self._spark.read.schema(self.schema).parquet(staging.path)

    @cached_property
    def _undeclared_columns(self) -> list[str]:
        """The stored columns missing from ``schema``. Safe to cache as there is a single writer."""
        if not _find_any_partition(self._spark, self.path)[1]:
            return []
        existing_cols = Store.open(self._spark, self.path).schema.names
        return [name for name in existing_cols if name not in self.schema.names]

    @contextmanager
    def _standing_in(self, staging: StagingDirectory) -> Iterator[None]:
        """Redirect reads to the fully written ``staging`` directory until the block succeeds."""
        filesystem.touch(self._spark, f"{staging.path}/{_READY}")
        yield
        staging.remove(_READY)
        staging.remove()

    def _unfinished_rewrites(self) -> list[str]:
        return _list_pending_swaps(self._spark, f"{self.path}/{_PENDING}")

    def _replace_by(self, staging_path: str) -> None:
        self._write(self._with_folders(self._at(staging_path).read()), "static")

    def _finish_replacement(self) -> None:
        for staging_path in _list_pending_swaps(self._spark, self.path + _PENDING):
            has_rows = _find_any_partition(self._spark, staging_path)[1]
            (Store.open(self._spark, self.path) if has_rows else self)._replace_by(
                staging_path
            )
            filesystem.touch(self._spark, f"{staging_path}/{_APPLIED}")

    def _begin_write(self) -> None:
        """Validate the partition layout and complete any swaps left by an interrupted job."""
        self._finish_replacement()
        _, partition_cols = _find_any_partition(self._spark, self.path)
        if partition_cols and partition_cols != self._folders:
            raise ValueError(
                f"{self.path} is partitioned by {partition_cols}, not by {self._folders}"
            )
        for staging_path in self._unfinished_rewrites():
            staged_df = self._spark.read.schema(self.schema).parquet(staging_path)
            self._write(self._balanced(staged_df), "dynamic")
            filesystem.touch(self._spark, f"{staging_path}/{_APPLIED}")


def _format_partition_values(partitions: Iterable[object] | None) -> set[str] | None:
    if partitions is None:
        return None
    return {_NULL_PARTITION if value is None else str(value) for value in partitions}


def _list_pending_swaps(spark: SparkSession, pending_dir: str) -> list[str]:
    """List the staging directories in ``pending_dir`` that are ready but not yet applied."""
    staging_paths = [
        f"{pending_dir}/{name}"
        for name in filesystem.list_directory(spark, pending_dir)
    ]
    return [
        staging_path
        for staging_path in staging_paths
        if filesystem.exists(spark, f"{staging_path}/{_READY}")
        and not filesystem.exists(spark, f"{staging_path}/{_APPLIED}")
    ]


def _find_any_partition(spark: SparkSession, path: str) -> tuple[str, list[str]]:
    """Return the first directory found with a Parquet file and the partition columns in its path."""

    def search(directory: str, columns: list[str]) -> Iterator[tuple[str, list[str]]]:
        for name in filesystem.list_directory(spark, directory):
            if "=" in name:
                yield from search(
                    f"{directory}/{name}", [*columns, name.partition("=")[0]]
                )
            elif name.endswith(".parquet"):
                yield directory, columns

    return next(search(path.rstrip("/"), []), (path, []))
