"""Test data builders. All IDs, values and corrupt files are synthetic."""

from __future__ import annotations

import io
import math
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from loamline.rules import DEFAULT_CALIBRATIONS, DEFAULT_RANGES
from loamline.schema import FILE_SCHEMA, READINGS_SCHEMA

NAN, INF = math.nan, math.inf

EDGE_CASE_STRINGS = (
    "",
    " ",
    "007",
    "7",
    "SN-1",
    "sn-1 ",
    "plot 2/row=3",
    "nœud-खेत",
    "x" * 400,
    'say "hi", twice',
    "two\nlines\r\n## gaps",
    "back\\slash%2F",
    "__HIVE_DEFAULT_PARTITION__",
)

INVALID_TIMESTAMPS = (
    None,
    "",
    "oops",
    "2025",
    "2025-03-10",
    "2025-02-30T10:00:00",
    "2025-03-10T24:00:00",
    "2025-03-10T10:00:00 ",
    "2025-03-10T10:00:00\n",
    "2025-03-10T10:00:00.1234567",
    "2025-03-10T10:00:00+05",
    "0000-00-00 00:00:00",
)

READINGS_ARROW_SCHEMA = to_arrow_schema(READINGS_SCHEMA)
FILE_ARROW_SCHEMA = to_arrow_schema(FILE_SCHEMA)


def make_arrow_table(rows: list[tuple], schema: pa.Schema) -> pa.Table:
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def make_dataframe(
    spark: SparkSession, rows: list[tuple], schema_ddl: str
) -> DataFrame:
    """Create a DataFrame from ``rows`` and a DDL schema string."""
    schema = StructType.fromDDL(schema_ddl)
    return spark.createDataFrame(
        make_arrow_table(rows, to_arrow_schema(schema)), schema
    )


def readings(
    spark: SparkSession, rows: list[tuple], source_file: str = "2025-06-01.parquet"
) -> DataFrame:
    """Create one source file's readings from (sensor, timestamp, type, value, battery) rows."""
    return spark.createDataFrame(
        make_arrow_table(
            [(*r, source_file, n) for n, r in enumerate(rows)], READINGS_ARROW_SCHEMA
        )
    )


def to_parquet_bytes(table: pa.Table, **options) -> bytes:
    buffer = io.BytesIO()
    pq.write_table(table, buffer, **options)
    return buffer.getvalue()


def make_gateway_file(rows: list[tuple]) -> bytes:
    return to_parquet_bytes(make_arrow_table(rows, FILE_ARROW_SCHEMA))


def make_corrupt_parquet(table: pa.Table) -> bytes:
    """Return Parquet bytes with a valid footer and first row group but a corrupt last row group."""
    content = bytearray(
        to_parquet_bytes(table, row_group_size=len(table) // 2, use_dictionary=False)
    )
    metadata = pq.read_metadata(pa.BufferReader(content))
    offset = metadata.row_group(metadata.num_row_groups - 1).column(3).data_page_offset
    content[offset : offset + 12] = b"\xff" * 12
    return bytes(content)


def write_tables(output_dir: Path, tables: dict[str, pa.Table]) -> str:
    for name, table in tables.items():
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def make_rule_tables() -> dict[str, pa.Table]:
    def to_table(rules):
        return pa.Table.from_pylist(
            [{"reading_type": k, **r._asdict()} for k, r in rules.items()]
        )

    return {
        "calibration_rules": to_table(DEFAULT_CALIBRATIONS),
        "expected_ranges": to_table(DEFAULT_RANGES),
    }


def make_edge_case_tables() -> dict[str, pa.Table]:
    """Build all input tables as small samples with duplicates, nulls, unusual strings and key skew."""
    rng = random.Random(7)
    rows = _make_edge_case_rows(rng)
    resent_rows = [
        (*row[:3], rng.choice([row[3], 12.5, None]), None)
        for row in rng.sample(rows, 80)
    ]
    late_rows = resent_rows + _make_edge_case_rows(rng)[::12]
    return {
        "readings": _make_ingested_readings(rng, rows, first_day=date(2025, 3, 16)),
        "backfill_readings": _make_ingested_readings(
            rng, late_rows, first_day=date(2025, 3, 14)
        ),
        "logger_readings": _make_logger_readings(),
        **_make_archive_tables(rng, rows),
        **make_rule_tables(),
        "bench_checks": _make_bench_checks(rng),
        "fault_labels": _make_fault_labels(rng),
        "retrofit_readings": _make_ingested_readings(
            rng, rows[::3], first_day=date(2025, 3, 16)
        ),
    }


def _format_timestamp_randomly(rng: random.Random, instant: datetime) -> str:
    return rng.choice(
        [
            instant.isoformat(),
            instant.isoformat(" "),
            f"{instant.isoformat(timespec='microseconds')}Z",
            f"{(instant + timedelta(minutes=330)).isoformat()}+05:30",
            f"{(instant - timedelta(hours=4)).isoformat(' ')}-0400",
        ]
    )


def _make_edge_case_rows(rng: random.Random) -> list[tuple]:
    def sample_battery_level():
        return rng.choice([None, NAN, -INF, 140.0, *(float(rng.randrange(100)),) * 5])

    def make_row(sensor_id, reading_type, hours, value):
        instant = datetime(2025, 3, 8) + timedelta(hours=hours)
        timestamp = (
            rng.choice(INVALID_TIMESTAMPS)
            if rng.random() < 0.05
            else _format_timestamp_randomly(rng, instant)
        )
        value = rng.choice([None, NAN, INF]) if rng.random() < 0.05 else value
        return sensor_id, timestamp, reading_type, value, sample_battery_level()

    def sample_temperature():
        return round(rng.gauss(25, 3) + rng.choice([0] * 12 + [45, 45, 300, -200]), 1)

    rows = [
        make_row("busy", "temperature", rng.randrange(1100) / 2, sample_temperature())
        for _ in range(500)
    ]
    rows += [
        make_row("sn-1", "soil_moisture", h, round(rng.random(), 2))
        for h in range(0, 560, 9)
    ]
    rows += [
        make_row("stuck", "humidity", h, float(h // 40 * 50)) for h in range(0, 160, 2)
    ]
    rows += [
        make_row("sn-3", "temperature", h, 77.0 if h % 20 < 6 else 25.0 + h % 3)
        for h in range(50)
    ]
    rows += [make_row("sn-1", "heartbeat", h, 0.1) for h in range(0, 90, 3)]
    rows += [
        make_row(text, "humidity", h, 50.0 + h)
        for text in (*EDGE_CASE_STRINGS, None)
        for h in (0, 2, 5)
    ]
    rows += [
        make_row("sn-2", text, 1, 3.0)
        for text in (*EDGE_CASE_STRINGS, None, "Temperature")
    ]
    rows += [
        ("sn-2", "2025-03-09T02:30:00", "humidity", n % 3 * 1.0, None)
        for n in range(350)
    ]
    rows += [("sn-2", "2025-01-01T18:29:59.999999", "humidity", -0.0, None)]
    rows += [("old", "1969-12-31T23:59:59.5", "humidity", 100.0, None)]
    return rows + [
        (*r[:3], rng.choice([r[3], 9.0, None]), 1.0) for r in rng.sample(rows, 60)
    ]


def _make_ingested_readings(
    rng: random.Random, rows: list[tuple], first_day: date
) -> pa.Table:
    file_names = [
        f"{first_day + timedelta(n // 3)}_gw{n % 3}.parquet" for n in range(18)
    ]
    file_names += ["manual upload.parquet", "2025-02-30_é.parquet"]
    positions = rng.sample(range(10 * len(rows)), len(rows))
    ingested_rows = [
        (*row, rng.choice(file_names), position)
        for row, position in zip(rows, positions)
    ]
    ingested_rows += [
        ("alone", "2025-03-12T00:00:00", "humidity", 40.0, None, "0.parquet", 2**40)
    ]
    rng.shuffle(ingested_rows)
    return make_arrow_table(ingested_rows, READINGS_ARROW_SCHEMA)


def _make_logger_readings() -> pa.Table:
    values = [
        "23.4",
        " 23.4 ",
        "2E+01",
        "+.5",
        "5.",
        "23,4",
        "NaN",
        "",
        "1d",
        "1e999",
        "\t1",
        None,
    ]
    timestamps = [
        datetime(2025, 3, 9, 2, 30),
        datetime(1969, 12, 31, 23, 59, 59, 500),
        None,
    ]
    return pa.table(
        {
            "source_file": ["card.parquet"] * 12,
            "file_row": range(12),
            "sensor_id": ["sn-1", None] * 6,
            "timestamp": timestamps * 4,
            "reading_type": ["humidity"] * 12,
            "value": values,
            "battery_level": [80, None, 0] * 4,
        }
    )


def _make_archive_tables(rng: random.Random, rows: list[tuple]) -> dict[str, pa.Table]:
    def sample_table(**overrides: pa.Array) -> pa.Table:
        base_table = make_arrow_table(rng.sample(rows, 12), FILE_ARROW_SCHEMA)
        return pa.table(
            {**dict(zip(base_table.column_names, base_table.columns)), **overrides}
        )

    def make_timestamps(
        unit: str, ticks_per_second: int, tz: str | None = None
    ) -> pa.Array:
        ticks = [1_741_487_400 * ticks_per_second + n * n * 1501 for n in range(10)]
        return pa.array([*ticks, -1, None], pa.timestamp(unit, tz))

    uppercase_names = [name.upper() for name in FILE_ARROW_SCHEMA.names]
    tables = {
        "plain.parquet": sample_table(),
        "_hidden [1] +50%:é.parquet": sample_table(),
        "nanos.parquet": sample_table(timestamp=make_timestamps("ns", 10**9)),
        "zoned.parquet": sample_table(
            timestamp=make_timestamps("ms", 10**3, "Asia/Kolkata")
        ),
        "integers.parquet": sample_table(
            sensor_id=pa.array(range(12)), value=pa.array(range(12), "u1")
        ),
        "text values.parquet": sample_table(value=_make_logger_readings()["value"]),
        "categories.parquet": sample_table(
            reading_type=pa.array(["humidity"] * 12).dictionary_encode()
        ),
        "capitals.parquet": sample_table()
        .rename_columns(uppercase_names)
        .select([4, 3, 2, 1, 0]),
        "no rows.parquet": sample_table().slice(0, 0),
        "extra.parquet": sample_table(Signal=pa.array(range(12))),
        "lacking.parquet": sample_table().drop_columns(["value", "battery_level"]),
        "seen.parquet": sample_table(),
        "archive/old.parquet": sample_table(),
        "upper.PARQUET": sample_table(),
        "notes.csv.gz": sample_table(),
    }
    initial_files = {
        name: to_parquet_bytes(table, row_group_size=5)
        for name, table in tables.items()
    }
    initial_files |= {
        "damaged.parquet": make_corrupt_parquet(sample_table()),
        "empty.parquet": b"",
        "text.parquet": b"hello",
    }
    next_files = {
        name: to_parquet_bytes(sample_table())
        for name in ("damaged.parquet", "plain.parquet")
    }
    next_files["resent.parquet"] = initial_files["nanos.parquet"]

    def to_archive_table(files: dict[str, bytes]) -> pa.Table:
        return pa.table({"file_name": list(files), "content": list(files.values())})

    return {
        "raw_files": to_archive_table(initial_files),
        "next_files": to_archive_table(next_files),
        "processed_files": pa.table({"file_name": ["seen.parquet", "gone.parquet"]}),
    }


def _make_bench_checks(rng: random.Random) -> pa.Table:
    points = [
        ("busy", "temperature", x, 0.9 * x - 2 + rng.random()) for x in (1.0, 8.0, 30.0)
    ]
    points += [("sn-1", "soil_moisture", 0.2, 0.7), ("sn-1", "soil_moisture", 0.2, 0.8)]
    points += [
        ("", "wind", 1e4, 1.0),
        ("", "wind", 2.0, 9e4),
        ("7", "humidity", 5.0, 5.0),
    ]
    points += [
        (None, "humidity", 1.0, 2.0),
        ("7", "humidity", NAN, 1.0),
        ("7", None, 1.0, INF),
    ]
    rows = [(check_id, *point) for check_id, point in enumerate(points)]
    column_names = ("check_id", "sensor_id", "reading_type", "raw_value", "true_value")
    return pa.table(dict(zip(column_names, map(list, zip(*rows, rows[0])))))


def _make_fault_labels(rng: random.Random) -> pa.Table:
    return pa.table(
        {
            "label_id": range(60),
            "sensor_id": ["busy"] * 58 + [None, "unknown"],
            "reading_type": ["temperature"] * 60,
            "local_date": [
                date(2025, 3, 8) + timedelta(rng.randrange(25)) for _ in range(60)
            ],
            "faulty": [rng.choice([True, False, False, None]) for _ in range(60)],
        }
    )
