"""Helpers for building small test corpora. All words and IDs are synthetic."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.samples import make_dataframe

# Column names that operators use internally, plus one that needs quoting.
CLASHING_NAMES = (
    "id value count rank score spans key label host start length offset fingerprint component_id"
    " row row_count lang_pred item gram bucket shard odd.name"
).split()


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit("clash").alias(name) for name in CLASHING_NAMES))


def make_documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a ``(doc_id, text)`` DataFrame with extra columns that test for name collisions."""
    return with_clashing_columns(
        make_dataframe(spark, rows, "doc_id long, text string")
    )


def generate_random_text(
    rng: random.Random, num_words: int, letters: str = "abcdefghiklmnoprstu"
) -> str:
    return " ".join(
        "".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(num_words)
    )


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
