"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and
processes the full output of the previous stage. All but the last preserve the schema of ``docs``.
The first filter drops null ids, null text is treated as empty, and empty input gives empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loamline.llm.decontamination import drop_contaminated
from loamline.llm.language import LanguageIdentifier
from loamline.llm.packing import tokenize_and_split, pack_pieces
from loamline.llm.personal_data import mask_pii
from loamline.llm.queries import read_documents
from loamline.llm.simhash import drop_near_duplicates
from loamline.llm.tokens import Vocabulary
from loamline.scratch import materialize
from loamline.sources.tables import read_as_stored


def filter_by_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a classifier on ``lang`` and drop documents with no letters or no clear language."""
    return LanguageIdentifier.fit(docs).keep_identified(docs)


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the smallest id per group."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def decontaminate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an exact or edited copy of an item in the ``benchmark`` table."""
    return drop_contaminated(docs, read_as_stored(spark, sf_dir, "benchmark"))


def redact_pii(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with a placeholder naming its type. No rows are dropped."""
    return mask_pii(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and split documents, checksum each piece, and pack into 1024-token sequences."""
    pieces = tokenize_and_split(docs, Vocabulary.load(spark), window=1024)
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")), window=1024)


STAGES = [
    ("language_id", filter_by_language),
    ("simhash_near_dedup", deduplicate_documents),
    ("decontamination", decontaminate_documents),
    ("pii", redact_pii),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
