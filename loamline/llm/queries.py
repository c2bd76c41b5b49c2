"""Training-data queries, each run over a full table at ``<data_dir>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loamline import filesystem, scratch
from loamline.llm.decontamination import find_contamination
from loamline.llm.language import LanguageIdentifier
from loamline.llm.licenses import UNKNOWN, LicenseScanner
from loamline.llm.neighbours import NeighbourIndex
from loamline.llm.packing import tokenize_and_split, pack_pieces
from loamline.llm.personal_data import find_pii
from loamline.llm.recognizers import CORE_RECOGNIZERS
from loamline.llm.simhash import find_near_duplicate_groups
from loamline.llm.token_store import TokenStore
from loamline.llm.tokens import Vocabulary
from loamline.llm.url_filter import classify_urls
from loamline.llm.urls import UrlRule
from loamline.llm.wrappers import extract_main_text
from loamline.sources.tables import read_as_stored

URL_RULES = (
    UrlRule("net", "/", blocks=True),
    UrlRule("example.net", "/en/", blocks=False),
    UrlRule("example.com", "/de/", blocks=True),
    UrlRule("org", "/fr/", blocks=False),
)

# A single file in this size range likely has one row group, but is large enough to parallelize.
_UNSPLITTABLE_BYTES = range(4 * 2**20, 128 * 2**20)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``documents``, repartitioning across all cores if the scan would be a single task."""
    docs = read_as_stored(spark, data_dir, "documents")
    if len(docs.inputFiles()) != 1:
        return docs
    size_bytes = filesystem.get_directory_size(spark, f"{data_dir}/documents.parquet")
    parallelism = spark.sparkContext.defaultParallelism
    return (
        docs.repartition(parallelism, "doc_id")
        if size_bytes in _UNSPLITTABLE_BYTES
        else docs
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten nearest neighbours of each embedding whose id is divisible by 100.

    Self-matches are excluded.
    """
    vectors = read_as_stored(spark, data_dir, "embeddings")
    return NeighbourIndex.build(vectors, k=10).search(
        vectors.filter(F.col("vec_id") % 100 == 0)
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(
        read_documents(spark, data_dir), shingle_words=3, max_distance=3
    )
    fingerprint_hex = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select("doc_id", fingerprint_hex.alias("fingerprint"), "component_id")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding 20% out of training to measure accuracy."""
    docs = read_documents(spark, data_dir)
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    predictions = LanguageIdentifier.fit(docs.filter(~is_held_out)).predict(docs)
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1024-token sequences and return each piece's position and checksum."""
    pieces = tokenize_and_split(
        read_documents(spark, data_dir), Vocabulary.load(spark), window=1024
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pack_pieces(
        pieces.select("doc_id", "start", "length", checksum, "doc_tokens"), window=1024
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest for the four core PII types."""

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    core_kinds = [recognizer.kind for recognizer in CORE_RECOGNIZERS]
    return find_pii(read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in core_kinds
        ),
        F.sha2(format_spans(filter_spans(*core_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return documents containing an exact or edited benchmark item, with the item and position."""
    return find_contamination(
        read_documents(spark, data_dir), read_as_stored(spark, data_dir, "benchmark")
    )


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main content as plain text, removing site boilerplate."""
    articles = extract_main_text(read_as_stored(spark, data_dir, "pages"))
    return articles.withColumn("n_chars", F.length("text").cast("long"))


def stored_tokens(
    spark: SparkSession, data_dir: str, store_path: str | None = None
) -> DataFrame:
    """Write all documents to a token store, read them back, and return their offsets and checksums.

    Without ``store_path``, the store is temporary and lasts until the application ends.
    """
    store = TokenStore(
        spark, store_path or scratch.create_scratch_folder(spark, "tokens").path
    )
    store.write(read_documents(spark, data_dir), Vocabulary.load(spark))
    return store.read().select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's best confirmed licence notice, if any, and all its licence families."""
    docs = read_documents(spark, data_dir)
    confirmed = F.filter("notices", lambda notice: notice["family"] != UNKNOWN)
    fields = ("similarity", "probability", "family", "start", "end")
    best_notice = F.array_max(
        F.transform(
            confirmed, lambda notice: F.struct(*(notice[f].alias(f) for f in fields))
        )
    )
    families = F.array_join(F.sort_array(F.array_distinct(confirmed["family"])), ",")
    scanned_docs = LicenseScanner.fit(docs).scan(docs)
    return scanned_docs.select(
        "doc_id", best_notice.alias("best"), families.alias("families")
    ).select(
        "doc_id",
        F.coalesce("best.family", F.lit(UNKNOWN)).alias("license"),
        "best.probability",
        "best.similarity",
        "best.start",
        "best.end",
        "families",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL by rule, falling back to similarity to rule-matched URLs."""
    return classify_urls(read_as_stored(spark, data_dir, "pages"), URL_RULES)
