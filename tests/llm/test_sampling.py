"""Tests that null IDs and duplicate rows do not bias training samples."""

from pyspark.sql import functions as F

from loamline.llm.corpus import bounded_sample
from loamline.llm.language import LanguageIdentifier


def make_documents_with_null_ids(spark, count):
    """Create synthetic documents in two languages, with a null ID on every third row."""
    row_id = F.col("id")
    return spark.range(count).select(
        F.when(row_id % 3 > 0, row_id).alias("doc_id"),
        F.concat(F.lit("text "), row_id.cast("string")).alias("text"),
        F.when(row_id % 2 == 0, "even").otherwise("odd").alias("lang"),
    )


def test_rows_with_null_ids_are_sampled_proportionally(spark):
    docs = make_documents_with_null_ids(spark, 6000)
    sample = bounded_sample(docs, "doc_id", 300, 6000).collect()
    assert len(sample) == 300 and 70 < sum(row.doc_id is None for row in sample) < 130
    assert bounded_sample(docs.repartition(5), "doc_id", 300, 6000).collect() == sample


def test_duplicate_rows_do_not_skew_sample(spark):
    df = spark.range(1000)
    sample = bounded_sample(df, "id", 20, 1500).collect()
    duplicates_df = spark.range(500).select(F.lit(sample[0].id).cast("long"))
    assert bounded_sample(df.union(duplicates_df), "id", 20, 1500).collect() == sample


def test_fit_learns_all_languages_despite_null_ids(spark):
    model = LanguageIdentifier.fit(
        make_documents_with_null_ids(spark, 900), max_examples=40, steps=1
    )
    assert model.languages == ("even", "odd")
