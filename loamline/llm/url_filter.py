"""Filter URLs by the likelihood ratio of two character language models, using only DataFrames.

One variable-order Markov model is trained on URLs the rules accept, and another on URLs they
reject. Each interpolates its orders with Witten-Bell smoothing, which gives a long context more
weight the more often it was observed. A URL's score is the per-character log-likelihood ratio,
calibrated to a probability on held-out URLs (Platt scaling).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loamline.llm.corpus import deterministic_uniform
from loamline.llm.urls import UrlRule, extract_host, match_longest_rule, extract_path
from loamline.models.logistic import INTERCEPT, fit_logistic, probability
from loamline.operators.relational import null_safe_join, hint_shuffle_join
from loamline.scratch import (
    materialize,
    materialize_with_metrics,
    materialize_with_join_hint,
)

# Alphabet size of the uniform base distribution used for unseen characters.
ALPHABET_SIZE = 256

# Maximum number of n-grams to broadcast, each with one score (about 25 MB).
COMMON_NGRAMS = 2**19

_START, _END = "\x02", "\x03"
_CLASSES = ("accepted", "rejected")

# With no held-out URLs, this prior predicts the class with the higher likelihood.
_CALIBRATION_PRIOR = {INTERCEPT: 0.0, "log_ratio": 20.0}
_PRIOR_STRENGTH = 0.1


@dataclass(frozen=True)
class CharNgramModels:
    """Per-class counts of all n-grams and of their contexts of up to ``order`` characters."""

    grams: DataFrame
    contexts: DataFrame
    order: int

    @classmethod
    def fit(cls, examples: DataFrame, order: int = 4) -> CharNgramModels:
        """Count the n-grams in ``text`` per class. ``label`` is true for rejected examples."""
        occurrences = examples.select("label", _explode_ngrams("text", order))
        max_order_counts = occurrences.groupBy("gram").agg(
            F.count_if(~F.col("label")).alias("accepted"),
            F.count_if("label").alias("rejected"),
        )
        ngrams = max_order_counts.select(
            _explode_suffixes("gram", order), *_CLASSES
        ).groupBy("ending")
        ngrams = materialize_with_join_hint(
            ngrams.agg(*(F.sum(name).alias(name) for name in _CLASSES))
        )
        contexts = ngrams.groupBy(_ngram_context("ending")).agg(
            *(F.sum(name).alias(f"{name}_seen") for name in _CLASSES),
            *(F.count_if(F.col(name) > 0).alias(f"{name}_kinds") for name in _CLASSES),
        )
        return cls(ngrams, materialize_with_join_hint(contexts), order)

    def log_ratios(
        self, urls: DataFrame, max_broadcast_ngrams: int = COMMON_NGRAMS
    ) -> DataFrame:
        """Return the rejected-to-accepted log-likelihood ratio of ``text`` for each ``key``.

        ``log_ratio`` is in nats per character. N-grams that account for more than
        ``1 / max_broadcast_ngrams`` of all occurrences, which bounds their number, are broadcast
        and aggregated map-side. Only the remaining occurrences are shuffled, and none of their
        n-grams can be a hot key.
        """
        occurrences = urls.select("key", _explode_ngrams("text", self.order))
        ngram_counts = occurrences.groupBy("gram").agg(F.count("*").alias("uses"))
        ratios, metrics = materialize_with_metrics(
            self._with_ratios(ngram_counts), uses=F.zeroifnull(F.sum("uses"))
        )
        is_common = F.col("uses") > metrics["uses"] // max_broadcast_ngrams
        common_ratios = F.broadcast(ratios.filter(is_common).drop("uses"))
        rare_ratios = hint_shuffle_join(ratios.filter(~is_common).drop("uses"))
        rare_occurrences = occurrences.join(common_ratios, "gram", "left_anti")
        scored = occurrences.join(common_ratios, "gram").unionByName(
            rare_occurrences.join(rare_ratios, "gram")
        )
        return scored.groupBy("key").agg(
            F.round(F.avg("log_ratio"), 9).alias("log_ratio")
        )

    def _with_ratios(self, ngrams: DataFrame) -> DataFrame:
        """Add ``log_ratio`` for the last character of each distinct ``gram``, given its context."""
        count_cols = [
            f"{name}{suffix}" for name in _CLASSES for suffix in ("", "_seen", "_kinds")
        ]
        counts_by_order = F.sort_array(
            F.collect_list(F.struct(F.length("ending"), *count_cols))
        )
        log_ratio = F.log(
            _smoothed_probability("rejected") / _smoothed_probability("accepted")
        )
        return (
            ngrams.select("*", _explode_suffixes("gram", self.order))
            .select("*", _ngram_context("ending"))
            .join(self.grams, "ending", "left")
            .join(self.contexts, "context", "left")
            .fillna(0)
            .groupBy(*ngrams.columns)
            .agg(counts_by_order.alias("orders"))
            .select(*ngrams.columns, log_ratio.alias("log_ratio"))
        )


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    order: int = 4,
    holdout_fraction: float = 0.2,
    block_threshold: float = 0.5,
) -> DataFrame:
    """Assign each (``page_id``, ``url``) row a ``verdict`` by rule, falling back to the models.

    The output also has ``host``, ``path``, ``rule``, ``log_ratio`` and ``block_probability``. Each
    distinct URL that matches a rule is used for either training or calibration. If a class has no
    training examples, the probability is null and the models allow the URL. They also allow it at
    exactly ``block_threshold``. Null URLs are treated as empty, and URLs are never truncated.
    Duplicate rows and rows with a null ID are classified normally, extra columns are ignored, and
    empty input produces empty output.
    """
    url = F.coalesce(F.col("url").cast("string"), F.lit(""))
    parsed = pages.select(
        "page_id",
        extract_host(url).alias("host"),
        extract_path(url).alias("path"),
        F.lower(url).alias("text"),
        F.unhex(F.md5(url)).alias("key"),
    ).withColumn("rule", match_longest_rule(F.col("host"), F.col("path"), rules))

    label = F.col("label")
    is_holdout = deterministic_uniform("key") < holdout_fraction
    urls, class_counts = materialize_with_metrics(
        parsed.select("key", "text", F.col("rule.blocks").alias("label")).distinct(),
        accepted=F.count_if(~label & ~is_holdout),
        rejected=F.count_if(label & ~is_holdout),
    )
    models = CharNgramModels.fit(urls.filter(label.isNotNull() & ~is_holdout), order)
    ratios = materialize_with_join_hint(models.log_ratios(urls))
    block_probability = F.lit(None).cast("double")
    if all(class_counts.values()):
        holdout = urls.filter(label.isNotNull() & is_holdout).join(ratios, "key")
        holdout = materialize(holdout.select("label", "log_ratio").hint("rebalance"))
        block_probability = F.round(
            probability(fit_logistic(holdout, _CALIBRATION_PRIOR, _PRIOR_STRENGTH)), 6
        )

    is_blocked = F.coalesce("rule.blocks", block_probability > block_threshold)
    return null_safe_join(parsed, ratios, ["key"], "left").select(
        "page_id",
        "host",
        "path",
        F.col("rule.name").alias("rule"),
        F.when(is_blocked, "block").otherwise("allow").alias("verdict"),
        "log_ratio",
        block_probability.alias("block_probability"),
    )


def _explode_ngrams(text_col: str, order: int) -> Column:
    """Emit one n-gram per character and for the end marker, with ``order`` characters of context."""
    padded = F.concat(F.lit(_START * order), text_col, F.lit(_END))
    ngrams = F.regexp_extract_all(padded, F.lit(f"(?s)(?=(.{{{order + 1}}}))."), 1)
    return F.explode(ngrams).alias("gram")


def _explode_suffixes(ngram_col: str, order: int) -> Column:
    suffixes = (F.right(ngram_col, F.lit(length)) for length in range(1, order + 2))
    return F.explode(F.array(*suffixes)).alias("ending")


def _ngram_context(ngram_col: str) -> Column:
    return F.left(ngram_col, F.length(ngram_col) - 1).alias("context")


def _smoothed_probability(class_name: str) -> Column:
    """Return a class's probability of an n-gram's last character, interpolated from order 0 up."""

    def interpolate(lower_order_prob: Column, counts: Column) -> Column:
        total = counts[f"{class_name}_seen"]
        distinct = counts[f"{class_name}_kinds"]
        return F.coalesce(
            F.try_divide(
                counts[class_name] + distinct * lower_order_prob, total + distinct
            ),
            lower_order_prob,
        )

    return F.aggregate("orders", F.lit(1 / ALPHABET_SIZE), interpolate)
