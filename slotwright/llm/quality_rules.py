"""Document- and host-level quality filtering using only built-in DataFrame functions.

Metrics are computed for each document and checked against a set of rules. Failures are aggregated by host, and
each host's failure rate is shrunk towards a beta prior fitted to all hosts, so that two bad pages don't get a
small site blocked. The host's verdict then determines how its documents are filtered:

* ``blocked``: drop all documents, even those that pass every rule.
* ``watched``: drop documents that fail any rule.
* ``trusted``: drop only documents that fail a base rule, so occasional tables or code listings are kept.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotwright.llm.joins import document_key, join_skewed_groups, anti_join
from slotwright.storage.scratch import materialize

WORD = r"[^\x20\x09-\x0D]+"
SYMBOL = "[#*$%&|<>]"
HOST = r"^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?(?:www\.)?([^/?#:]*)"
REPEAT_WINDOW = 8
BASE_RULES = ["too_short", "repetitive"]
# Minimum and maximum prior strength, as a pseudo-count of documents.
PRIOR_STRENGTHS = (2.0, 1000.0)


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds for documents and hosts.

    Attributes:
        min_words: Minimum word count (``too_short`` rule).
        max_repeat_percent: Maximum percentage of words in repeated 8-grams (``repetitive`` rule).
        max_symbol_percent: Maximum number of symbols per hundred words (``symbol_heavy`` rule).
        max_duplicate_line_percent: Maximum percentage of lines that repeat an earlier one (``duplicate_lines`` rule).
        max_capital_percent: Maximum percentage of word characters that are uppercase (``shouting`` rule).
        min_pass_ratio: A host is blocked if its pass rate is below this fraction of the mean host pass rate.
        trusted_rate: A host is trusted if its failure rate is below this threshold.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    max_symbol_percent: int = 20
    max_duplicate_line_percent: int = 50
    max_capital_percent: int = 50
    min_pass_ratio: float = 0.5
    trusted_rate: float = 0.05


@dataclass(frozen=True)
class BetaPrior:
    """Beta prior over host failure rates, parameterized by mean and strength (a pseudo-count of documents)."""

    mean: float
    strength: float

    def shrink(self, failures: Column, documents: Column) -> Column:
        return (failures + self.mean * self.strength) / (documents + self.strength)


def evaluate_documents(
    docs: DataFrame, host_col: str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return ``doc_id``, document metrics, ``failed_rules``, host statistics and ``kept`` for each input row.

    ``host_col`` names a column of host names or URLs; documents without one are grouped under the empty host.
    Null or empty text has no words and fails ``too_short``. Texts are never truncated, duplicate rows are each
    counted, null ids are preserved, and other columns are ignored. Empty input produces empty output.
    """
    return _apply_quality_rules(docs, host_col, rules).drop("key")


def drop_low_quality(
    docs: DataFrame, host_col: str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows ``evaluate_documents`` keeps, unchanged. Rows with duplicate or null ids are evaluated separately."""
    return anti_join(
        docs,
        _apply_quality_rules(docs, host_col, rules)
        .filter(~F.col("kept"))
        .select("key"),
        document_key(host_col),
    )


def compute_document_metrics(docs: DataFrame, host_col: str) -> DataFrame:
    """Compute the per-document metrics used by the quality rules, without a shuffle."""
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))

    def build_metrics_struct(words: Column, lines: Column) -> Column:
        metrics = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL)),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": F.size(lines),
            "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
        }
        return F.struct(
            *[metric.cast("long").alias(name) for name, metric in metrics.items()]
        )

    # Wrap the words and lines in single-element arrays so they are split once rather than once per metric.
    metrics = F.zip_with(
        F.array(F.regexp_extract_all(text, F.lit(WORD), 0)),
        F.array(lines),
        build_metrics_struct,
    )
    hostname = F.regexp_extract(
        F.lower(F.trim(F.coalesce(F.col(host_col), F.lit("")))), HOST, 1
    )
    keyed_df = docs.select(
        "doc_id", "text", document_key(host_col).alias("key"), hostname.alias("host")
    )
    return keyed_df.select("doc_id", "key", "host", F.inline(metrics))


def evaluate_hosts(
    metrics_df: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return one row per host with its counts, smoothed failure rate ``host_rate`` and ``host_verdict``."""
    host_stats_df = metrics_df.groupBy("host").agg(
        F.count("*").alias("host_documents"),
        F.count_if(F.size("failed_rules") > 0).alias("host_failures"),
    )
    prior = fit_prior(host_stats_df)
    failure_rate = prior.shrink(F.col("host_failures"), F.col("host_documents"))
    verdict = (
        F.when(1 - failure_rate < rules.min_pass_ratio * (1 - prior.mean), "blocked")
        .when(failure_rate < rules.trusted_rate, "trusted")
        .otherwise("watched")
    )
    return host_stats_df.withColumns(
        {"host_rate": failure_rate, "host_verdict": verdict}
    )


def fit_prior(host_stats_df: DataFrame) -> BetaPrior:
    """Fit the beta-binomial model by the method of moments (Kleinman 1973), weighting all hosts equally.

    The more the variance of host failure rates exceeds the sampling variance, the weaker the prior.
    """
    failure_rate = F.col("host_failures") / F.col("host_documents")
    moments = host_stats_df.agg(
        F.avg(failure_rate), F.var_pop(failure_rate), F.avg(1 / F.col("host_documents"))
    ).first()
    mean, variance, mean_inverse_size = (round(moment or 0.0, 12) for moment in moments)
    min_strength, max_strength = PRIOR_STRENGTHS
    excess_variance = variance - mean * (1 - mean) * mean_inverse_size
    if excess_variance <= 0 or mean_inverse_size == 1:
        return BetaPrior(mean, max_strength)
    return BetaPrior(
        mean,
        min(
            max(
                mean * (1 - mean) * (1 - mean_inverse_size) / excess_variance - 1,
                min_strength,
            ),
            max_strength,
        ),
    )


def _apply_quality_rules(
    docs: DataFrame, host_col: str, rules: QualityRules
) -> DataFrame:
    metrics_df = materialize(
        compute_document_metrics(docs, host_col).withColumn(
            "failed_rules", _failed_rules(rules)
        )
    )
    host_stats_df = materialize(evaluate_hosts(metrics_df, rules))
    verdict = F.col("host_verdict")
    is_allowed = (verdict == "trusted") | (
        (verdict == "watched") & (F.size("failed_rules") == 0)
    )
    return (
        join_skewed_groups(metrics_df, host_stats_df, "host", "host_documents")
        .withColumn("base_failed", F.arrays_overlap("failed_rules", F.lit(BASE_RULES)))
        .withColumn("kept", ~F.col("base_failed") & is_allowed)
    )


def _failed_rules(rules: QualityRules) -> Column:
    failure_conditions = {
        "too_short": F.col("n_words") < rules.min_words,
        "repetitive": 100 * F.col("n_repeat_words")
        > rules.max_repeat_percent * F.col("n_words"),
        "symbol_heavy": 100 * F.col("n_symbols")
        > rules.max_symbol_percent * F.col("n_words"),
        "duplicate_lines": 100 * F.col("n_dup_lines")
        > rules.max_duplicate_line_percent * F.col("n_lines"),
        "shouting": 100 * F.col("n_capitals")
        > rules.max_capital_percent * F.col("word_chars"),
    }
    return F.array_compact(
        F.array(
            *[F.when(condition, name) for name, condition in failure_conditions.items()]
        )
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by an n-gram that occurs more than once.

    A hash check rules out repeats for most texts. The n-gram strings are only built and sorted for the rest.
    """

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return ngram["words"].isin(
                F.get(sorted_ngrams, i - 1)["words"],
                F.get(sorted_ngrams, i + 1)["words"],
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        increments = F.transform(
            starts,
            lambda start, i: F.least(
                start - F.get(starts, i - 1), F.lit(REPEAT_WINDOW)
            ),
        )
        return F.aggregate(increments, F.lit(0), lambda total, count: total + count)

    def build_ngram(start: Column) -> Column:
        return F.struct(
            F.concat_ws(" ", F.slice(words, start, REPEAT_WINDOW)).alias("words"),
            start.alias("start"),
        )

    n_ngrams = F.size(words) - (REPEAT_WINDOW - 1)
    sorted_ngrams = F.sort_array(
        F.transform(F.sequence(F.lit(1), n_ngrams), build_ngram)
    )
    return (
        F.when(n_ngrams < 2, 0)
        .when(F.size(F.array_distinct(_window_hashes(words))) == n_ngrams, 0)
        .otherwise(
            _let(_let(sorted_ngrams, find_duplicate_starts), count_covered_words)
        )
    )


def _window_hashes(words: Column, width: int = REPEAT_WINDOW) -> Column:
    """Hash each sliding window of ``width`` words (a power of two) by combining the hashes of its halves."""
    half_width = width // 2

    def combine_hashes(left: Column, right: Column) -> Column:
        return (
            F.xxhash64(left, right)
            if half_width == 1
            else F.shiftleft(left, half_width).bitwiseXOR(right)
        )

    def merge_halves(halves: Column) -> Column:
        n_windows = F.size(halves) - half_width
        return F.zip_with(
            F.slice(halves, 1, n_windows),
            F.slice(halves, half_width + 1, n_windows),
            combine_hashes,
        )

    return (
        merge_halves(words)
        if half_width == 1
        else _let(_window_hashes(words, half_width), merge_halves)
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it for each element of an array."""
    return F.transform(F.array(value), body)[0]
