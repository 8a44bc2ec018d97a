"""Quality rules with thresholds calibrated to bound the false rejection rate. No Python runs on the executors.

Each stratum's labelled documents are split in two. One third is the training set, which proposes a threshold per rule.
The other two thirds are the holdout, used to run an exact binomial test on the proposal and on progressively looser
candidates. The strictest candidate that passes is used (Angelopoulos et al., "Learn then Test", 2021). Candidates are
nested, so fixed-sequence testing needs no correction; a Bonferroni correction is applied across strata.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_max,
    col,
    collect_list,
    exp,
    explode,
    expr,
    greatest,
    least,
    lit,
    log,
    log1p,
    map_from_arrays,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from draftlens.llm.text_statistics import text_statistics
from draftlens.operators.skew import skew_aware_join, broadcast_if_small
from draftlens.sources.storage import materialize_table

_BASE_FAILURE_CONDITION = "n_words < 50 OR 100 * n_repeat_words > 50 * n_words"

# Number of candidate thresholds per rule; the index after the last one disables the rule.
_NUM_THRESHOLDS = 48
# Cost of rejecting a good document relative to accepting a bad one, used when proposing thresholds.
_FALSE_REJECTION_COST = 4
# Minimum gain needed to enable a rule. A smaller gain could be noise from a single document.
_MIN_GAIN = 2


@dataclass(frozen=True)
class Rule:
    """Rejects a document whose `measure` (SQL over `text_statistics`) exceeds a threshold in [strictest, loosest]."""

    name: str
    measure: str
    strictest: float
    loosest: float

    @property
    def ladder(self) -> list[float]:
        """The geometrically spaced candidate thresholds, followed by infinity."""
        ratio = self.loosest / self.strictest
        return [
            self.strictest * ratio ** (index / (_NUM_THRESHOLDS - 1))
            for index in range(_NUM_THRESHOLDS)
        ] + [float("inf")]


RULES = (
    Rule("symbols", "try_divide(n_symbols, n_words)", 0.05, 3.0),
    Rule("capitals", "try_divide(n_capitals, word_chars)", 0.15, 0.9),
    Rule("duplicate_lines", "try_divide(n_dup_lines, n_lines)", 0.3, 0.9),
    Rule("repeated_words", "try_divide(n_repeat_words, n_words)", 0.2, 0.5),
    Rule("long_words", "try_divide(word_chars, n_words)", 8.0, 40.0),
    Rule("short_words", "try_divide(n_words, word_chars)", 1 / 3, 0.9),
)


@dataclass(frozen=True)
class Guarantee:
    """With probability `confidence`, the combined rules reject at most `false_rejection` of each stratum's good
    documents. This applies to documents that pass the base check, and assumes the labelled ones are a random sample.
    """

    false_rejection: float = 0.05
    confidence: float = 0.95
    stratum: str = "lang"
    rules: Sequence[Rule] = RULES

    def __post_init__(self):
        if not (0 < self.false_rejection < 1 and 0 < self.confidence < 1):
            raise ValueError(
                "The false rejection rate and the confidence lie between 0 and 1."
            )


DEFAULT_GUARANTEE = Guarantee()


def evaluate_quality(
    docs: DataFrame, labels: DataFrame, guarantee: Guarantee = DEFAULT_GUARANTEE
) -> DataFrame:
    """Return one row per row of `docs` with the columns from `measure`, the `failed_rules` and a `kept` flag.

    A document fails the base check if it has fewer than 50 words (including null or empty text) or over half of its
    words are in repeated windows. Null is treated as its own stratum. Strata with too few labels to calibrate get only
    the base check. Rows with null or duplicate ids are evaluated normally, and extra columns are ignored.
    Very long texts are measured in full, and empty input gives empty output.
    """
    metrics = measure(docs, guarantee.stratum)
    thresholds = materialize_table(
        calibrate(metrics, labels, guarantee).selectExpr(
            "stratum AS calibrated", "cutoffs"
        )
    )
    joined = metrics.join(
        broadcast_if_small(thresholds), expr("stratum <=> calibrated"), "left"
    )
    failures = [
        when(expr(rule.measure) > col("cutoffs")[rule.name], rule.name)
        for rule in guarantee.rules
    ]
    evaluated = joined.select(
        *metrics.columns, array_compact(array(*failures)).alias("failed_rules")
    )
    return evaluated.withColumn(
        "kept", expr("NOT base_failed AND size(failed_rules) = 0")
    )


def filter_by_quality(
    docs: DataFrame, labels: DataFrame, guarantee: Guarantee = DEFAULT_GUARANTEE
) -> DataFrame:
    """Return the rows of `docs` that pass `evaluate_quality`, unchanged."""
    rejected = (
        evaluate_quality(docs, labels, guarantee)
        .filter("NOT kept")
        .select("doc_id", "fingerprint")
    )
    join_condition = docs["doc_id"].eqNullSafe(rejected["doc_id"]) & (
        _fingerprint(docs, guarantee.stratum) == rejected["fingerprint"]
    )
    return docs.join(broadcast_if_small(rejected), join_condition, "left_anti")


def measure(docs: DataFrame, stratum: str = "lang") -> DataFrame:
    """Materialize doc_id, stratum, a `fingerprint` of text and stratum, `text_statistics` and `base_failed`."""
    key_cols = (
        "doc_id",
        docs[stratum].alias("stratum"),
        _fingerprint(docs, stratum).alias("fingerprint"),
    )
    return materialize_table(
        docs.select(*key_cols, text_statistics()).withColumn(
            "base_failed", expr(_BASE_FAILURE_CONDITION)
        )
    )


def calibrate(
    metrics: DataFrame, labels: DataFrame, guarantee: Guarantee = DEFAULT_GUARANTEE
) -> DataFrame:
    """Return the per-rule `cutoffs` and test statistics for each stratum where a candidate passes the holdout test.

    The statistics are the number of `good` holdout documents, how many of them are `rejected`, and the `p_value` under
    the null hypothesis that the true rate is too high. Labels are (doc_id, quality); null labels are ignored. Duplicate
    texts count once, since they are not independent samples, and are good if any of their labels is.
    """
    rules = guarantee.rules
    threshold_grids = array(*(lit(rule.ladder) for rule in rules))
    values = array(*(expr(rule.measure).cast("double") for rule in rules))
    bin_indices = zip_with(
        threshold_grids,
        values,
        lambda grid, value: size(F.filter(grid, lambda threshold: value > threshold)),
    )
    doc_labels = (
        labels.filter("quality IS NOT NULL")
        .groupBy("doc_id")
        .agg(expr("max(int(quality)) > 0 AS good"))
    )
    labelled = skew_aware_join(
        metrics.filter("NOT base_failed"), doc_labels, ["doc_id"]
    )
    examples = labelled.groupBy(
        "stratum", "fingerprint", bin_indices.alias("heights")
    ).agg(F.max("good").alias("good"))
    # Few combinations of bin indices occur, so this table stays small regardless of the number of labels.
    examples = examples.withColumn("proposes", expr("pmod(fingerprint, 3) = 0"))
    examples = materialize_table(
        examples.groupBy("stratum", "proposes", "good", "heights").agg(
            F.count("*").alias("n")
        )
    )
    alpha = (1 - guarantee.confidence) / max(
        1, examples.select("stratum").distinct().count()
    )

    proposals = _propose_thresholds(examples.filter("proposes"))
    holdout = examples.filter("good AND NOT proposes").join(
        proposals, expr("stratum <=> proposed")
    )
    required_slack = array_max(
        zip_with(
            "heights",
            "rungs",
            lambda bin_index, threshold_index: bin_index - threshold_index,
        )
    )
    candidates = holdout.withColumn(
        "slack", explode(sequence(lit(0), lit(_NUM_THRESHOLDS)))
    )
    tests = candidates.groupBy("stratum", "rungs", "slack").agg(
        F.sum("n").alias("good"),
        F.sum(when(required_slack > col("slack"), col("n")).otherwise(0)).alias(
            "rejected"
        ),
    )
    tests = tests.withColumn(
        "p_value", binomial_cdf(col("rejected"), col("good"), guarantee.false_rejection)
    )
    passed = tests.filter(col("p_value") <= alpha).groupBy("stratum")
    strictest = passed.agg(
        F.min(struct("slack", "rungs", "good", "rejected", "p_value")).alias("test")
    )
    threshold_indices = transform(
        "test.rungs",
        lambda index: least(index + col("test.slack"), lit(_NUM_THRESHOLDS)),
    )
    thresholds = zip_with(
        threshold_grids, threshold_indices, lambda grid, index: grid[index]
    )
    thresholds_by_rule = map_from_arrays(lit([rule.name for rule in rules]), thresholds)
    return strictest.select(
        "stratum",
        thresholds_by_rule.alias("cutoffs"),
        "test.good",
        "test.rejected",
        "test.p_value",
    )


def binomial_cdf(successes: Column, trials: Column, probability: float) -> Column:
    """Compute the exact binomial probability P(X <= `successes`), summing the terms in log space."""

    def add_term(acc: Column, count: Column) -> Column:
        log_pmf = acc["term"] + log(
            (trials - count + 1) / count * (probability / (1 - probability))
        )
        log_cdf = greatest(log_pmf, acc["total"]) + log1p(
            exp(-F.abs(log_pmf - acc["total"]))
        )
        return when(count == 0, acc).otherwise(
            struct(log_pmf.alias("term"), log_cdf.alias("total"))
        )

    log_pmf_zero = trials * log1p(lit(-probability))
    initial = struct(log_pmf_zero.alias("term"), log_pmf_zero.alias("total"))
    return aggregate(
        sequence(lit(0), successes), initial, add_term, lambda acc: exp(acc["total"])
    )


def _propose_thresholds(examples: DataFrame) -> DataFrame:
    """Return (proposed, rungs): each stratum's highest-gain threshold index per rule, taking the median of ties."""
    rejection_gain = when(col("good"), -_FALSE_REJECTION_COST).otherwise(1) * col("n")
    rule_bins = examples.select(
        "stratum",
        rejection_gain.alias("worth"),
        posexplode("heights").alias("rule", "height"),
    )
    candidates = rule_bins.withColumn(
        "rung", explode(sequence(lit(0), lit(_NUM_THRESHOLDS - 1)))
    )
    gains = candidates.groupBy("stratum", "rule", "rung").agg(
        expr("sum(if(height > rung, worth, 0)) AS gain")
    )
    best = gains.withColumn(
        "best", F.max("gain").over(Window.partitionBy("stratum", "rule"))
    ).filter("gain = best")
    median_index = sort_array(collect_list("rung"))[(F.count("*") / 2).cast("int")]
    threshold_index = when(F.max("gain") >= _MIN_GAIN, median_index).otherwise(
        _NUM_THRESHOLDS
    )
    selected = best.groupBy("stratum", "rule").agg(threshold_index.alias("rung"))
    threshold_indices = sort_array(collect_list(struct("rule", "rung")))["rung"]
    return selected.groupBy(col("stratum").alias("proposed")).agg(
        threshold_indices.alias("rungs")
    )


def _fingerprint(docs: DataFrame, stratum: str) -> Column:
    return xxhash64(docs["text"], docs[stratum])
