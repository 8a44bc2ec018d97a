"""Check text statistics against Python and calibrated cutoffs on held-out data. Low-quality texts are synthetic."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import avg, col, lit

from draftlens.llm import quality_rules, queries
from draftlens.llm.corpus import SCHEMAS, read_table
from draftlens.llm.text_statistics import text_statistics
from tests.builders import frame, rows_of
from tests.llm.builders import EDGE_CASE_TEXTS, documents, prose, split_words


def counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def labels(spark, rows):
    return frame(spark, SCHEMAS["labels"], rows)


def test_text_statistics_match_reference_without_python_udfs(spark):
    rng = random.Random(5)
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a",
        "a a a a",
        "x\n x\nx\n \n \nx\r\n",
        "<#|>$ %&*",
        prose(rng, 60_000, vocabulary=60),
    ]
    texts += [
        prose(rng, length, vocabulary=3).replace("1 ", "1\n") for length in range(30)
    ]
    stats_df = documents(spark, enumerate(texts)).select("doc_id", text_statistics())
    assert [row[1:6] for row in rows_of(stats_df)] == [counts(text) for text in texts]
    assert not re.search(
        "Python|Pandas|Arrow", stats_df._jdf.queryExecution().executedPlan().toString()
    )


def test_binomial_cdf_matches_exact_formula(spark):
    cases = [(0, 1), (0, 59), (3, 200), (10, 10), (30, 1_000)]
    cdf = quality_rules.binomial_cdf(col("k"), col("n"), 0.05)
    for k, n, actual in (
        frame(spark, "k bigint, n bigint", cases).select("k", "n", cdf).collect()
    ):
        assert actual == pytest.approx(
            sum(math.comb(n, i) * 0.05**i * 0.95 ** (n - i) for i in range(k + 1))
        )


def test_cutoffs_bound_false_rejection_rate_per_stratum(spark, as_if_large):
    """Bad documents dominate and resemble good ones, so the most accurate cutoff would reject too many good ones."""
    rng, rows, ground_truth = random.Random(7), [], []
    for lang, median_symbols, count in (
        ("prose", 10, 9_000),
        (None, 40, 9_000),
        ("rare", 10, 60),
    ):
        for _ in range(count):
            is_good = rng.random() < 0.12
            n_symbols = round(
                median_symbols * rng.lognormvariate(0 if is_good else 0.6, 0.3)
            )
            ground_truth.append(is_good)
            rows.append((len(rows), prose(rng, 60) + "#" * n_symbols, lang))
    labels_df = labels(
        spark,
        [(doc_id, int(ground_truth[doc_id])) for doc_id in range(0, len(rows), 2)],
    )
    results = (
        quality_rules.evaluate_quality(documents(spark, rows), labels_df)
        .where("doc_id % 2 = 1")
        .collect()
    )

    def rejection_rate(lang, good):
        rejections = [
            not row.kept
            for row in results
            if (row.stratum, ground_truth[row.doc_id]) == (lang, good)
        ]
        return sum(rejections) / len(rejections)

    for lang in ("prose", None):
        assert rejection_rate(lang, good=True) <= 0.05
        assert rejection_rate(lang, good=False) > 0.3
    assert rejection_rate("rare", good=False) == 0


def reference_cutoff(examples, candidates, alpha):
    """Pick a rule's best cutoff from (is_train, is_good, value) examples and relax it until the holdout test passes."""
    gains = [
        sum(
            (-4 if is_good else 1)
            for is_train, is_good, value in examples
            if is_train and value > cutoff
        )
        for cutoff in candidates[:-1]
    ]
    best_indices = [index for index, gain in enumerate(gains) if gain == max(gains)]
    holdout = [
        value for is_train, is_good, value in examples if is_good and not is_train
    ]
    for cutoff in candidates[
        best_indices[len(best_indices) // 2] if max(gains) >= 2 else -1 :
    ]:
        n_rejected, n_good = sum(value > cutoff for value in holdout), len(holdout)
        if (
            sum(
                math.comb(n_good, i) * 0.05**i * 0.95 ** (n_good - i)
                for i in range(n_rejected + 1)
            )
            <= alpha
        ):
            return cutoff
    return None


def test_cutoffs_with_bonferroni_correction_match_python_reference(spark):
    rng = random.Random(11)
    rows = []
    ground_truth = {}
    for lang, n_good, n_bad in (
        ("large", 500, 2_500),
        ("small", 250, 60),
        ("borderline", 105, 60),
    ):
        for is_good in [True] * n_good + [False] * n_bad:
            n_symbols = round(10 * rng.lognormvariate(0 if is_good else 0.6, 0.3))
            ground_truth[len(rows)] = is_good, n_symbols / 60
            rows.append((len(rows), prose(rng, 60) + "#" * n_symbols, lang))
    rule = quality_rules.RULES[0]
    stats_df = quality_rules.measure(documents(spark, rows))
    examples = {}
    for doc_id, lang, fingerprint in rows_of(
        stats_df, "doc_id", "stratum", "fingerprint"
    ):
        examples.setdefault(lang, []).append(
            (fingerprint % 3 == 0, *ground_truth[doc_id])
        )
    labels_df = labels(
        spark, [(doc_id, int(is_good)) for doc_id, (is_good, _) in ground_truth.items()]
    )
    cutoffs_df = quality_rules.calibrate(
        stats_df, labels_df, quality_rules.Guarantee(rules=[rule])
    )
    actual = dict.fromkeys(examples) | {
        row.stratum: row.cutoffs[rule.name] for row in cutoffs_df.collect()
    }
    corrected, uncorrected = (
        {
            lang: reference_cutoff(lang_examples, rule.ladder, alpha)
            for lang, lang_examples in examples.items()
        }
        for alpha in (0.05 / 3, 0.05)
    )
    assert actual == corrected != uncorrected


def test_quality_verdicts_query_on_generated_documents(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    texts = dict(rows_of(read_table(spark, data_dir, "documents"), "doc_id", "text"))
    results = queries.quality_verdicts(spark, data_dir).collect()
    assert {row.doc_id: row[1:6] for row in results} == {
        doc_id: counts(text) for doc_id, text in texts.items()
    }
    assert all(
        row.base_failed == (row.n_words < 50 or 2 * row.n_repeat_words > row.n_words)
        for row in results
    )
    assert all(
        row.kept == (not row.base_failed and not row.failed_rules) for row in results
    )


def test_rejects_low_quality_and_keeps_clean_documents_in_holdout(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    labels_df = read_table(spark, data_dir, "labels")
    docs_df = (
        read_table(spark, data_dir, "documents")
        .join(labels_df, "doc_id", "left_semi")
        .repartition(4)
    )
    evaluated_df = quality_rules.evaluate_quality(
        docs_df, labels_df.where("hash(doc_id) % 4 != 0")
    )
    holdout_df = evaluated_df.join(
        labels_df.where("hash(doc_id) % 4 = 0"), "doc_id"
    ).where("NOT base_failed")
    pass_rates = dict(
        holdout_df.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert pass_rates[1] > 0.99
    assert pass_rates[0] < 0.05


def test_base_check_boundaries_with_edge_case_rows_and_labels(spark):
    unique_words = [f"w{i}" for i in range(60)]
    half_repeated = unique_words[:45] + unique_words[:15]
    over_half_repeated = unique_words[:44] + unique_words[:16]
    rows = [
        (1, " ".join(unique_words[:49])),
        (2, " ".join(unique_words[:50])),
        (3, " ".join(half_repeated)),
    ]
    rows += [
        (4, " ".join(over_half_repeated)),
        (5, None),
        rows[1],
        (2, ""),
        (None, rows[1][1]),
        (None, "short"),
    ]
    docs_df = documents(spark, rows).withColumns(
        {name: lit("mine") for name in ("kept", "fingerprint", "n_words")}
    )
    filtered_df = quality_rules.filter_by_quality(
        docs_df, labels(spark, [(2, 1), (2, 0), (3, None), (None, 1), (99, 0)])
    )
    assert rows_of(filtered_df, "doc_id", "kept") == [
        (None, "mine"),
        (2, "mine"),
        (2, "mine"),
        (3, "mine"),
    ]


def test_handles_empty_tables(spark):
    assert (
        quality_rules.evaluate_quality(
            documents(spark, []), labels(spark, [])
        ).collect()
        == []
    )
