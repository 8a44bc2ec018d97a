"""Test suffix sorting against `sorted` and deduplication against brute-force window counts. All texts are synthetic."""

import os
import random
import re
from collections import Counter
from hashlib import sha256
from itertools import groupby, pairwise

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import length, lit

from draftlens.llm import queries, suffix_dedup, suffix_sort
from tests.builders import rows_of
from tests.llm.builders import EDGE_CASE_TEXTS, documents, replace_random_words, prose

SMALL_ALPHABET_BYTES = st.lists(st.sampled_from(b"\x00aab\xff"), max_size=80).map(bytes)


def brute_force(
    texts: dict[int, str | None], window: int
) -> list[tuple[int, list, bytes]]:
    """Return the expected ID, removed spans and remaining bytes for each document."""
    encoded = {doc_id: (text or "").encode() for doc_id, text in sorted(texts.items())}
    counts = Counter(
        data[i : i + window]
        for data in encoded.values()
        for i in range(len(data) - window + 1)
    )
    results = []
    for doc_id, data in encoded.items():
        removed = np.zeros(len(data), bool)
        for start in range(len(data) - window + 1):
            if counts[data[start : start + window]] > 1:
                removed[start : start + window] = True
        runs = [
            list(offsets)
            for is_removed, offsets in groupby(range(len(data)), removed.__getitem__)
            if is_removed
        ]
        remaining_bytes = np.frombuffer(data, np.uint8)[~removed].tobytes()
        results.append(
            (
                doc_id,
                [(offsets[0], offsets[-1] + 1) for offsets in runs],
                remaining_bytes,
            )
        )
    return results


def assert_sorted_with_common_prefixes(data: bytes, depth: int) -> None:
    text = np.frombuffer(data, np.uint8)
    suffix_array = suffix_sort.build_suffix_array(text, depth)
    prefixes = [
        data[start : start + depth].ljust(depth, b"\0") for start in suffix_array
    ]
    assert (sorted(suffix_array), prefixes) == (
        list(range(len(data))),
        sorted(prefixes),
    )
    expected_lcp = [len(os.path.commonprefix(pair)) for pair in pairwise(prefixes)]
    assert (
        suffix_sort.build_lcp_array(text, suffix_array, depth)[1:].tolist()
        == expected_lcp
    )


@settings(deadline=None, database=None, derandomize=True, max_examples=300)
@given(SMALL_ALPHABET_BYTES, st.integers(1, 4), st.sampled_from([1, 3, 8, 9, 20, 400]))
def test_suffix_array_is_sorted(data, copies, depth):
    assert_sorted_with_common_prefixes(data * copies, depth)


def test_sorts_long_common_prefixes_with_small_memory_budget(monkeypatch):
    monkeypatch.setattr(suffix_sort, "_KEY_BYTES", 2_000)
    rng = random.Random(1)
    assert_sorted_with_common_prefixes(
        b"".join(rng.choices([b"ab" * 20, b"abc", b"b" * 30], k=60)), 100
    )


def test_only_s_type_suffixes_are_sorted_directly(monkeypatch):
    sorted_directly = []
    sort = suffix_sort._sort_directly
    monkeypatch.setattr(
        suffix_sort,
        "_sort_directly",
        lambda *args: sorted_directly.extend(args[1]) or sort(*args),
    )
    suffix_array = suffix_sort.build_suffix_array(
        np.frombuffer(b"mississippi", np.uint8), 11
    )
    assert (suffix_array.tolist(), sorted_directly) == (
        [10, 7, 4, 1, 0, 9, 8, 6, 3, 5, 2],
        [1, 4, 7],
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(("window", "home_bytes"), [(40, 10**6), (40, 900), (1, 900)])
def test_duplicate_spans_match_brute_force(spark, window, home_bytes):
    rng = random.Random(window)
    passage = prose(rng, 20)
    original = prose(rng, 300)
    phrase = prose(rng, 12)
    texts = [
        *EDGE_CASE_TEXTS,
        *[original] * 30,
        *(replace_random_words(rng, original, 3) for _ in range(15)),
    ]
    texts += [f"{prose(rng, 9)} {passage} {prose(rng, 9)}" for _ in range(60)]
    texts += [
        f"{phrase} x {phrase}",
        "q" * 40,
        "z" * 41,
        "xy" * 30,
        "é" * 19 + "è",
        "é" * 19 + "ê",
        "中" * 14,
        "中" * 13 + "丮",
    ]
    texts += ["".join(rng.choices(["ab", "aab", "b" * 9], k=80)) for _ in range(10)]
    # The first two texts concatenate to the third, but matches must not cross document boundaries.
    texts += [
        "left half of forty by",
        "tes and the right one",
        "left half of forty bytes and the right one",
    ]
    deduped_df = suffix_dedup.remove_duplicates(
        documents(spark, enumerate(texts)), window, home_bytes
    )
    assert rows_of(deduped_df, "doc_id", "spans", "kept") == brute_force(
        dict(enumerate(texts)), window
    )


def test_handles_long_texts_null_and_duplicate_ids_and_column_collisions(spark):
    long_text = prose(random.Random(2), 100_000)
    rows = [
        (1, long_text),
        (2, f"<{long_text[130_000:132_000]}>"),
        (3, "-" * 10**6),
        *[(4, "b" * 400)] * 2,
        (None, long_text),
    ]
    docs_df = documents(spark, rows).withColumns(
        {name: lit("mine") for name in ("spans", "kept", "data", "offset")}
    )
    deduped_df = suffix_dedup.remove_duplicates(docs_df).withColumn(
        "kept", length("kept")
    )
    assert rows_of(deduped_df, "doc_id", "spans", "kept", "data") == [
        (1, [(130_000, 132_000)], len(long_text) - 2_000, "mine"),
        (2, [(1, 2_001)], 2, "mine"),
        (3, [(0, 10**6)], 0, "mine"),
        (4, [], 400, "mine"),
    ]


def test_empty_input_has_no_duplicate_spans(spark):
    assert suffix_dedup.find_duplicate_spans(documents(spark, [])).collect() == []


def test_named_query_matches_brute_force_on_generated_documents(spark, data_root):
    table = pq.read_table(data_root / "sf0.001/documents.parquet").to_pydict()
    texts = dict(zip(table["doc_id"], table["text"], strict=True))
    expected = [
        (
            doc_id,
            size := len(texts[doc_id].encode()),
            size - len(remaining),
            len(spans),
            sha256(remaining).hexdigest(),
        )
        for doc_id, spans, remaining in brute_force(texts, 400)
    ]
    assert any(n_spans for *_, n_spans, _ in expected)
    assert (
        rows_of(queries.duplicate_removal_digests(spark, str(data_root / "sf0.001")))
        == expected
    )


@pytest.mark.usefixtures("as_if_large")
def test_deduplicates_edge_case_rows_without_reshuffling_text(spark):
    rng = random.Random(3)
    passage = prose(rng, 20)
    texts = {
        1: f"<{passage}>",
        2: passage,
        3: passage,
        4: passage,
        5: None,
        6: "",
        7: prose(rng, 20),
    }
    rows = [
        ({"k": 1}, *row)
        for row in (*texts.items(), (7, texts[7]), (5, None), (None, texts[7]))
    ]
    docs_df = spark.createDataFrame(
        rows, "`my.tags` map<string, int>, doc_id bigint, text string"
    )
    deduped_df = suffix_dedup.remove_duplicates(docs_df, 40)
    assert deduped_df.columns == ["doc_id", "my.tags", "text", "spans", "kept"]
    assert rows_of(deduped_df, "doc_id", "spans", "kept") == brute_force(texts, 40)

    deduped_df = suffix_dedup.remove_duplicates(
        spark.createDataFrame(texts.items(), "doc_id int, text string"), 40
    )
    plan = spark._jvm.PythonSQLUtils.explainString(
        deduped_df._jdf.queryExecution(), "formatted"
    )
    shuffle_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan)
    assert shuffle_inputs and not any(
        re.search(r"\b(doc|text|data)#", columns) for columns in shuffle_inputs
    )
    assert rows_of(deduped_df, "doc_id", "spans", "kept") == brute_force(texts, 40)


def test_null_type_column_passes_through(spark):
    docs_df = documents(spark, [(1, "a" * 41), (2, "b")]).withColumn("unset", lit(None))
    deduped_df = suffix_dedup.remove_duplicates(docs_df, 40)
    assert rows_of(deduped_df, "doc_id", "kept", "unset") == [
        (1, b"", None),
        (2, b"b", None),
    ]
