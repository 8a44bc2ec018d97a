"""Find and collapse periodic runs in text: consecutive repeats of words, typical of looping generators or templates."""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

from draftlens.llm import tandem_repeats
from draftlens.llm.batches import (
    Words,
    chunks,
    lists,
    lengths_to_offsets,
    release_memory,
)

# Small chunks keep the suffix array and its auxiliary arrays in the CPU cache.
_SEARCH_CHUNK_BYTES = 256 << 10
_RUN_TYPE = pa.struct({"start": pa.int64(), "length": pa.int64(), "period": pa.int64()})
_RESULT_TYPE = pa.struct({"runs": pa.list_(_RUN_TYPE), "collapsed": pa.string()})


def collapse_runs(
    docs: DataFrame, min_words: int = 6, min_repeats: int = 4
) -> DataFrame:
    """Add `runs` and `collapsed` columns to `docs`, replacing any existing columns with these names.

    A run is a maximal periodic span: no adjacent word continues its smallest period. `runs` lists those with at least
    `min_words` words and `min_repeats` periods as (start, length, period), in words, sorted by start and period.
    `collapsed` drops every word that falls after the first period of a run and joins the rest with single spaces.

    Null or empty text has no runs and collapses to an empty string. Ids are not used, so rows with null or duplicate
    ids are preserved, and empty input gives empty output. No shuffle is needed. Very long texts are not split, and take
    O(n log n) time and about 200 bytes per word, however repetitive they are.
    """
    if min_repeats < 2:
        raise ValueError("A run has at least two periods.")
    collapse_chunk = partial(_find_and_collapse_runs, min_words, min_repeats)

    def collapse_batch(texts: pa.Array) -> pa.Array:
        results = [
            collapse_chunk(chunk["text"])
            for chunk in chunks(
                [pa.record_batch({"text": texts})], size=_SEARCH_CHUNK_BYTES
            )
        ]
        release_memory()
        return pa.chunked_array(results, _RESULT_TYPE).combine_chunks()

    result = arrow_udf(collapse_batch, from_arrow_type(_RESULT_TYPE))("text")
    return docs.withColumns({"runs": result["runs"], "collapsed": result["collapsed"]})


def _find_and_collapse_runs(
    min_words: int, min_repeats: int, texts: pa.Array
) -> pa.StructArray:
    """Find and collapse runs in the concatenated texts, which use disjoint alphabets and unique sentinel separators."""
    words = Words(texts)
    codes = words.strings.dictionary_encode().indices.to_numpy()
    word_rows = np.repeat(np.arange(len(texts)), words.counts)
    sentinel_ids = np.arange(len(texts) + 1)
    start, length, period = tandem_repeats.find_runs(
        np.insert(word_rows << 32 | codes, words.offsets, -1 - sentinel_ids)
    )
    meets_min_length = length >= np.maximum(min_words, min_repeats * period)
    start, length, period = (
        start[meets_min_length],
        length[meets_min_length],
        period[meets_min_length],
    )
    run_rows = np.searchsorted(words.offsets + sentinel_ids, start) - 1
    first_word = start - run_rows - 1
    runs = pa.StructArray.from_arrays(
        [first_word - words.offsets[run_rows], length, period], type=_RUN_TYPE
    )

    start_counts, end_counts = (
        np.bincount(first_word + shift, minlength=len(codes) + 1)
        for shift in (period, length)
    )
    keep_mask = np.cumsum(start_counts - end_counts)[:-1] == 0
    collapsed = pc.binary_join(
        lists(
            lengths_to_offsets(keep_mask)[words.offsets],
            words.strings.filter(keep_mask).cast("string"),
        ),
        " ",
    )
    return pa.StructArray.from_arrays(
        [lists(np.searchsorted(run_rows, sentinel_ids), runs), collapsed],
        type=_RESULT_TYPE,
    )
