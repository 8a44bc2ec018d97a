"""Quarantine malformed documents. This is the first step of every job that stores data derived from documents."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from draftlens.operators import documents


@contextmanager
def screening(
    parsed: DataFrame, set_aside: Callable[[DataFrame], object] | None
) -> Iterator[DataFrame]:
    """Pass malformed documents to the `set_aside` callback and yield all parsed documents without their payloads.

    Parsed fields are cached inside the `with` block, so each document is parsed once regardless of the number of
    outputs. Only malformed documents retain their payload in the cache. Lineage is preserved, so cached partitions
    are recomputed if an executor is lost.
    """
    parsed = documents.clear_well_formed_payloads(parsed).persist()
    try:
        if set_aside is not None:
            set_aside(documents.malformed(parsed))
        yield parsed.drop("payload")
    finally:
        parsed.unpersist()
