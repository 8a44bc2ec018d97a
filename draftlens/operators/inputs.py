"""Derived inputs shared by many named queries, read from a directory of landed tables."""

from pyspark.sql import DataFrame, SparkSession

from draftlens.operators import facts, ladder
from draftlens.sources.tables import read_for_parsing, read_table


def read_facts(spark: SparkSession, data_dir: str, *detail_cols: str) -> DataFrame:
    """Read all match files as fact rows, including the optional columns in `detail_cols`."""
    return facts.from_files(read_for_parsing(spark, data_dir), detail_cols)


def read_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ladder players with their resolved identities and ladder standing."""
    pages, cache, directory = (
        read_table(spark, data_dir, name)
        for name in ("ladder_pages", "identity_cache", "player_directory")
    )
    return ladder.resolve_identities(ladder.assemble_pages(pages), cache, directory)
