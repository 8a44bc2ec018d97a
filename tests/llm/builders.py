"""Builders for small test corpora. All texts are synthetic."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from draftlens.llm.corpus import SCHEMAS
from tests.builders import frame

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "one",
    "no break here\x1c",
    "Ünï 中文 😀 é \x00",
    "  Two  words\n",
]


def split_words(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(rng: random.Random, num_words: int, vocabulary: int = 5_000) -> str:
    """Generate a text of `num_words` random words."""
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def replace_random_words(rng: random.Random, text: str, num_edits: int) -> str:
    """Return the text after `num_edits` random word substitutions."""
    words = split_words(text)
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(50)}"
    return " ".join(words)


def documents(
    spark: SparkSession, rows: Iterable[tuple], partitions: int = 3
) -> DataFrame:
    """Build a documents DataFrame from rows that start with doc_id and text."""
    return frame(spark, SCHEMAS["documents"], rows).coalesce(partitions)


def components_and_degrees(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, tuple[int, int]]:
    """Map each id to (minimum id in its connected component, degree)."""
    neighbors = {node_id: set() for node_id in ids}
    for src, dst in edges:
        neighbors[src].add(dst)
        neighbors[dst].add(src)
    component_ids = {}
    for start in sorted(neighbors):
        stack = [start]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = start
                stack += neighbors[node]
    return {
        node_id: (component_ids[node_id], len(neighbors[node_id]))
        for node_id in neighbors
    }
