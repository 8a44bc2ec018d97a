"""A blocked Bloom filter for testing match id membership without reading the full id set.

Each id sets a few bits in one 64-bit word. The words are stored as a table of pages, so building is an aggregation,
probing is a join, and the filter never has to fit on one machine. It uses 2 bytes per id, has no false negatives, and
has a false positive rate of about 0.4%.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, expr, lit, pmod, size, xxhash64

FILTER_SCHEMA = "page bigint, words array<bigint>"

_IDS_PER_WORD = 4
_BITS_PER_ID = 6
_WORDS_PER_PAGE = 4_096
# A few extra words stabilize the false positive rate of very small filters.
_EXTRA_WORDS = 16


def build_bloom_filter(ids: DataFrame) -> DataFrame:
    """Build a Bloom filter on the `match_id` column of `ids`, sized by row count."""
    num_words = ids.count() // _IDS_PER_WORD + _EXTRA_WORDS
    zero_words = ids.sparkSession.range(num_words).selectExpr(
        "id AS word", "0L AS bits"
    )
    filter_words = (
        ids.select(_word(num_words), _bits())
        .union(zero_words)
        .groupBy("word")
        .agg(bit_or("bits").alias("bits"))
    )
    pages = filter_words.groupBy(expr(f"word DIV {_WORDS_PER_PAGE} AS page"))
    return pages.agg(expr("sort_array(collect_list(struct(word, bits))).bits AS words"))


def probe_bloom_filter(ids: DataFrame, bloom_filter: DataFrame) -> DataFrame:
    """Return each distinct `match_id` with a `maybe_processed` flag; false means it is definitely not in the set."""
    num_words = bloom_filter.agg(F.sum(size("words"))).first()[0] or 1
    filter_words = bloom_filter.selectExpr(
        "page", "posexplode(words) AS (place, stored)"
    ).selectExpr(f"page * {_WORDS_PER_PAGE} + place AS word", "stored")
    probes = (
        ids.select("match_id").distinct().select("match_id", _word(num_words), _bits())
    )
    return probes.join(filter_words, "word", "left").selectExpr(
        "match_id", "(stored & bits) <=> bits AS maybe_processed"
    )


def _word(num_words: int) -> Column:
    return pmod(xxhash64("match_id"), lit(num_words)).alias("word")


def _bits() -> Column:
    """Return the id's bitmask within its word; each six-bit slice of a second hash selects one bit position."""
    positions = (
        f"int(shiftright(xxhash64('bits', match_id), {6 * bit}) & 63)"
        for bit in range(_BITS_PER_ID)
    )
    return expr(
        " | ".join(f"shiftleft(1L, {position})" for position in positions)
    ).alias("bits")
