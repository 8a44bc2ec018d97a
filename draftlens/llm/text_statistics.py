"""Text quality statistics, computed with built-in Spark functions only."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    concat_ws,
    flatten,
    get,
    inline,
    length,
    lit,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from draftlens.llm import corpus
from draftlens.llm.corpus import let

_SYMBOL_PATTERN = r"[#*$%&|<>]"
_REPEAT_NGRAM_SIZE = 3


def text_statistics(column: str = "text") -> Column:
    """Return an expression that expands to the columns below in a `select`. All are 0 for a null or empty text.

    n_words: number of words.
    word_chars: total code points in those words.
    n_symbols: occurrences of the characters `#*$%&|<>`.
    n_capitals: upper-case letters.
    n_lines: lines containing at least one word.
    n_dup_lines: how many of those lines duplicate an earlier line.
    n_repeat_words: words covered by a word trigram that occurs more than once in the text.
    """
    text = corpus.text_or_empty(column)
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(corpus.WORD_PATTERN))

    def compute_counts(parts: Column) -> Column:
        counts = {
            "n_words": size(parts["words"]),
            "word_chars": length(concat_ws("", parts["words"])),
            "n_symbols": regexp_count(text, lit(_SYMBOL_PATTERN)),
            "n_dup_lines": size(parts["lines"]) - size(array_distinct(parts["lines"])),
            "n_repeat_words": _count_repeated_words(parts["words"]),
            "n_lines": size(parts["lines"]),
            "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
        }
        return struct(
            *(value.cast("bigint").alias(name) for name, value in counts.items())
        )

    # Emit the counts from a generator so Spark doesn't copy their expressions into downstream filters and projections.
    return inline(
        transform(
            array(struct(corpus.words(column).alias("words"), lines.alias("lines"))),
            compute_counts,
        )
    )


def _count_repeated_words(words: Column) -> Column:
    def count_covered_words(sorted_ngrams: Column) -> Column:
        def is_duplicate(entry: Column, index: Column) -> Column:
            prev_ngram = get(sorted_ngrams, index - 1)["window"]
            next_ngram = get(sorted_ngrams, index + 1)["window"]
            return (entry["window"] == prev_ngram) | (entry["window"] == next_ngram)

        starts = F.filter(sorted_ngrams, is_duplicate)["start"]
        positions = flatten(
            transform(
                starts, lambda start: sequence(start, start + _REPEAT_NGRAM_SIZE - 1)
            )
        )
        return size(array_distinct(positions))

    def count_from_ngrams(ngrams: Column) -> Column:
        entries = transform(
            ngrams,
            lambda ngram, start: struct(ngram.alias("window"), start.alias("start")),
        )
        all_distinct = size(array_distinct(ngrams)) == size(ngrams)
        return when(all_distinct, 0).otherwise(
            let(sort_array(entries), count_covered_words)
        )

    starts = sequence(lit(0), size(words) - _REPEAT_NGRAM_SIZE)
    ngrams = transform(
        starts,
        lambda start: concat_ws(
            " ", *(words[start + i] for i in range(_REPEAT_NGRAM_SIZE))
        ),
    )
    return when(size(words) <= _REPEAT_NGRAM_SIZE, 0).otherwise(
        let(ngrams, count_from_ngrams)
    )
