"""Brute-force reference implementation of periodic run detection."""

from collections.abc import Sequence
from hashlib import sha256
from itertools import groupby

from tests.llm.builders import split_words


def find_maximal_runs(items: Sequence) -> list[tuple[int, int, int]]:
    """Return (start, length, period) for each maximal run of at least two periods, sorted by start and period."""
    periods = {}
    for period in range(1, len(items) // 2 + 1):
        start = 0
        for is_equal, group in groupby(
            left == right for left, right in zip(items, items[period:], strict=False)
        ):
            count = len(list(group))
            if is_equal and count >= period:
                periods.setdefault((start, count + period), period)
            start += count
    return sorted(
        ((*span, period) for span, period in periods.items()),
        key=lambda run: (run[0], run[2]),
    )


def run_digest(text: str | None) -> tuple:
    """Return the number of long runs, the longest with its exponent, and digests of the runs and retained words."""
    words = split_words(text)
    runs = [
        (start, length, period)
        for start, length, period in find_maximal_runs(words)
        if length >= max(6, 4 * period)
    ]
    dropped_positions = {
        pos
        for start, length, period in runs
        for pos in range(start + period, start + length)
    }
    runs_csv = "".join(f"{start},{length},{period}\n" for start, length, period in runs)
    retained_text = " ".join(
        word for pos, word in enumerate(words) if pos not in dropped_positions
    )
    longest = min(runs, key=lambda run: (-run[1], run[0], run[2]), default=None)
    longest_stats = (
        (*longest, 1000 * longest[1] // longest[2]) if longest else (None,) * 4
    )
    return (
        len(runs),
        *longest_stats,
        *(sha256(part.encode()).hexdigest() for part in (runs_csv, retained_text)),
    )
