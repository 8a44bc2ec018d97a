"""What tasks do with Arrow batches: cut them to size, walk their groups, and split and hash their words."""

import ctypes
from collections.abc import Callable, Iterable, Iterator
from functools import wraps
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

Batches = Iterator[pa.RecordBatch]

# Text is worked on in chunks of this size; the arrays derived from a chunk take about twenty times as much.
CHUNK_BYTES = 4 << 20

_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


def release_memory() -> None:
    """Hand freed memory back to the system. Allocators keep it, and an idle worker would hold it beside a busy JVM."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.pythonapi, "malloc_trim", None):
        trim(0)


def releases_memory(task: Callable[..., Batches]) -> Callable[..., Batches]:
    """Have a function over a task's batches `release_memory` when it is done."""

    @wraps(task)
    def run(*arguments) -> Batches:
        yield from task(*arguments)
        release_memory()

    return run


def chunks(
    batches: Iterable[pa.RecordBatch], column: str = "text", size: int = CHUNK_BYTES
) -> Batches:
    """Slices of whole rows that hold about `size` bytes of `column` each."""
    for batch in batches:
        lengths = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        for start, end in runs(lengths_to_offsets(lengths)[:-1] // size):
            yield batch.slice(start, end - start)


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], size: int = CHUNK_BYTES
) -> Batches:
    """Small batches put together until they hold `size` bytes."""
    held, held_bytes = [], 0
    for batch in batches:
        held.append(batch)
        held_bytes += batch.nbytes
        if held_bytes >= size:
            yield pa.concat_batches(held)
            held, held_bytes = [], 0
    if held:
        yield pa.concat_batches(held)


def groups(batches: Iterable[pa.RecordBatch], *keys: str) -> Iterator[Batches]:
    """The slices of each group, from batches that are sorted by `keys`, which are not null."""

    def slices() -> Iterator[tuple[tuple, pa.RecordBatch]]:
        for batch in batches:
            values = [batch[key].to_numpy(zero_copy_only=False) for key in keys]
            for start, end in runs(*values):
                yield tuple(column[start] for column in values), batch.slice(
                    start, end - start
                )

    return (
        map(itemgetter(1), group) for _, group in groupby(slices(), key=itemgetter(0))
    )


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """The first place, and every place at which a column differs from the place before."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(changed)


def runs(*columns: np.ndarray) -> Iterator[tuple[int, int]]:
    """Start and end of each stretch in which no column changes."""
    return pairwise([*run_starts(*columns).tolist(), len(columns[0])])


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where items of these lengths start when laid end to end, and where the last one ends."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def concatenate_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The integers of all ranges, one range after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def lists(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """`values` cut into lists at `offsets`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def concatenate_lists(parts: pa.ListArray, offsets: np.ndarray) -> pa.ListArray:
    """One list for each stretch of `parts` between two offsets, such as a text's ids from those of its words."""
    return lists(parts.offsets.to_numpy()[offsets], parts.values)


class Words:
    """The words of some texts, end to end. Those of text i lie between `offsets[i]` and `offsets[i + 1]`."""

    def __init__(self, texts: pa.Array):
        split = pc.ascii_split_whitespace(texts.fill_null(""))
        present = pc.greater(pc.binary_length(split.values), 0)
        blanks = np.flatnonzero(~present.to_numpy(zero_copy_only=False))
        offsets = split.offsets.to_numpy()
        self.strings = split.values.filter(present) if len(blanks) else split.values
        self.offsets = offsets - np.searchsorted(blanks, offsets)
        self.counts = np.diff(self.offsets)


class HashedWords(Words):
    """Words with `codes`, which are equal exactly for equal words, and hashes, which are the same in every task."""

    def __init__(self, texts: pa.Array):
        super().__init__(texts)
        encoded = self.strings.dictionary_encode()
        self.codes = encoded.indices.to_numpy()
        vocabulary = encoded.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
        )
        self._sums = np.zeros(len(self.codes) + 1, np.uint64)
        np.cumsum(
            hashes[self.codes] * self._powers(_HASH_MULTIPLIER), out=self._sums[1:]
        )
        self._inverse_powers = self._powers(pow(_HASH_MULTIPLIER, -1, 1 << 64))

    def span_hashes(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """A 64-bit polynomial hash of the `lengths` words from each start."""
        hashes = (
            self._sums[starts + lengths] - self._sums[starts]
        ) * self._inverse_powers[starts]
        return ((hashes ^ (hashes >> 32)) * np.uint64(_HASH_MULTIPLIER)).view(np.int64)

    def _powers(self, base: int) -> np.ndarray:
        return np.cumprod(np.full(len(self.codes), base, np.uint64))
