"""Utilities for processing text in Arrow batches with bounded memory."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from chatgauge.llm.columns import null_to_empty

# Word-level arrays use about 30 times as much memory as the input text.
SLICE_BYTES = 3 * 2**20

# Above this length, hashing strings individually is faster than vectorized hashing.
_SHORT_BYTES = 48
_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)
_HASH_MULTIPLIERS = np.array([0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64)


class WordBatch(NamedTuple):
    """Dictionary-encoded words in order: word `i` is `distinct[ids[i]]`, from text `owners[i]`."""

    distinct: pa.Array
    ids: np.ndarray
    owners: np.ndarray


def split_words(texts: pa.Array) -> WordBatch:
    """Split texts on ASCII whitespace."""
    tokens = pc.ascii_split_whitespace(texts)
    is_word = pc.not_equal(tokens.flatten(), "")
    words = tokens.flatten().filter(is_word).dictionary_encode()
    text_indices = pc.list_parent_indices(tokens).filter(is_word)
    return WordBatch(
        words.dictionary,
        words.indices.to_numpy().astype(np.int64),
        text_indices.to_numpy(),
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string, vectorized in 8-byte chunks for short strings."""
    lengths = pc.binary_length(strings).to_numpy().astype(np.int64)
    starts = np.cumsum(lengths) - lengths
    padded = pa.concat_arrays([strings, pa.array([" " * 8], strings.type)]).buffers()[2]
    uint64_view = np.ndarray(padded.size - 7, "<u8", padded, strides=1)
    hashes = (lengths + 1).view(np.uint64) * _HASH_MULTIPLIERS[0]
    remaining = slice(None)
    for offset in range(0, _SHORT_BYTES, 8):
        chunk = uint64_view[starts[remaining] + offset] & _LOW_BYTE_MASKS.take(
            lengths[remaining] - offset, mode="clip"
        )
        mixed = hashes[remaining] ^ chunk
        for multiplier in _HASH_MULTIPLIERS:
            mixed *= multiplier
            mixed ^= mixed >> 32
        hashes[remaining] = mixed
        remaining = np.flatnonzero(lengths > offset + 8)
    long_strings = (
        strings.take(remaining).cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    )
    hashes[remaining] = np.fromiter(
        map(xxhash.xxh3_64_intdigest, long_strings), np.uint64, len(long_strings)
    )
    return hashes


def dense_ids(values: pa.Array | np.ndarray) -> np.ndarray:
    """Encode values as consecutive zero-based IDs, in order of first appearance."""
    values = values if isinstance(values, pa.Array) else pa.array(values)
    return values.dictionary_encode().indices.to_numpy().astype(np.int64)


def sum_by_group(
    group_ids: np.ndarray, values: np.ndarray | None, num_groups: int
) -> np.ndarray:
    """Sum integer `values` per group, or count each group's elements if `values` is None."""
    return np.bincount(group_ids, values, num_groups).astype(np.int64)


def lists(group_ids: np.ndarray, values: pa.Array, num_groups: int) -> pa.ListArray:
    """Collect `values` into one list per group. The input must be sorted by group ID."""
    offsets = np.searchsorted(group_ids, np.arange(num_groups + 1))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def records(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    """Build a struct array from one array per field."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def slice_by_byte_size(
    texts: pa.Array, slice_bytes: int = SLICE_BYTES
) -> Iterator[np.ndarray]:
    """Yield text indices in slices that exceed `slice_bytes` by at most one text.

    Texts are never split. They are grouped by similar length, which benefits vectorized code that
    iterates over all texts in a slice in lockstep.
    """
    lengths = pc.binary_length(texts).to_numpy()
    order = np.argsort(lengths, kind="stable")
    slice_ids = np.cumsum(lengths[order], dtype=np.int64) // slice_bytes
    yield from np.split(order, np.flatnonzero(np.diff(slice_ids)) + 1)


def as_unicode(text: Column | str) -> Column:
    """Sanitize text for Python: replace null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(null_to_empty(text))


def map_texts(
    text: Column | str,
    batch_fn: Callable[[pa.Array], pa.Array],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply `batch_fn` as an Arrow UDF that returns one `return_type` value per text.

    The input is sanitized with `as_unicode`, so `batch_fn` never receives nulls.
    """

    @F.arrow_udf(return_type)
    def apply_in_slices(texts: pa.Array) -> pa.Array:
        slices = list(slice_by_byte_size(texts, slice_bytes))
        results = pa.concat_arrays(
            [batch_fn(texts.take(indices)) for indices in slices]
        )
        return results.take(np.argsort(np.concatenate(slices)))

    # Mark the UDF nondeterministic so Spark does not evaluate it again for a filter on its result.
    return apply_in_slices.asNondeterministic()(as_unicode(text))
