"""Array utilities shared by the kernels. *Offsets* are the n + 1 boundaries of n consecutive segments."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# An odd multiplier with well-mixed bits, for polynomial hashes modulo 2**64.
HASH_BASE = np.uint64(0x9E3779B97F4A7C15)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for every (start, length) pair."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment as int64 or float64. Empty segments sum to 0."""
    sums = np.zeros(
        len(offsets) - 1, np.float64 if values.dtype.kind == "f" else np.int64
    )
    non_empty = np.diff(offsets) > 0
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=sums.dtype)
    return sums


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row of each run of equal rows."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def run_starts_to_offsets(is_run_start: np.ndarray) -> np.ndarray:
    return np.append(np.flatnonzero(is_run_start), len(is_run_start))


def duplicate_mask(is_run_start: np.ndarray) -> np.ndarray:
    """Return a mask marking every row in a run of two or more rows."""
    return ~(is_run_start & np.roll(is_run_start, -1))


def stable_lexsort(*columns: np.ndarray) -> np.ndarray:
    """Return stable sort indices for non-negative integer columns, with the first as the primary sort key."""
    order = None
    digit_bits = 64 - len(columns[0]).bit_length()
    for column in reversed(columns):
        bits = int(column.max(initial=1)).bit_length()
        for shift in range(0, bits, digit_bits):
            digit_order = _argsort_digits(
                (column if order is None else column.take(order)) >> shift, bits - shift
            )
            order = digit_order if order is None else order.take(digit_order)
    return order


def _argsort_digits(digits: np.ndarray, bits: int) -> np.ndarray:
    """Argsort one radix digit. Sorting packed (digit, row index) words is much faster than ``np.argsort``."""
    if bits <= 16:
        return np.argsort(digits.astype(np.uint16), kind="stable")
    row_bits = len(digits).bit_length()
    packed = digits.astype(np.uint64, copy=False)
    packed <<= row_bits
    packed |= np.arange(len(digits), dtype=np.uint64)
    packed.sort()
    packed &= (1 << row_bits) - 1
    return packed.view(np.int64)


def argsort_strings(strings: np.ndarray) -> np.ndarray:
    """Return stable sort indices for fixed-width byte strings, presorting by prefix for speed."""
    if not len(strings):
        return np.zeros(0, np.int64)
    prefixes = strings.astype("S8").view(">u8").astype(np.uint64)
    prefixes -= prefixes.min()
    excess_bits = int(prefixes.max()).bit_length() + len(strings).bit_length() - 64
    prefix_order = stable_lexsort(prefixes >> max(excess_bits, 0))
    return prefix_order.take(np.argsort(strings.take(prefix_order), kind="stable"))


def scatter(indices: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return an array with ``values[i]`` at ``indices[i]``. The indices must be a permutation."""
    result = np.empty_like(values)
    result[indices] = values
    return result


def sliding_byte_view(data: bytes, dtype: str) -> np.ndarray:
    """Return a view of overlapping ``dtype`` values, one starting at each byte offset."""
    return np.ndarray(len(data) - np.dtype(dtype).itemsize + 1, dtype, data, strides=1)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a uint64 bijection where each output bit depends on all input bits."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def hash_power(exponent: int) -> np.uint64:
    return np.uint64(pow(int(HASH_BASE), exponent, 1 << 64))


def rolling_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Compute the polynomial hash of each sliding window of ``width`` values by repeated doubling."""
    if len(values) < width:
        return np.zeros(0, np.uint64)
    hashes = element_hashes = values.astype(np.uint64)
    span = 1
    for bit in f"{width:b}"[1:]:
        hashes = hashes[:-span] * hash_power(span) + hashes[span:]
        span *= 2
        if bit == "1":
            hashes = hashes[:-1] * HASH_BASE + element_hashes[span:]
            span += 1
    return hashes


def fast_window_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` bytes, eight bytes at a time. Callers must tolerate collisions."""
    span = min(width, 8)
    hashes = sliding_byte_view(data.tobytes() + bytes(8 - span), "<u8") << 8 * (
        8 - span
    )
    hashes ^= hashes >> 29
    while step := min(span, width - span):
        hashes = hashes[:-step] * hash_power(span) + hashes[step:]
        span = span + step
    return hashes * HASH_BASE


def fast_window_hashes_at(
    data: np.ndarray, starts: np.ndarray, width: int
) -> np.ndarray:
    """Hash the ``width`` bytes at each offset in ``starts``. Callers must tolerate collisions."""
    n_words = -(-width // 8)
    words = (
        sliding_byte_view(data.tobytes() + bytes(8), f"S{8 * n_words}")[starts]
        .view("<u8")
        .reshape(-1, n_words)
    )
    words[:, -1] <<= 8 * (8 * n_words - width)
    words ^= words >> 29
    return splitmix64(words @ np.full(n_words, HASH_BASE).cumprod())


def pack_hash_positions(hashes: np.ndarray) -> np.ndarray:
    """Replace each hash's low 32 bits with its index, so that a minimum also gives its first position."""
    return hashes & np.uint64(0xFFFFFFFF << 32) | np.arange(
        len(hashes), dtype=np.uint64
    )


def sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the first minimum in each window of ``width`` hashes, comparing the high 32 bits."""
    return sliding_min(pack_hash_positions(hashes), width).astype(np.uint32)


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``width`` values."""
    span = 1
    while step := min(span, width - span):
        values = np.minimum(values[:-step], values[step:])
        span = span + step
    return values


def find_sorted_indices(sorted_keys: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return the index of each key in ``sorted_keys``, or -1 if it is missing."""
    if not len(sorted_keys):
        return np.full(keys.shape, -1)
    indices = np.minimum(np.searchsorted(sorted_keys, keys), len(sorted_keys) - 1)
    return np.where(sorted_keys[indices] == keys, indices, -1)


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices with a total size of at most ``limit``. An oversized item gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array with one element per segment of ``values``. Matrices are split by row."""
    values = np.ascontiguousarray(values)
    byte_offsets = np.asarray(offsets, np.int64) * (
        values.itemsize * int(np.prod(values.shape[1:]))
    )
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(values.reshape(-1).view(np.uint8)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(byte_offsets) - 1, buffers)


def from_binary(
    cells: pa.Array | pa.ChunkedArray, dtype=np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Decode an Arrow binary array into flat ``dtype`` values and their segment offsets."""
    cells = cells.cast(pa.large_binary())
    if isinstance(cells, pa.ChunkedArray):
        cells = cells.combine_chunks()
    _, offsets, data = cells.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(cells) + 1, 8 * cells.offset)
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // np.dtype(dtype).itemsize


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_list_array(lists: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened values and offsets of a list array, treating null lists as empty."""
    return lists.flatten(), lengths_to_offsets(
        lists.value_lengths().fill_null(0).to_numpy()
    )
