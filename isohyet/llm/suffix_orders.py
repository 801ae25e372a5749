"""Sort specifications for the difference cover (DC3) algorithm: triples, suffixes, and text windows.

The symbols of a block form interleaved circular sequences (*rings*): a position's successor is ``rings``
positions ahead, and the last wraps around. Only prefixes of a given length matter, so rings need no
sentinels. A position's *kind* is its residue: its index within its ring modulo 3. Positions with residue 1
or 2 are the *sampled* positions.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from isohyet.llm.arrays import (
    HASH_BASE,
    run_starts_to_offsets,
    concat_ranges,
    run_start_mask,
    scatter,
    splitmix64,
    stable_lexsort,
    argsort_strings,
    sliding_byte_view,
)

# Locations of the strings in a text block. ``number`` is their corpus order, and increases within a block.
STRINGS = np.dtype([("number", "<i8"), ("place", "<i8"), ("size", "<i8")])

# Among a suffix and its next two, one has residue 1 and one residue 2. Indexed by the residues of the two
# suffixes being compared, this selects the rank at an offset where both suffixes have a sampled position.
_DECIDING_RANK = np.array([[0, 0, 1], [1, 0, 0], [0, 1, 1]])


@dataclass(frozen=True)
class SymbolLayout:
    """Layout of the symbols in a cell: each is ``width`` bytes long, and one starts every ``step`` bytes."""

    rings: int
    width: int
    step: int

    def of_names(self, rank: np.dtype) -> SymbolLayout:
        """Return the layout of the next recursion level, which has one lexicographic name per sampled position."""
        return SymbolLayout(2 * self.rings, rank.itemsize, rank.itemsize)

    def size(self, cell: bytes) -> int:
        return len(cell) // self.step

    def sampled(self, indices: np.ndarray) -> np.ndarray:
        """Map sample indices to symbol positions."""
        return indices + (indices // (2 * self.rings) + 1) * self.rings

    def read(self, cell: bytes, positions: np.ndarray, count: int) -> np.ndarray:
        """Read ``count`` successive symbols from each position as a single byte string."""
        stride = self.rings * self.step
        wrapped = cell + cell[: count * stride] * count
        if stride == self.width:
            return sliding_byte_view(wrapped, f"S{count * self.width}")[
                positions * self.step
            ]
        symbols = np.frombuffer(wrapped, f"S{self.width}")
        return _concat_row_bytes(
            *(symbols[i * self.rings :].take(positions) for i in range(count))
        )


class _RankSort(ABC):
    """Base class for sorts that rank each position as ``bucket * stride`` plus its rank within the bucket.

    Equal records get equal ranks. Ranks are big-endian, so they also compare correctly as byte strings.
    """

    layout: np.dtype

    def __init__(self, level: SymbolLayout, rank: np.dtype):
        self._level, self._rank = level, rank

    @abstractmethod
    def indices(self, cells: Sequence[bytes]) -> np.ndarray: ...

    @abstractmethod
    def records(self, cells: Sequence[bytes], indices: np.ndarray) -> np.ndarray: ...

    @abstractmethod
    def order(self, records: np.ndarray) -> np.ndarray: ...

    def shortlist(self, cells: Sequence[bytes]) -> tuple[np.ndarray, bytes]:
        distinct, first_indices, codes = _unique_records(
            self.records(cells, self.indices(cells))
        )
        # Codes are mostly sequential, so delta encoding makes them highly compressible.
        return (
            first_indices[self.order(distinct)],
            np.diff(codes, prepend=np.int32(0)).tobytes(),
        )

    def answers(self, records: np.ndarray, bucket: int, num_buckets: int) -> np.ndarray:
        stride = min(np.iinfo(self._rank).max // num_buckets, 1 << 32)
        if len(records) > stride:
            raise OverflowError(
                f"a bucket of {len(records)} suffixes exceeds its range of ranks"
            )
        return (bucket * stride - 1 + _change_mask(records).cumsum()).astype(self._rank)

    def result(self, indices: np.ndarray, responses: bytes, state: bytes) -> bytes:
        codes = np.frombuffer(state, np.int32).cumsum()
        return (
            scatter(codes[indices], np.frombuffer(responses, self._rank))
            .take(codes)
            .tobytes()
        )


class TripleSort(_RankSort):
    """Assigns a lexicographic name to the triple at every position of a level, or only at ``sampled`` ones."""

    def __init__(self, level: SymbolLayout, rank: np.dtype, *, sampled: bool):
        super().__init__(level, rank)
        self._sampled = sampled
        self.layout = np.dtype(f"S{3 * level.width}")

    def indices(self, cells: Sequence[bytes]) -> np.ndarray:
        size = self._level.size(cells[0])
        return np.arange(size * 2 // 3 if self._sampled else size)

    def records(self, cells: Sequence[bytes], indices: np.ndarray) -> np.ndarray:
        return self._level.read(
            cells[0], self._level.sampled(indices) if self._sampled else indices, 3
        )

    def order(self, records: np.ndarray) -> np.ndarray:
        return argsort_strings(records)

    def at_most(self, records: np.ndarray, splitters: np.ndarray) -> np.ndarray:
        return records <= splitters


class SuffixSort(_RankSort):
    """Ranks all suffixes of a level, given cells holding its symbols and the ranks of its sampled suffixes.

    Any two suffixes can be compared using two symbols and one rank. Suffixes that are equal over the prefix
    length covered by the ranks are ordered arbitrarily.
    """

    def __init__(self, level: SymbolLayout, rank: np.dtype):
        super().__init__(level, rank)
        self.layout = np.dtype(
            [("head", f"S{2 * level.width}"), ("ranks", rank, 2), ("kind", np.uint8)]
        )

    def indices(self, cells: Sequence[bytes]) -> np.ndarray:
        return np.arange(self._level.size(cells[0]))

    def records(self, cells: Sequence[bytes], indices: np.ndarray) -> np.ndarray:
        num_rings = self._level.rings
        ranks = np.frombuffer(cells[1], self._rank)
        triple_indices = indices // (3 * num_rings)
        residues = indices // num_rings - 3 * triple_indices
        sample_indices = indices - (triple_indices + residues) * num_rings
        records = np.empty(len(indices), self.layout)
        records["head"], records["kind"] = (
            self._level.read(cells[0], indices, 2),
            residues,
        )
        records["ranks"][:, 0] = ranks.take(
            sample_indices + (residues == 2) * (2 * num_rings), mode="wrap"
        )
        records["ranks"][:, 1] = ranks.take(sample_indices + num_rings)
        return records

    def order(self, records: np.ndarray) -> np.ndarray:
        """Sort the sampled suffixes by rank, sort the unsampled suffixes, and merge the two."""
        residues = records["kind"].copy()
        sampled = np.flatnonzero(residues)
        unsampled = np.flatnonzero(residues == 0)
        sampled = sampled[
            stable_lexsort(
                records["ranks"][sampled, residues[sampled] - 1].astype(np.uint64)
            )
        ]
        unsampled = unsampled[
            argsort_strings(self._keys(records.take(unsampled), 0, 0))
        ]
        unsampled_records = records.take(unsampled)
        insert_positions = np.zeros(len(unsampled), np.int64)
        for residue in (1, 2):
            sampled_records = records.take(sampled[residues[sampled] == residue])
            # A stable sort merges two sorted runs in linear time.
            runs = np.concatenate(
                [
                    self._keys(unsampled_records, 0, residue),
                    self._keys(sampled_records, residue, 0),
                ]
            )
            merge_order = np.argsort(runs, kind="stable")
            insert_positions += np.flatnonzero(
                merge_order < len(unsampled)
            ) - np.arange(len(unsampled))
        return np.insert(sampled, insert_positions, unsampled)

    def at_most(self, records: np.ndarray, splitters: np.ndarray) -> np.ndarray:
        residues = records["kind"]
        splitter_residues = splitters["kind"]
        return self._keys(records, residues, splitter_residues) <= self._keys(
            splitters, splitter_residues, residues
        )

    @staticmethod
    def _keys(
        records: np.ndarray, residue: np.ndarray | int, other_residue: np.ndarray | int
    ) -> np.ndarray:
        """Build the sort keys for comparing suffixes of ``residue`` with those of ``other_residue``."""
        rows = np.arange(len(records)) if np.ndim(residue) else slice(None)
        return _concat_row_bytes(
            records["head"],
            records["ranks"][rows, _DECIDING_RANK[residue, other_residue]],
        )


class WindowSort:
    """Builds a bitmap of the positions in a text block whose ``length``-byte window is a first occurrence.

    The cells are those of :class:`SuffixSort` plus the block's :data:`STRINGS`. Equal prefixes are adjacent in
    suffix order. They are compared byte by byte within a block, and by a 64-bit fingerprint across blocks.
    """

    def __init__(self, suffixes: SuffixSort, length: int):
        self._suffixes, self._length = suffixes, length
        self.layout = np.dtype(
            [("suffix", suffixes.layout), ("prefix", "<u8"), ("number", "<i8")]
        )

    def shortlist(self, cells: Sequence[bytes]) -> tuple[np.ndarray, bytes]:
        strings = np.frombuffer(cells[2], STRINGS)
        positions = concat_ranges(strings["place"], strings["size"] - self._length + 1)
        distinct, first_indices, _ = _unique_records(
            self._suffixes.records(cells, positions)
        )
        suffix_array = positions[first_indices][self._suffixes.order(distinct)]
        prefixes = sliding_byte_view(cells[0], f"S{self._length}")[suffix_array]
        return (
            np.minimum.reduceat(suffix_array, np.flatnonzero(_change_mask(prefixes))),
            b"",
        )

    def records(self, cells: Sequence[bytes], indices: np.ndarray) -> np.ndarray:
        strings = np.frombuffer(cells[2], STRINGS)
        string_ids = strings["number"][
            np.searchsorted(strings["place"], indices, "right") - 1
        ]
        fields = (
            self._suffixes.records(cells, indices),
            self._fingerprints(cells[0], indices),
            string_ids,
        )
        return _concat_row_bytes(*fields).view(self.layout)

    def order(self, records: np.ndarray) -> np.ndarray:
        return self._suffixes.order(
            _concat_row_bytes(records["suffix"]).view(self._suffixes.layout)
        )

    def at_most(self, records: np.ndarray, splitters: np.ndarray) -> np.ndarray:
        """Compare records with splitters, keeping all suffixes that share a splitter's prefix in its bucket."""
        in_left = self._suffixes.at_most(records["suffix"], splitters["suffix"])
        return in_left | (records["prefix"] == splitters["prefix"])

    def answers(self, records: np.ndarray, bucket: int, num_buckets: int) -> np.ndarray:
        string_ids = records["number"].copy()
        run_offsets = run_starts_to_offsets(run_start_mask(records["prefix"]))
        return string_ids == np.repeat(
            np.minimum.reduceat(string_ids, run_offsets[:-1]), np.diff(run_offsets)
        )

    def result(self, indices: np.ndarray, responses: bytes, state: bytes) -> bytes:
        is_first = np.zeros(indices.max() + 1, bool)
        is_first[indices] = np.frombuffer(responses, bool)
        return np.packbits(is_first).tobytes()

    def _fingerprints(self, text: bytes, positions: np.ndarray) -> np.ndarray:
        num_words = -(-self._length // 8)
        windows = (
            sliding_byte_view(text + bytes(8), f"S{8 * num_words}")[positions]
            .view("<u8")
            .reshape(-1, num_words)
        )
        windows[:, -1] <<= 8 * (8 * num_words - self._length)
        fingerprints = np.full(len(positions), HASH_BASE)
        for word in windows.T:
            fingerprints = splitmix64(fingerprints ^ word)
        return fingerprints


def _concat_row_bytes(*columns: np.ndarray) -> np.ndarray:
    """Concatenate each row's values into a single byte string."""
    rows = np.rec.fromarrays([column.view(f"S{column.itemsize}") for column in columns])
    return np.asarray(rows).view(f"S{rows.itemsize}")


def _to_fixed_size_binary(records: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(records.view(np.uint8))]
    return pa.Array.from_buffers(pa.binary(records.itemsize), len(records), buffers)


def _records_differ(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return pc.not_equal(
        _to_fixed_size_binary(left), _to_fixed_size_binary(right)
    ).to_numpy(zero_copy_only=False)


def _change_mask(records: np.ndarray) -> np.ndarray:
    """Return whether each record differs from the previous one."""
    return np.append(True, _records_differ(records[1:], records[:-1]))


def _first_occurrence_indices(codes: np.ndarray) -> np.ndarray:
    """Return the index of each code's first occurrence, assuming codes are assigned in increasing order."""
    return np.flatnonzero(run_start_mask(np.maximum.accumulate(codes)))


def _unique_records(records: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct records, their first-occurrence indices, and the inverse indices.

    Records are hashed by their first and last eight bytes. Most equal the first record in their hash slot,
    so only collisions need dictionary encoding.
    """
    count = len(records)
    hash_bits = len(records).bit_length()
    head, tail = (
        np.ndarray(count, "<u8", records, offset, records.strides)
        for offset in (0, records.itemsize - 8)
    )
    slots = ((head * HASH_BASE + tail) * HASH_BASE >> 64 - hash_bits).view(np.int64)
    first_in_slot = np.full(1 << hash_bits, count, np.int32)
    np.minimum.at(first_in_slot, slots, np.arange(count, dtype=np.int32))
    canonical_indices = first_in_slot.take(slots)
    collisions = np.flatnonzero(
        _records_differ(records, records.take(canonical_indices))
    )
    codes = (
        _to_fixed_size_binary(records.take(collisions))
        .dictionary_encode()
        .indices.to_numpy()
    )
    canonical_indices[collisions] = collisions[_first_occurrence_indices(codes)][codes]
    is_first = canonical_indices == np.arange(count, dtype=np.int32)
    first_indices = np.flatnonzero(is_first)
    return (
        records.take(first_indices),
        first_indices,
        (is_first.cumsum(dtype=np.int32) - 1).take(canonical_indices),
    )
