"""Dictionary-encode words incrementally, without rehashing the existing vocabulary for each batch."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from isohyet.llm.arrays import HASH_BASE, from_binary, sliding_byte_view, to_binary

# A key stores a word's prefix, with the length in its last byte. Only words shorter than the key fit fully.
_KEY_BYTES = 16
_KEY_MASKS = np.tril(np.full((_KEY_BYTES + 1, _KEY_BYTES), 0xFF, np.uint8), -1)
_KEY_MASKS[:, -1] = 0

_SLOT_BITS = 21
_WORDS_AT_ONCE = 1 << 14
_OPENING_WORDS = 1 << 16


class Lexicon:
    """The distinct ``words`` seen by a task, with ids assigned in order of first appearance.

    Most words are resolved by a single hash table probe. Words that are too long for a key, or whose slot
    is already occupied, fall back to Arrow dictionary encoding, so different words never share an id.
    """

    def __init__(self):
        self.words = pa.array([], pa.large_binary())
        self._slots = np.zeros(
            1 << _SLOT_BITS, np.int32
        )  # Word id + 1, or 0 for an empty slot
        self._keys = np.full(
            (1, 2), ~np.uint64(0)
        )  # Indexed by slot value; the sentinel at 0 never matches
        self._unslotted = np.zeros(0, np.int64)

    def __len__(self) -> int:
        return len(self.words)

    def numbers(
        self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return ids for the words in ``data``, adding new words. Spans must be ordered and not overlap."""
        prefixes = _leading_bytes(data)
        word_ids = np.empty(len(starts), np.int64)
        # Warm up an empty lexicon on the first words, so frequent words take the fast path in the rest.
        warmup_size = 0 if len(self) else _OPENING_WORDS
        for chunk in (slice(warmup_size), slice(warmup_size, None)):
            word_ids[chunk] = self._recognised(prefixes, starts[chunk], lengths[chunk])
            if len(misses := np.flatnonzero(word_ids[chunk] < 0)):
                word_ids[chunk][misses] = self._looked_up(
                    data, starts[chunk][misses], lengths[chunk][misses]
                )
        return word_ids

    def extend(self, words: pa.Array) -> None:
        """Append words, which must be distinct and not already in the lexicon."""
        data, offsets = from_binary(words)
        lengths = np.diff(offsets)
        slot_values = np.arange(len(words)) + len(self) + 1
        keys, slots = _keys_and_slots(_leading_bytes(data), offsets[:-1], lengths)
        # Write in reverse so the earliest word wins a collision, as early words tend to be more frequent.
        insert_indices = np.flatnonzero(
            (lengths < _KEY_BYTES) & (self._slots.take(slots) == 0)
        )[::-1]
        self._slots[slots[insert_indices]] = slot_values[insert_indices]
        self._unslotted = np.append(
            self._unslotted, slot_values[self._slots.take(slots) != slot_values] - 1
        )
        self._keys, self.words = np.vstack([self._keys, keys]), pa.concat_arrays(
            [self.words, words]
        )

    def _recognised(
        self, prefixes: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Probe the hash table and return each word's id, or -1 on a miss."""
        word_ids = np.empty(len(starts), np.int32)
        for chunk_start in range(0, len(starts), _WORDS_AT_ONCE):
            chunk = slice(chunk_start, chunk_start + _WORDS_AT_ONCE)
            keys, slots = _keys_and_slots(prefixes, starts[chunk], lengths[chunk])
            slot_values = self._slots.take(slots)
            keys ^= self._keys.take(slot_values, axis=0)
            word_ids[chunk] = slot_values * ((keys[:, 0] | keys[:, 1]) == 0) - 1
        return word_ids

    def _looked_up(
        self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        words_and_gaps = to_binary(
            data, np.column_stack([starts, starts + lengths]).ravel()
        )
        words = words_and_gaps.take(np.arange(0, 2 * len(starts), 2))
        num_unslotted = len(self._unslotted)
        encoded = pa.concat_arrays(
            [self.words.take(self._unslotted), words]
        ).dictionary_encode()
        word_ids = np.append(
            self._unslotted,
            len(self) + np.arange(len(encoded.dictionary) - num_unslotted),
        )
        self.extend(encoded.dictionary[num_unslotted:])
        return word_ids.take(encoded.indices[num_unslotted:].to_numpy())


def _leading_bytes(data: np.ndarray) -> np.ndarray:
    return sliding_byte_view(b"".join([data, bytes(_KEY_BYTES)]), f"V{_KEY_BYTES}")


def _keys_and_slots(
    prefixes: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, ...]:
    lengths = np.minimum(lengths, _KEY_BYTES)
    keys = prefixes[starts].view(np.uint8).reshape(-1, _KEY_BYTES)
    keys &= _KEY_MASKS.take(lengths, axis=0)
    keys[:, -1] = lengths
    keys = keys.view(np.uint64)
    hashes = keys[:, 1] * HASH_BASE
    hashes ^= hashes >> 32
    hashes += keys[:, 0]
    hashes *= HASH_BASE
    return keys, (hashes >> (64 - _SLOT_BITS)).view(np.int64)
