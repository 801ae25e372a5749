"""Array-backed SentencePiece vocabulary for vectorized lookups over batches of words."""

from __future__ import annotations

import os
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from isohyet.llm.arrays import (
    HASH_BASE,
    find_sorted_indices,
    hash_power,
    sliding_byte_view,
)

DEFAULT_MODEL = "piece_bpe_32k.model"

_SPACE_MARKER = "▁"
_UNKNOWN_TEXT = " ⁇ "
# SentencePiece scores an out-of-vocabulary character this far below the lowest-scoring piece.
_UNKNOWN_PENALTY = 10.0
_SLOT_BITS = 20
# Smallest lead byte of a three- or four-byte UTF-8 character.
_WIDE_LEAD = 0xE0


def hash_to_slots(hashes: np.ndarray) -> np.ndarray:
    """Map each hash to a slot index in a table from :func:`create_slot_table`."""
    return ((hashes * HASH_BASE) >> (64 - _SLOT_BITS)).view(np.int64)


def create_slot_table(dtype) -> np.ndarray:
    return np.zeros(1 << _SLOT_BITS, dtype)


def extend_hashes(hashes: np.ndarray, code_points: np.ndarray) -> np.ndarray:
    """Extend each rolling hash by one code point. The empty string hashes to 0."""
    return hashes * HASH_BASE + (code_points + 1)


@dataclass(frozen=True)
class Merges:
    """BPE merge table: the rank and the left and right inputs of the final merge that builds each piece."""

    rank: np.ndarray  # -1 for a single character
    left: np.ndarray
    right: np.ndarray
    shifts: np.ndarray  # rolling hash multiplier for appending the piece


@dataclass(frozen=True)
class Vocabulary:
    surfaces: pa.Array  # decoded bytes for each ID
    scores: np.ndarray
    hashes: np.ndarray
    keys: np.ndarray  # sorted hashes of the non-special pieces
    key_ids: np.ndarray
    slot_ids: (
        np.ndarray
    )  # piece ID per hash slot; arbitrary if the slot is empty, unknown_id on collision
    joinable: (
        np.ndarray
    )  # whether a byte pair (little-endian uint16) can occur within a piece
    joinable_wide: (
        np.ndarray
    )  # true at the hash slot of every byte 4-gram that occurs in a piece
    longest: int
    byte_ids: (
        np.ndarray | None
    )  # piece ID for each byte, if the model has byte fallback
    unknown_id: int
    end_id: int
    leading_space: bool  # whether the model prepends a space to every text
    merges: Merges | None  # None for a unigram model

    @classmethod
    def load(cls, path: str | None = None) -> Vocabulary:
        """Load a unigram or BPE model. Defaults to :data:`DEFAULT_MODEL` in ``$TOKENIZER_DIR``."""
        model = SentencePieceProcessor(
            path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
        )
        ids = range(model.get_piece_size())
        texts = [model.id_to_piece(i).replace(_SPACE_MARKER, " ") for i in ids]
        scores = np.array([model.get_score(i) for i in ids])
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        piece_to_id = {
            texts[i]: i
            for i in ids
            if not any(is_special(i) for is_special in special_checks)
        }
        byte_to_id = {int(texts[i][1:-1], 16): i for i in ids if model.is_byte(i)}
        surfaces = {i: text.encode() for text, i in piece_to_id.items()}
        surfaces |= {i: bytes([byte]) for byte, i in byte_to_id.items()}
        surfaces[model.unk_id()] = _UNKNOWN_TEXT.encode()

        hashes = _hash_texts(texts)
        key_ids = np.array(
            sorted(piece_to_id.values(), key=hashes.__getitem__), np.int32
        )
        encoded_pieces = [text.encode() for text in piece_to_id]
        joinable = (
            np.arange(1 << 16) >> 14
        ) == 0b10  # never split before a UTF-8 continuation byte
        joinable[_byte_ngrams(encoded_pieces, 2)] = True
        # BPE scores are negated merge ranks; unigram scores are log probabilities.
        merges = (
            _build_merges(piece_to_id, scores)
            if (scores == scores.round()).all()
            else None
        )
        scores[model.unk_id()] = scores[key_ids].min() - _UNKNOWN_PENALTY
        return cls(
            surfaces=pa.array([surfaces.get(i, b"") for i in ids], pa.large_binary()),
            scores=scores,
            hashes=hashes,
            keys=hashes[key_ids],
            key_ids=key_ids,
            slot_ids=_build_id_table(hashes[key_ids], key_ids, model.unk_id()),
            joinable=joinable,
            joinable_wide=_build_presence_table(_byte_ngrams(encoded_pieces, 4)),
            longest=max(map(len, piece_to_id)),
            byte_ids=(
                np.array([byte_to_id[byte] for byte in range(256)], np.int32)
                if byte_to_id
                else None
            ),
            unknown_id=model.unk_id(),
            end_id=model.eos_id() if model.eos_id() >= 0 else model.unk_id(),
            leading_space=model.encode("a", out_type=str)[0].startswith(_SPACE_MARKER),
            merges=merges,
        )

    def __len__(self) -> int:
        return len(self.scores)

    @property
    def id_type(self) -> np.dtype:
        """The narrowest little-endian dtype that holds every ID."""
        return np.dtype("<u2" if len(self) <= 1 << 16 else "<u4")

    def cuts(self, text: bytes) -> np.ndarray:
        """Return a mask of the byte offsets, including the end, that split no UTF-8 character or piece."""
        can_split = np.ones(len(text) + 1, bool)
        if len(text) > 1:
            np.logical_not(
                self.joinable[sliding_byte_view(text, "<u2")], out=can_split[1:-1]
            )
        # Thousands of three- and four-byte characters share a lead byte, so check the next two bytes too.
        if len(
            wide_starts := np.flatnonzero(
                (np.frombuffer(text, np.uint8) >= _WIDE_LEAD) & ~can_split[:-1]
            )
        ):
            can_split[wide_starts] = ~self.joinable_wide.take(
                hash_to_slots(sliding_byte_view(text, "<u4")[wide_starts - 1])
            )
        return can_split

    def probe(self, hashes: np.ndarray) -> np.ndarray:
        """Look up the piece ID for each hash, returning -1 if there is no match."""
        ids = self.slot_ids.take(hash_to_slots(hashes))
        collisions = np.flatnonzero(ids == self.unknown_id)
        np.put(
            ids,
            collisions,
            self.key_ids.take(find_sorted_indices(self.keys, hashes.take(collisions))),
        )
        return (ids.astype(np.int32) + 1) * (self.hashes.take(ids) == hashes) - 1

    def stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether BPE encodes each pair's concatenated text as the same two pieces.

        Merges are undone in reverse order. A pair is preserved unless, at some step, a merge across the
        boundary would have taken priority over the merges within both pieces.
        """
        merges = self.merges
        is_preserved = np.ones(len(left), bool)
        pair_indices, (left_limit, right_limit) = np.arange(len(left)), np.full(
            (2, len(left)), np.inf
        )
        while len(pair_indices):
            merged_ids = self.probe(
                self.hashes[left] * merges.shifts[right] + self.hashes[right]
            )
            rank = merges.rank[merged_ids]
            left_rank = merges.rank[left]
            right_rank = merges.rank[right]
            crosses_boundary = (
                (merged_ids >= 0) & (rank < left_limit) & (rank <= right_limit)
            )
            is_preserved[pair_indices[crosses_boundary]] = False
            undo_left = left_rank > right_rank
            active = ~crosses_boundary & (np.maximum(left_rank, right_rank) >= 0)
            pair_indices = pair_indices[active]
            left_limit = np.where(undo_left, left_rank, left_limit)[active]
            right_limit = np.where(undo_left, right_limit, right_rank)[active]
            left = np.where(undo_left, merges.right[left], left)[active]
            right = np.where(undo_left, right, merges.left[right])[active]
        return is_preserved


def _hash_texts(texts: list[str]) -> np.ndarray:
    lengths = np.array([len(text) for text in texts], int)
    hashes = np.zeros(len(texts), np.uint64)
    for position in range(lengths.max(initial=0)):
        active = np.flatnonzero(lengths > position)
        code_points = np.array([ord(texts[i][position]) for i in active], np.uint32)
        hashes[active] = extend_hashes(hashes[active], code_points)
    return hashes


def _build_presence_table(hashes: np.ndarray) -> np.ndarray:
    table = create_slot_table(bool)
    table[hash_to_slots(hashes)] = True
    return table


def _byte_ngrams(encoded_pieces: list[bytes], width: int) -> np.ndarray:
    """Return every ``width``-byte n-gram of each piece as a little-endian integer."""
    ngrams = (
        text[i : i + width]
        for text in encoded_pieces
        for i in range(len(text) - width + 1)
    )
    return np.frombuffer(b"".join(ngrams), f"<u{width}")


def _build_id_table(
    keys: np.ndarray, key_ids: np.ndarray, unknown_id: int
) -> np.ndarray:
    table = create_slot_table(np.min_scalar_type(max(key_ids.max(), unknown_id)))
    table[:] = key_ids[0]
    slots, first_indices, counts = np.unique(
        hash_to_slots(keys), return_index=True, return_counts=True
    )
    table[slots] = np.where(counts > 1, unknown_id, key_ids[first_indices])
    return table


def _build_merges(piece_to_id: dict[str, int], scores: np.ndarray) -> Merges:
    rank, (left, right) = np.full(len(scores), -1.0), np.zeros(
        (2, len(scores)), np.int32
    )
    shifts = np.ones(len(scores), np.uint64)
    piece_scores = {text: scores.item(i) for text, i in piece_to_id.items()}
    for text, piece_id in piece_to_id.items():
        shifts[piece_id], parts = hash_power(len(text)), list(text)
        while len(parts) > 2:
            pair_scores = [
                piece_scores.get(a + b, -np.inf) for a, b in zip(parts, parts[1:])
            ]
            best = pair_scores.index(max(pair_scores))
            parts[best : best + 2] = [parts[best] + parts[best + 1]]
        if len(parts) == 2:
            if not all(part in piece_to_id for part in parts):
                raise ValueError(f"the model's merges never build its piece {text!r}")
            rank[piece_id], left[piece_id], right[piece_id] = (
                -scores[piece_id],
                piece_to_id[parts[0]],
                piece_to_id[parts[1]],
            )
    return Merges(rank, left, right, shifts)
