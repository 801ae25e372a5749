"""SentencePiece encoding (using batched Viterbi search) and decoding.

Text is split into *words* wherever no piece can span two adjacent characters, so each distinct word is
searched once. Words of different lengths are processed together: their substring hashes are looked up in
the vocabulary, and one vectorized argmax per position determines the backpointers.

For a unigram model, the best path has the highest score. BPE scores are only merge ranks, so one piece may
follow another only if BPE merging would keep the two separate, which admits exactly the model's own
segmentation. In both cases the token ids match the SentencePiece library, with two exceptions that keep the
round trip lossless: no Unicode normalization is applied, and a literal U+2581 is not treated as a space.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import cached_property
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isohyet.llm.arrays import (
    lengths_to_offsets,
    from_binary,
    flatten_list_array,
    offsets_to_segment_ids,
    slice_by_size,
    concat_ranges,
    stable_lexsort,
    to_binary,
)
from isohyet.llm.corpus import Columns, annotate
from isohyet.llm.lexicon import Lexicon
from isohyet.llm.vocabulary import (
    Vocabulary,
    extend_hashes,
    create_slot_table,
    hash_to_slots,
)
from isohyet.llm.words import is_character_start

# Larger batches contain more repeated words, which are encoded only once.
ENCODING_BATCH_BYTES = 4 << 20

_BATCH_CHARACTERS = 1 << 17
_REMEMBERED_BYTES = 16 << 20


def encode(
    docs: DataFrame, vocabulary: Vocabulary, *, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Encode each row's full text as ``token_ids``. Empty text yields an empty array, and null yields null.

    Out-of-vocabulary characters use byte fallback if available, or the unknown id otherwise. Special token
    names are treated as plain text. Rows are encoded independently, regardless of their ids.
    """
    encoder = Encoder(vocabulary)
    return _map_texts(
        docs,
        lambda texts: [_encode_batch(texts, encoder)],
        "token_ids array<int>",
        keep,
    )


def decode(
    rows: DataFrame, vocabulary: Vocabulary, *, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Decode each row's ``token_ids`` into ``text``, preserving nulls.

    Control ids produce no text, null or out-of-range ids decode as unknown, and invalid UTF-8 becomes U+FFFD.
    """
    ids = F.col("token_ids")
    return annotate(
        rows,
        lambda id_lists: [_decode_batch(id_lists, vocabulary)],
        "text string",
        keep,
        of=ids,
    )


def encode_and_verify(
    docs: DataFrame, vocabulary: Vocabulary, *, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Encode like :func:`encode`, adding ``n_tokens``, ``decoded_sha256`` and a ``round_trip`` success flag."""
    encoder = Encoder(vocabulary)

    def process_batch(texts: pa.Array) -> Columns:
        id_lists = _encode_batch(texts, encoder)
        decoded = _decode_batch(id_lists, vocabulary).cast(texts.type)
        digests = [
            None if text is None else sha256(text).hexdigest()
            for text in decoded.to_pylist()
        ]
        return (
            id_lists,
            id_lists.value_lengths().fill_null(0),
            digests,
            pc.equal(decoded, texts).fill_null(True),
        )

    schema = "token_ids array<int>, n_tokens bigint, decoded_sha256 string, round_trip boolean"
    return _map_texts(docs, process_batch, schema, keep)


class Encoder:
    """Per-task encoder with a bounded cache of encoded words shared across batches."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._lexicon: Lexicon | None = None
        self._word_ids: pa.Array | None = None

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode a batch of UTF-8 texts into a flat array of token ids, with per-text offsets."""
        if self._lexicon is None or self._lexicon.words.nbytes > _REMEMBERED_BYTES:
            self._lexicon, self._word_ids = Lexicon(), pa.array([], pa.large_binary())
        data, byte_offsets, text_offsets = self._split(texts)
        word_indices = self._lexicon.numbers(
            data, byte_offsets[:-1], np.diff(byte_offsets)
        )
        new_encodings = self._encode_words(self._lexicon.words[len(self._word_ids) :])
        self._word_ids = pa.concat_arrays([self._word_ids, new_encodings])
        ids, word_offsets = from_binary(
            self._word_ids.take(word_indices), self._vocabulary.id_type
        )
        return ids, word_offsets[text_offsets]

    def _split(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Split texts into words. Return valid UTF-8 bytes, per-word byte offsets and per-text word offsets."""
        prefix = " " * self._vocabulary.leading_space
        utf8_texts = [
            (prefix + raw.decode(errors="replace")).encode() if raw else b""
            for raw in texts.to_pylist()
        ]
        text_offsets = lengths_to_offsets([len(text) for text in utf8_texts])
        data = b"".join(utf8_texts)
        is_boundary = self._vocabulary.cuts(data)
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        return (
            np.frombuffer(data, np.uint8),
            word_offsets,
            np.searchsorted(word_offsets, text_offsets),
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        data, byte_offsets = from_binary(words)
        code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
        char_offsets = lengths_to_offsets(is_character_start(data))[byte_offsets]
        lengths = np.diff(char_offsets)
        pieces_by_end = np.empty(len(code_points), np.int32)
        longest_first = stable_lexsort(lengths)[::-1]
        for batch_slice in slice_by_size(lengths[longest_first], _BATCH_CHARACTERS):
            word_indices = longest_first[batch_slice]
            positions, pieces = self._best_paths(
                code_points, char_offsets[word_indices], lengths[word_indices]
            )
            pieces_by_end[positions] = pieces
        ids, counts = self._with_fallback(pieces_by_end, code_points)
        return to_binary(
            ids.astype(self._vocabulary.id_type),
            lengths_to_offsets(counts)[char_offsets],
        )

    def _lattice(
        self, code_points: np.ndarray, prev_states: np.ndarray, rows: np.ndarray
    ) -> np.ndarray:
        """Build the lattice of piece ids indexed by (piece length - 1, end state), with -1 for no match."""
        depth = min(len(rows) - 2, self._vocabulary.longest)
        lattice = np.full((depth, rows[-1]), -1, np.int32)
        hashes = np.zeros(rows[-1], np.uint64)
        for pieces, start in zip(lattice, rows[1:]):
            hashes[start:] = extend_hashes(
                hashes.take(prev_states[start:]), code_points[start:]
            )
            pieces[start:] = self._vocabulary.probe(hashes[start:])
        lattice[0][lattice[0] < 0] = self._vocabulary.unknown_id
        return lattice

    def _best_paths(
        self, code_points: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run Viterbi search and return character positions with the best-path piece ending at each, or -1.

        Words must be sorted longest first. A *state* is a word's prefix of n characters. Row n holds the
        states of all words with at least n characters, and the rows are concatenated into a flat array.
        """
        counts = np.bincount(lengths)[::-1].cumsum()[::-1]
        row_offsets = lengths_to_offsets(counts)
        row_indices = offsets_to_segment_ids(row_offsets)
        word_indices = concat_ranges(np.zeros_like(counts), counts)
        positions = starts.take(word_indices) + row_indices - 1
        lattice = self._lattice(
            code_points.take(positions),
            row_offsets.take(row_indices - 1) + word_indices,
            row_offsets,
        )
        best_scores = np.zeros(row_offsets[-1])
        backpointers = np.zeros(row_offsets[-1], np.int64)
        last_pieces = np.full(row_offsets[-1], self._vocabulary.unknown_id, np.int32)
        for end, count in enumerate(counts[1:].tolist(), 1):
            row = slice(row_offsets[end], row_offsets[end + 1])
            active_words = word_indices[:count]
            prev_offsets = row_offsets[end - 1 :: -1]
            pieces = lattice[:end, row].ravel()
            matches = (pieces >= 0).nonzero()[0]
            length_indices = matches // count
            prev_states = (
                prev_offsets[length_indices] + matches - length_indices * count
            )
            candidates = pieces.take(matches)
            allowed = self._may_follow(
                last_pieces.take(prev_states), candidates
            ).nonzero()[0]
            path_scores = np.full((length_indices[-1] + 1, count), -np.inf)
            scores = best_scores.take(
                prev_states.take(allowed)
            ) + self._vocabulary.scores.take(candidates.take(allowed))
            path_scores.put(matches.take(allowed), scores)
            best_length_indices = path_scores.argmax(axis=0)
            best_matches = best_length_indices * count + active_words
            best_scores[row], last_pieces[row] = path_scores.take(
                best_matches
            ), pieces.take(best_matches)
            backpointers[row] = prev_offsets[best_length_indices] + active_words

        pieces_by_end = np.full(row_offsets[-1], -1, np.int32)
        states = row_offsets[lengths] + word_indices[: len(starts)]
        while len(states := states[states >= len(starts)]):
            pieces_by_end[states] = last_pieces.take(states)
            states = backpointers.take(states)
        return positions[len(starts) :], pieces_by_end[len(starts) :]

    @cached_property
    def _verdicts(self) -> np.ndarray:
        """Cache of recently checked piece pairs, with each ``_may_follow`` result in the lowest bit."""
        return create_slot_table(np.uint64)

    def _may_follow(
        self, prev_pieces: np.ndarray, next_pieces: np.ndarray
    ) -> np.ndarray:
        vocabulary = self._vocabulary
        if vocabulary.merges is None:
            return np.ones(len(next_pieces), bool)
        pair_keys = (
            prev_pieces.astype(np.int64) * len(vocabulary) + next_pieces + 1
        ).view(np.uint64)
        slots = hash_to_slots(pair_keys)
        entries = self._verdicts.take(slots)
        if len(cache_misses := np.flatnonzero(entries >> 1 != pair_keys)):
            left = prev_pieces[cache_misses]
            right = next_pieces[cache_misses]
            has_unknown = (left == vocabulary.unknown_id) | (
                right == vocabulary.unknown_id
            )
            entries[cache_misses] = pair_keys[cache_misses] << 1 | (
                has_unknown | vocabulary.stay_apart(left, right)
            )
            self._verdicts[slots[cache_misses]] = entries[cache_misses]
        return (entries & 1).astype(bool)

    def _with_fallback(
        self, pieces_by_end: np.ndarray, code_points: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return ordered token ids and per-character token counts, applying byte fallback if available."""
        counts = (pieces_by_end >= 0).astype(np.int64)
        if self._vocabulary.byte_ids is None:
            return np.repeat(pieces_by_end, counts), counts
        unknown = np.flatnonzero(pieces_by_end == self._vocabulary.unknown_id)
        counts[unknown] = 1 + np.searchsorted(
            [0x80, 0x800, 0x10000], code_points[unknown], "right"
        )
        utf8_bytes = np.frombuffer(
            code_points[unknown].tobytes().decode("utf-32-le").encode(), np.uint8
        )
        ids = np.repeat(pieces_by_end, counts)
        ids[concat_ranges(lengths_to_offsets(counts)[unknown], counts[unknown])] = (
            self._vocabulary.byte_ids[utf8_bytes]
        )
        return ids, counts


def _map_texts(
    docs: DataFrame,
    batch_fn: Callable[[pa.Array], Columns],
    schema: str,
    keep: Sequence[str],
) -> DataFrame:
    texts = F.col("text").cast("binary")
    return annotate(
        docs, batch_fn, schema, keep, of=texts, batch_bytes=ENCODING_BATCH_BYTES
    )


def _encode_batch(texts: pa.Array, encoder: Encoder) -> pa.Array:
    ids, offsets = encoder.encode(texts)
    return pa.ListArray.from_arrays(
        offsets.astype(np.int32), ids.astype(np.int32), mask=texts.is_null()
    )


def _decode_batch(id_lists: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    ids, offsets = flatten_list_array(id_lists)
    ids = ids.fill_null(-1).to_numpy()
    ids = np.where((ids >= 0) & (ids < len(vocabulary)), ids, vocabulary.unknown_id)
    data, piece_offsets = from_binary(vocabulary.surfaces.take(ids))
    prefix = " " * vocabulary.leading_space
    raw_texts = to_binary(data, piece_offsets[offsets]).to_pylist()
    texts = [text.decode(errors="replace").removeprefix(prefix) for text in raw_texts]
    return pa.array(
        texts, pa.string(), mask=id_lists.is_null().to_numpy(zero_copy_only=False)
    )
