"""Brute-force reference implementations of the corpus operators."""

from __future__ import annotations

import re
import string
from collections import Counter, defaultdict
from collections.abc import Hashable, Iterable
from fractions import Fraction
from itertools import groupby

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def shingles(text: str | None, width: int) -> set[tuple[str, ...]]:
    tokens = words(lower(text))
    return (
        {tuple(tokens[n : n + width]) for n in range(max(len(tokens) - width + 1, 1))}
        if tokens
        else set()
    )


def find_connected_components(
    vertices: Iterable[Hashable], edges: Iterable[tuple]
) -> dict:
    """Map each vertex to the smallest vertex in its connected component."""
    parent = {vertex: vertex for vertex in vertices}

    def find_root(vertex):
        while parent[vertex] != vertex:
            vertex = parent[vertex]
        return vertex

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {vertex: find_root(vertex) for vertex in parent}


def near_duplicates(
    texts: dict, width: int, threshold: Fraction
) -> dict[int, tuple[int, int]]:
    """Cluster documents by Jaccard similarity and return each one's shingle count and component id."""
    shingle_sets = {doc_id: shingles(text, width) for doc_id, text in texts.items()}
    inverted_index, edges = defaultdict(list), []
    for doc_id, doc_shingles in shingle_sets.items():
        for other_id, overlap in Counter(
            other_id for shingle in doc_shingles for other_id in inverted_index[shingle]
        ).items():
            if (
                Fraction(
                    overlap, len(doc_shingles) + len(shingle_sets[other_id]) - overlap
                )
                >= threshold
            ):
                edges.append((doc_id, other_id))
        for shingle in doc_shingles:
            inverted_index[shingle].append(doc_id)
    return {
        doc_id: (len(shingle_sets[doc_id]), component_id)
        for doc_id, component_id in find_connected_components(
            shingle_sets, edges
        ).items()
    }


def find_repeated_spans(
    texts: Iterable[str | None], min_length: int
) -> list[list[tuple[int, int]]]:
    seen, result = set(), []
    for text in texts:
        data = (text or "").encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - min_length + 1):
            if (window := data[start : start + min_length]) in seen:
                duplicate_mask[start : start + min_length] = b"\1" * min_length
            seen.add(window)
        runs = (
            list(run)
            for is_duplicate, run in groupby(
                range(len(data)), duplicate_mask.__getitem__
            )
            if is_duplicate
        )
        result.append([(run[0], run[-1] + 1) for run in runs])
    return result


def remove_spans(text: str | None, spans: list[tuple[int, int]]) -> list[bytes]:
    data = (text or "").encode()
    offsets = [0, *(offset for span in spans for offset in span), None]
    return [data[start:stop] for start, stop in zip(offsets[::2], offsets[1::2])]
