"""Compute shingle sets, similarity sketches and exact intersection sizes for a batch of texts.

The sketch algorithm is from Dahlgaard, Knudsen and Thorup, "Fast Similarity Sketching" (2017).
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from servocast.llm.batches import lengths_to_offsets

# SplitMix64 increment and multipliers.
_GOLDEN = 0x9E3779B97F4A7C15
_FIRST_MIX = 0xBF58476D1CE4E5B9
_SECOND_MIX = 0x94D049BB133111EB
_EMPTY_BIN = np.iinfo(np.uint64).max
_VALUE_BITS = 40
_MATRIX_CELLS = 2**20


def _mix_hash(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> 30)) * _FIRST_MIX
    values = (values ^ (values >> 27)) * _SECOND_MIX
    return values ^ (values >> 31)


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct ``width``-word shingles as sorted 64-bit hashes.

    Texts are ASCII-lowercased and split on ASCII whitespace. A text with fewer than ``width`` words yields
    one shingle, and a text with no words yields none.
    """
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words = word_lists.flatten()
    is_nonempty = pc.not_equal(words, "")
    words = words.filter(is_nonempty).dictionary_encode()
    vocabulary = words.dictionary.cast(pa.binary()).to_pylist()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)[
        words.indices.to_numpy()
    ]
    text_indices = pc.list_parent_indices(word_lists).filter(is_nonempty).to_numpy()

    # Zero-pad each text so that shingles never cross text boundaries.
    padded = np.zeros(len(hashes) + width * (len(texts) + 1), np.uint64)
    padded[np.arange(len(hashes)) + width * text_indices] = hashes
    shingles = np.zeros(len(padded) - width, np.uint64)
    for offset in range(width):
        shingles = shingles * _GOLDEN + padded[offset : offset + len(shingles)]

    word_counts = np.bincount(text_indices, minlength=len(texts))
    shingle_counts = np.maximum(word_counts - width + 1, np.minimum(word_counts, 1))
    sorted_shingles = (
        np.sort(shingles[start : start + size])
        for start, size in zip(lengths_to_offsets(word_counts + width), shingle_counts)
    )
    return [
        np.append(values[:1], values[1:][values[1:] != values[:-1]])
        for values in sorted_shingles
    ]


def compute_sketches(sets: Sequence[np.ndarray], size: int) -> np.ndarray:
    """Compute one sketch of ``size`` bins per set. The fraction of matching bins estimates Jaccard similarity.

    Each pass hashes every element to a bin and a value, and each bin keeps the minimum value from the
    earliest pass that hit it. A set is finished once all its bins are filled, which takes one pass for large
    sets. After ``size`` passes, all elements are sent to each bin in turn, so even one element fills every bin.
    """
    bins = np.full((len(sets), size), _EMPTY_BIN, np.uint64)
    elements = np.concatenate(sets)
    set_indices = np.repeat(np.arange(len(sets)), [len(members) for members in sets])
    is_active = np.array([len(members) > 0 for members in sets])
    for iteration in range(2 * size):
        if not len(elements):
            break
        hashes = _mix_hash(elements + (_GOLDEN * (iteration + 1) % 2**64))
        bin_indices = (
            ((hashes >> _VALUE_BITS) * size >> (64 - _VALUE_BITS)).astype(np.int64)
            if iteration < size
            else iteration - size
        )
        np.minimum.at(
            bins.reshape(-1),
            set_indices * size + bin_indices,
            hashes % 2**_VALUE_BITS | iteration << _VALUE_BITS,
        )
        # Check for completion periodically: extra passes are no-ops and, for small sets, cheaper than a bin scan.
        if iteration < 8 or iteration % 8 == 0:
            is_active[is_active] = bins[is_active].max(axis=1) == _EMPTY_BIN
            element_mask = is_active[set_indices]
            elements = elements[element_mask]
            set_indices = set_indices[element_mask]
    return bins


def band_keys(sketches: np.ndarray, num_bands: int) -> np.ndarray:
    """Return a signed 64-bit LSH key per sketch and band. Sketches that match on a whole band share its key."""
    keys = np.tile(_mix_hash(np.arange(num_bands, dtype=np.uint64)), (len(sketches), 1))
    for start in range(0, sketches.shape[1], num_bands):
        keys = _mix_hash(keys + sketches[:, start : start + num_bands])
    return keys.view(np.int64)


def intersection_sizes(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes. Diagonal entries are not meaningful."""
    elements = np.concatenate(sets)
    order = np.argsort(elements, kind="stable")
    elements = elements[order]
    set_indices = np.repeat(np.arange(len(sets)), [len(members) for members in sets])[
        order
    ]
    equals_previous = np.append(False, elements[1:] == elements[:-1])[: len(elements)]
    is_shared = equals_previous | np.roll(equals_previous, -1)
    columns = np.cumsum(~equals_previous[is_shared]) - 1
    set_indices = set_indices[is_shared]

    intersections = np.zeros((len(sets), len(sets)))
    block_size = max(1, _MATRIX_CELLS // len(sets))
    block_starts = np.flatnonzero(np.diff(columns // block_size, prepend=-1))
    for start, stop in pairwise([*block_starts, len(columns)]):
        incidence = np.zeros(
            (len(sets), columns[stop - 1] % block_size + 1), np.float32
        )
        incidence[set_indices[start:stop], columns[start:stop] % block_size] = 1
        intersections += incidence @ incidence.T
    return intersections


def label_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each node of a symmetric adjacency matrix with the lowest index in its connected component."""
    labels = np.arange(len(adjacency))
    unvisited = adjacency.any(axis=1)
    for root in np.flatnonzero(unvisited):
        frontier = [root] if unvisited[root] else []
        while len(frontier):
            labels[frontier], unvisited[frontier] = root, False
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
    return labels
