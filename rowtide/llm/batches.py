"""Vectorised helpers for processing Arrow batches within a task."""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SLICE_BYTES = 3 * 2**20


class TokenizedBatch(NamedTuple):
    """Dictionary-encoded words in input order, each with a text index and a vocabulary index."""

    text: np.ndarray
    entry: np.ndarray
    vocabulary: pa.Array


def iter_text_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield slices of whole texts, about ``SLICE_BYTES`` each, to bound a task's memory usage."""
    return iter_equal_runs(np.cumsum(pc.binary_length(texts).to_numpy()) // SLICE_BYTES)


def iter_equal_runs(values: np.ndarray) -> Iterator[slice]:
    """Yield a slice for each run of consecutive equal values."""
    boundaries = (np.flatnonzero(values[1:] != values[:-1]) + 1).tolist()
    return (
        slice(*bounds)
        for bounds in pairwise([0, *boundaries, len(values)] if len(values) else [])
    )


def split_words(texts: pa.Array) -> TokenizedBatch:
    """Tokenize non-null texts on ASCII whitespace."""
    tokens = pc.ascii_split_whitespace(texts)
    encoded = tokens.flatten().dictionary_encode()
    vocab_indices = encoded.indices.to_numpy()
    is_word = (pc.binary_length(encoded.dictionary).to_numpy() > 0)[vocab_indices]
    text_indices = pc.list_parent_indices(tokens).to_numpy()
    return TokenizedBatch(
        text_indices[is_word], vocab_indices[is_word], encoded.dictionary
    )


def hash_strings(strings: pa.Array, seed: int = 0) -> np.ndarray:
    """Return an unsigned 64-bit hash of each string."""
    raw_bytes = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, raw_bytes), np.uint64, len(raw_bytes)
    ) + np.uint64(seed)


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to unsigned 64-bit values."""
    # The multiplier is 2 ** 64 divided by the golden ratio.
    product = values * np.uint64(0x9E3779B97F4A7C15)
    return product ^ (product >> np.uint64(32))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges defined by ``starts`` and ``lengths``."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )
