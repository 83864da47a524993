"""Tokenize texts and count tokens with a byte-level BPE vocabulary."""

import base64
import os
import re
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

DEFAULT_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
# The pre-tokenization pattern that these vocabularies were trained with.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# BPE merging is quadratic, so text without spaces is split into chunks of this many characters.
LONGEST_RUN = 2_000

Encoder = Callable[[str], list[int]]


def token_ids(text: Column, vocabulary: str | None = None) -> Column:
    """Return the token ids of the full text. Every space starts a new token; null has no tokens.

    ``vocabulary`` is the path to a tiktoken rank file on the driver. It defaults to
    ``DEFAULT_VOCABULARY`` in the ``TOKENIZER_DIR`` directory.
    """
    return _apply_tokenizer_udf(_ids_by_word, "array<int>", text, vocabulary)


def token_count(text: Column, vocabulary: str | None = None) -> Column:
    """Count a text's tokens without materializing its ``token_ids``."""
    return _apply_tokenizer_udf(_count_by_word, "bigint", text, vocabulary)


def _apply_tokenizer_udf(
    batch_fn: Callable[[pa.Array, Encoder], pa.Array],
    return_type: str,
    text: Column,
    vocabulary: str | None,
) -> Column:
    path = Path(
        vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    )
    vocab_bytes = path.read_bytes()

    @arrow_udf(return_type)
    def tokens(stream: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encode = _get_encoder(path.stem, vocab_bytes)
        return (batch_fn(texts, encode) for texts in stream)

    return tokens(make_valid_utf8(coalesce(text, lit(""))))


def _get_encoder(name: str, vocab_bytes: bytes) -> Encoder:
    entries = map(bytes.split, vocab_bytes.splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    bpe = tiktoken.Encoding(
        name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )

    def encode(word: str) -> list[int]:
        if len(word) <= LONGEST_RUN:
            return bpe.encode_ordinary(word)
        chunks = re.findall(f"(?s).{{1,{LONGEST_RUN}}}", word)
        return [token for chunk in chunks for token in bpe.encode_ordinary(chunk)]

    return encode


def _dictionary_encode_words(
    texts: pa.Array,
) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Return a batch's word dictionary, each word's index in it, and each text's word offset.

    Every word except the first in each text is prefixed with a space.
    """
    words = pc.split_pattern(texts, " ")
    encoded = words.flatten().dictionary_encode()
    offsets = words.offsets.to_numpy()
    dictionary = [f" {word}" for word in encoded.dictionary.to_pylist()]
    indices = encoded.indices.to_numpy().copy()
    indices[offsets[:-1]] = len(dictionary) + np.arange(len(texts))
    return dictionary + pc.list_element(words, 0).to_pylist(), indices, offsets


def _ids_by_word(texts: pa.Array, encode: Encoder) -> pa.Array:
    dictionary, indices, offsets = _dictionary_encode_words(texts)
    word_tokens = pa.array(map(encode, dictionary), pa.list_(pa.int32())).take(indices)
    return pa.ListArray.from_arrays(
        word_tokens.offsets.take(offsets), word_tokens.flatten()
    )


def _count_by_word(texts: pa.Array, encode: Encoder) -> pa.Array:
    dictionary, indices, offsets = _dictionary_encode_words(texts)
    token_counts = np.fromiter((len(encode(word)) for word in dictionary), np.int32)
    return pa.array(
        np.add.reduceat(token_counts[indices], offsets[:-1], dtype=np.int64)
    )
