"""Build word shingle sets for documents, ordered by corpus-wide frequency.

Each shingle is a 64-bit token: a frequency class in the top byte above a 56-bit fingerprint, so
sorting tokens puts rare shingles first. Counting shuffles every shingle to a hash bucket and back,
packed into one payload row per batch and bucket. Shingles that occur only once cannot match and are
dropped before the return shuffle; they only count towards the size of their set.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, octet_length, zeroifnull

from rowtide.llm import batches
from rowtide.llm.corpus import draw

FINGERPRINT_BITS = 56
# Tokens below this value encode a set size; tokens of at least twice this value are counted.
UNCOUNTED = 1 << FINGERPRINT_BITS
MAX_FREQUENCY_CLASS = 127
BYTES_PER_WORD = 6
# Expected occurrences in the document sample of a shingle frequent enough to fill a bucket.
SAMPLES_PER_BUCKET = 256
MAX_COMMON_SHINGLES = 4_000_000
# Maximum payloads per batch. Without a limit, each would hold only one or two shingles.
FAN_OUT = 32_768
CHUNK_BYTES = 16 * 2**20

PAYLOAD_SCHEMA = "bucket int, rows binary, tokens binary"
SHINGLE_SET_SCHEMA = "row bigint, size bigint, shared binary, prefix array<bigint>"


def build_shingle_sets(
    texts: DataFrame, shingle_length: int, threshold: Fraction, shingles_per_bucket: int
) -> DataFrame:
    """Build the shingle set of each unique ``row`` whose non-null ``text`` has at least one word.

    ``size`` is the number of distinct shingles. ``shared`` holds the packed tokens that also occur
    in other documents, rarest first. ``prefix`` lists the leading shared tokens for prefix
    filtering: any set with a similarity of at least ``threshold`` must have one of them in its own
    prefix. Both are null if the set shares too few tokens to reach the threshold.
    """
    (text_bytes,) = texts.agg(zeroifnull(F.sum(octet_length("text")))).first()
    num_buckets = text_bytes // BYTES_PER_WORD // shingles_per_bucket + 1
    # With very many buckets, shuffle in stages: route payloads to bucket ranges, then repack them.
    range_sizes = [1]
    while range_sizes[0] * FAN_OUT < num_buckets:
        range_sizes.insert(0, range_sizes[0] * FAN_OUT)
    sc = texts.sparkSession.sparkContext
    common = sc.broadcast(
        _find_common_shingles(texts, shingle_length, shingles_per_bucket)
    )

    def emit_payloads(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row_ids, sizes, fingerprints in _fingerprint_shingles(
            stream, shingle_length
        ):
            is_common = (
                common.value[np.searchsorted(common.value, fingerprints)]
                == fingerprints
            )
            tokens = fingerprints | np.where(
                is_common, MAX_FREQUENCY_CLASS * UNCOUNTED, UNCOUNTED
            )
            token_row_ids = np.concatenate([np.repeat(row_ids, sizes), row_ids])
            yield from _pack(
                token_row_ids, np.append(tokens, sizes), num_buckets, range_sizes[0]
            ).to_batches()

    def count_shingles(payloads: pa.Table) -> pa.Table:
        row_ids, tokens = _unpack(payloads)
        _, inverse, counts = np.unique(tokens, return_inverse=True, return_counts=True)
        is_uncounted = tokens >> FINGERPRINT_BITS == 1
        # Four frequency classes per doubling order shingles as effectively as exact counts.
        classes = np.minimum(4 * np.log2(counts), MAX_FREQUENCY_CLASS).astype(np.int8)[
            inverse
        ]
        tokens[is_uncounted] += (classes[is_uncounted].astype(np.int64) - 1) * UNCOUNTED
        keep_mask = ~is_uncounted | (classes > 0)
        return _pack(row_ids[keep_mask], tokens[keep_mask], num_buckets, range_sizes[0])

    def assemble_sets(payloads: pa.Table) -> pa.Table:
        row_ids, tokens = _unpack(payloads)
        order = np.argsort(row_ids)
        row_ids, tokens = row_ids[order], tokens[order]
        runs = batches.iter_equal_runs(row_ids)
        sets = [
            _build_set_record(row_ids[run.start], np.sort(tokens[run]), threshold)
            for run in runs
        ]
        types = [pa.int64(), pa.int64(), pa.binary(), pa.list_(pa.int64())]
        return pa.table(
            list(map(pa.array, zip(*sets), types)), ["row", "size", "shared", "prefix"]
        )

    packed = texts.select("row", "text").mapInArrow(emit_payloads, PAYLOAD_SCHEMA)
    counted = _shuffle_to_buckets(packed, num_buckets, range_sizes[1:]).applyInArrow(
        count_shingles, PAYLOAD_SCHEMA
    )
    return _shuffle_to_buckets(counted, num_buckets, range_sizes[1:]).applyInArrow(
        assemble_sets, SHINGLE_SET_SCHEMA
    )


def _shuffle_to_buckets(
    payloads: DataFrame, num_buckets: int, range_sizes: list[int]
) -> GroupedData:
    """Shuffle and repack payloads into successively smaller bucket ranges, then group by bucket."""
    if not range_sizes:
        return payloads.groupBy("bucket")

    def repack(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _coalesce_batches(stream):
            yield from _pack(*_unpack(chunk), num_buckets, range_sizes[0]).to_batches()

    shuffled = payloads.repartition("bucket").sortWithinPartitions("bucket")
    return _shuffle_to_buckets(
        shuffled.mapInArrow(repack, PAYLOAD_SCHEMA), num_buckets, range_sizes[1:]
    )


def _coalesce_batches(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, buffered_bytes = [], 0
    for batch in stream:
        buffer.append(batch)
        if (buffered_bytes := buffered_bytes + batch.nbytes) >= CHUNK_BYTES:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _build_set_record(row_id: int, tokens: np.ndarray, threshold: Fraction) -> tuple:
    size, shared = int(tokens[0]), tokens[1:]
    min_overlap = -(-size * threshold.numerator // threshold.denominator)
    if len(shared) < min_overlap:
        return row_id, size, None, None
    return row_id, size, shared.tobytes(), shared[: len(shared) - min_overlap + 1]


def _fingerprint_shingles(
    stream: Iterator[pa.RecordBatch], shingle_length: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield row ids, set sizes and fingerprints per slice of texts, skipping those with no words."""
    for batch in stream:
        for chunk in batches.iter_text_slices(batch["text"]):
            words = batches.split_words(pc.ascii_lower(batch["text"][chunk]))
            if not len(words.text):
                continue
            # Zero-pad each text to handle those that are shorter than one shingle.
            positions = np.arange(len(words.text)) + words.text * shingle_length
            padded = np.zeros(positions[-1] + shingle_length, np.uint64)
            padded[positions] = batches.hash_strings(words.vocabulary)[words.entry]
            hashes = np.zeros(positions[-1] + 1, np.uint64)
            for offset in range(shingle_length):
                hashes = batches.mix_bits(
                    hashes + padded[offset : offset + len(hashes)]
                )
            hashes = (hashes >> np.uint64(64 - FINGERPRINT_BITS)).view(np.int64)

            text_runs = list(batches.iter_equal_runs(words.text))
            sets = [
                _sorted_unique(
                    hashes[positions[run.start] :][
                        : max(run.stop - run.start - shingle_length + 1, 1)
                    ]
                )
                for run in text_runs
            ]
            row_ids = batch["row"][chunk].to_numpy()[
                words.text[[run.start for run in text_runs]]
            ]
            yield row_ids, np.array(
                [len(shingles) for shingles in sets]
            ), np.concatenate(sets)


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    ordered = np.sort(values)
    return ordered[np.append(True, ordered[1:] != ordered[:-1])]


def _find_common_shingles(
    texts: DataFrame, shingle_length: int, shingles_per_bucket: int
) -> np.ndarray:
    """Estimate from a document sample which shingles would fill at least an eighth of a bucket.

    These hot keys sort last in every set and skip exact counting, which would send all their
    occurrences to one task. This does not affect which documents match.
    """

    def count_shingles(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, _, fingerprints in _fingerprint_shingles(stream, shingle_length):
            shingles, counts = np.unique(fingerprints, return_counts=True)
            yield pa.record_batch({"shingle": shingles, "copies": counts})

    sample_fraction = min(SAMPLES_PER_BUCKET / shingles_per_bucket, 1.0)
    sample = texts.select("row", "text").filter(draw("row") < sample_fraction)
    partial_counts = sample.mapInArrow(count_shingles, "shingle bigint, copies bigint")
    totals = partial_counts.groupBy("shingle").agg(F.sum("copies").alias("copies"))
    common = totals.filter(col("copies") >= sample_fraction * shingles_per_bucket / 8)
    most_common = common.orderBy(desc("copies"), "shingle").limit(MAX_COMMON_SHINGLES)
    # Append a sentinel above every fingerprint so that searchsorted always returns a valid index.
    return np.append(np.sort(most_common.toArrow()["shingle"].to_numpy()), UNCOUNTED)


def _pack(
    row_ids: np.ndarray, tokens: np.ndarray, num_buckets: int, range_size: int
) -> pa.Table:
    """Pack one payload per bucket range, routing uncounted tokens by value and others by row id."""
    shuffle_key = np.where(tokens >> FINGERPRINT_BITS == 1, tokens, row_ids).view(
        np.uint64
    )
    bucket = (
        batches.mix_bits(shuffle_key) % np.uint64(num_buckets) // np.uint64(range_size)
    )
    order = np.argsort(bucket.astype(np.min_scalar_type(num_buckets)), kind="stable")
    bucket, row_ids, tokens = bucket[order], row_ids[order], tokens[order]
    runs = list(batches.iter_equal_runs(bucket))
    columns = {"bucket": pa.array([int(bucket[run.start]) for run in runs], pa.int32())}
    # Byte-shuffle the values (all first bytes, then all second, etc.) so high bytes compress well.
    for name, values in (("rows", row_ids), ("tokens", tokens)):
        planes = values.view(np.uint8).reshape(-1, 8)
        columns[name] = pa.array([planes[run].T.tobytes() for run in runs], pa.binary())
    return pa.table(columns)


def _unpack(payloads: pa.Table) -> list[np.ndarray]:
    def decode_column(name: str) -> np.ndarray:
        planes = [
            np.frombuffer(blob.as_buffer(), np.uint8).reshape(8, -1)
            for blob in payloads[name]
        ]
        return np.ascontiguousarray(np.hstack(planes).T).view(np.int64).ravel()

    return [decode_column("rows"), decode_column("tokens")]
