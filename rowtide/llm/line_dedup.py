"""Corpus-wide exact and near-duplicate line removal. No Python runs on executors.

A line's blocking keys are its word 4-grams, wrapping from the end of the line to the start so that
short lines also produce full-length keys. An edit changes at most four keys, so similar lines must
share a minimum number of keys at nearby positions (Gravano et al., "Approximate string joins in a
database (almost) for free", 2001). These count and position filters prune most false positives.
Lines that share enough keys at identical positions match without further verification.

Lines that could reach the minimum overlap through hot buckets alone are re-keyed with a prefix
filter: each keeps the bigrams that are rarest among those lines, one more than the allowed edits
can change. Two similar lines both keep their rarest shared bigram (Xiao, Wang and Lin, "Ed-Join",
2008).

Lines that share a passage still become candidates. A signature of word-count parities prunes most
of them before the edit distance is computed, because an edit flips at most two signature bits.
"""

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_size,
    broadcast,
    col,
    collect_list,
    concat_ws,
    desc,
    explode,
    expr,
    floor,
    greatest,
    inline,
    isnotnull,
    isnull,
    levenshtein,
    lit,
    lower,
    monotonically_increasing_id,
    nvl,
    pmod,
    posexplode,
    regexp_extract_all,
    rtrim,
    sequence,
    shiftright,
    shiftrightunsigned,
    sort_array,
    split,
    struct,
    substring,
    when,
    xxhash64,
)

from rowtide.llm.corpus import draw, with_row_key
from rowtide.llm.key_lists import (
    LONG_LINE_WORDS,
    ROUGH_STEP,
    ROUGH_WORDS,
    KeyLayout,
    fit_layout,
    unpack_start_and_length,
)
from rowtide.operators.columns import compute_once
from rowtide.operators.graph import connected_components
from rowtide.operators.ordered import first_after, with_running_aggregates
from rowtide.operators.skew import salted_join, broadcast_or_salted_join
from rowtide.session import preferring
from rowtide.workspace import materialize

POSITION_COLUMNS = ["row", "line_no"]
# Performance tuning only: the key count at which a bucket is hot, the fraction of lines sampled to
# detect buckets too large for one task, and the maximum number of those to split across tasks.
CROWD = 32
SKEW_SAMPLE = 0.01
SPREAD_BUCKETS = 100_000
# The keys are larger than the source text, so they are shuffled in this many separate passes.
KEY_PASSES = 4
KEY_BITS = 40
SIGNATURE_LONGS = 8
# Chunk size in words and maximum edits per chunk for the initial comparison of long lines.
PIECE_WORDS, PIECE_EDITS = 32, 6
# Hash arrays write faster with the legacy two-level list format and no dictionary encoding. Small
# row groups let multiple tasks process the keys of a single file.
PLAIN_LIST_PARQUET_OPTIONS = {
    "spark.sql.parquet.writeLegacyFormat": "true",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(16 << 20),
}
# A sequence of letters, marks and digits. The middle term is a fast path: one check per letter.
WORD_PATTERN = r"[\p{L}[\p{M}\p{N}]]\p{L}*[\p{L}\p{M}\p{N}]*"
# A word plus any following spaces and words. Explicitly listed characters match by table lookup.
LATIN_1_ALPHANUMERICS = "".join(filter(str.isalnum, map(chr, range(256))))
PHRASE_PATTERN = (
    rf"[\p{{L}}[\p{{M}}\p{{N}}]](?:[ {LATIN_1_ALPHANUMERICS}]+|{WORD_PATTERN})*+"
)


def dedup_lines(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """Deduplicate lines, keeping the first by id and position in each connected component.

    Lines are normalized to lowercase alphanumeric words. Two lines match if their normalized forms
    have the same 64-bit hash, or if their word-level edit distance (insertions, deletions and
    substitutions) is at most ``1 - similarity`` times the longer line's word count. The resulting
    components are identical to those of an all-pairs comparison.

    Returns one row per input row, with the original columns in the ``doc`` struct, the
    deduplicated ``text`` and the sorted, zero-based line numbers in ``removed_lines``. Lines with
    no words are always kept, null text stays null, and long lines are never truncated. Duplicate
    rows are deduplicated against each other, and null ids sort last. Empty input returns no rows.
    """
    if not 0 < similarity <= 1:
        raise ValueError("The similarity must be above 0 and at most 1")
    keyed_docs = with_row_key(docs)
    with preferring(docs.sparkSession, PLAIN_LIST_PARQUET_OPTIONS):
        line_records = materialize(_occurrences_and_distinct_lines(keyed_docs))
    lines = line_records.filter("length IS NOT NULL").drop("place")
    pairs, hot_lines = _find_candidates(lines, similarity)
    links = _cluster_similar_lines(pairs, hot_lines, lines, similarity)
    groups = materialize(
        _get_duplicate_groups(lines.select("line", "digest", "copies"), links)
    )

    duplicates = _find_duplicate_occurrences(
        line_records.filter("place IS NOT NULL").select("digest", "place"), groups
    )
    removed_per_doc = duplicates.groupBy("row").agg(
        sort_array(collect_list("line_no")).alias("removed")
    )
    annotated_docs = keyed_docs.join(removed_per_doc, "row", "left")
    kept_lines_sql = (
        "transform(array_except(sequence(0, size(parts) - 1), removed), n -> parts[n])"
    )
    text_lines = when(isnotnull("removed"), split("doc.text", "\n"))
    return annotated_docs.withColumn("parts", text_lines).selectExpr(
        "doc",
        f"if(removed IS NULL, doc.text, array_join({kept_lines_sql}, '\\n')) AS text",
        "coalesce(removed, array()) AS removed_lines",
    )


def build_line_keys(keyed_docs: DataFrame, similarity: float) -> DataFrame:
    """Return the blocking ``keys`` of each line long enough to allow an edit.

    ``quorum`` is the minimum number of keys that a similar line must share.
    """
    keys = _with_keys(
        _hash_lines(keyed_docs).withColumn("length", array_size("words")), similarity
    )
    min_shared = _min_shared_keys(col("length"), similarity).alias("quorum")
    per_line = keys.groupBy(*POSITION_COLUMNS, col("digest").alias("line"), "length")
    return per_line.agg(collect_list("bucket").alias("keys"), min_shared).drop("length")


def _hash_lines(keyed_docs: DataFrame) -> DataFrame:
    """Return the ``digest`` and hashed ``words`` of every line occurrence that contains a word.

    Matching whole phrases and splitting on spaces is faster than matching each word separately.
    """
    raw_lines = keyed_docs.select(
        "row", posexplode(split("doc.text", "\n")).alias("line_no", "raw")
    )
    phrases = regexp_extract_all(lower("raw"), lit(PHRASE_PATTERN), 0)
    cleaned = compute_once(raw_lines, "spaced", rtrim(concat_ws(" ", phrases))).filter(
        "spaced <> ''"
    )
    collapse_spaces_sql = "concat_ws(' ', array_remove(split(spaced, ' '), ''))"
    normalized = cleaned.selectExpr(
        *POSITION_COLUMNS,
        f"if(contains(spaced, '  '), {collapse_spaces_sql}, spaced) AS plain",
    )
    word_hashes_sql = "transform(split(plain, ' '), word -> hash(word)) AS words"
    return normalized.selectExpr(
        *POSITION_COLUMNS, "xxhash64(plain) AS digest", word_hashes_sql
    )


def _occurrences_and_distinct_lines(keyed_docs: DataFrame) -> DataFrame:
    """Return one row per occurrence (with its ``place``) and one per distinct ``line``.

    Both row types carry the ``digest``; distinct lines also carry their words and number of
    ``copies``. They share a table so that the text is tokenized only once. Sampled lines copy
    their words into ``sample``, which can be read without scanning the full ``words`` column.
    """
    occurrence_sql = "struct(struct(row, line_no) AS place, NULL AS words)"
    records = _hash_lines(keyed_docs).selectExpr(
        "digest", f"inline(array({occurrence_sql}, struct(NULL AS place, words)))"
    )
    line_id = when(isnull("place"), monotonically_increasing_id())
    record_counts = records.groupBy(*records.columns).agg(F.count("*").alias("copies"))
    sample = when(draw("digest") < SKEW_SAMPLE, col("words"))
    return record_counts.withColumns(
        {"length": array_size("words"), "line": line_id, "sample": sample}
    )


def _choose_ngram_size(max_size: int, similarity: float) -> int:
    """Return the largest n up to ``max_size`` for which an n-gram survives the allowed edits."""
    valid_sizes = (
        size for size in range(1, max_size + 1) if size * (1 - similarity) < 1 - 1e-6
    )
    return max(valid_sizes, default=1)


def _explode_ngrams(lines: DataFrame, size: int) -> tuple[DataFrame, list[Column]]:
    """Return one row per n-gram ``start``, and its word columns. Trailing n-grams wrap around."""
    exploded = lines.select("*", posexplode("words").alias("start", "first_word"))
    positions = [f"(start + {offset})" for offset in range(1, size)]
    next_words = [
        expr(f"get(words, if({pos} < length, {pos}, {pos} % length))")
        for pos in positions
    ]
    return exploded, [col("first_word"), *next_words]


def _max_ngrams_lost(length: Column, size: int, similarity: float) -> Column:
    """Return the maximum number of a line's n-grams that can be missing from a similar line.

    A longer line allows more edits, but each inserted word invalidates one fewer n-gram.
    """
    return floor(size * (length * (1 - similarity) + 1e-9)).cast("int")


def _min_shared_keys(length: Column, similarity: float) -> Column:
    """Return the minimum number of keys that a line shares with any similar line."""
    return length - _max_ngrams_lost(
        length, _choose_ngram_size(4, similarity), similarity
    )


def _with_keys(
    lines: DataFrame, similarity: float, part: int = 0, parts: int = 1
) -> DataFrame:
    """Explode lines long enough to allow an edit into one row per blocking key (``bucket``).

    Keys are hash-partitioned into ``parts`` subsets, and only subset ``part`` is returned.
    """
    length = col("length")
    eligible_lines = lines.filter(_allowed_edits(length, length + 1, similarity) > 0)
    ngrams, words = _explode_ngrams(eligible_lines, _choose_ngram_size(4, similarity))
    # Codegen inlines scalar literals but not arrays, so all passes reuse the same generated code.
    part_ngrams = ngrams.filter(array_contains(lit([part]), pmod(words[0], lit(parts))))
    return part_ngrams.withColumn("bucket", _key(*words))


def _key(*values: Column | str) -> Column:
    return shiftrightunsigned(xxhash64(*values), 64 - KEY_BITS)


def _find_candidates(
    lines: DataFrame, similarity: float
) -> tuple[DataFrame, DataFrame]:
    """Return candidate pairs (``a``, ``b``) and hot lines, which could match on hot buckets alone.

    Any two similar lines either form a candidate pair or are both hot. ``is_link`` marks a
    confirmed match: the allowed edits cover every position except those where both lines start
    the same n-gram.
    """
    sampled_keys = _with_keys(lines.selectExpr("length", "sample AS words"), similarity)
    hot_buckets = sampled_keys.groupBy("bucket").count().filter(col("count") >= CROWD)
    skewed_buckets = materialize(
        hot_buckets.orderBy(desc("count")).limit(SPREAD_BUCKETS)
    )
    layout = fit_layout(lines, KEY_PASSES)
    keys_by_pass = [
        _with_keys(lines, similarity, part, KEY_PASSES) for part in range(KEY_PASSES)
    ]
    with preferring(lines.sparkSession, layout.settings()):
        pass_counts = [
            materialize(_meetings(keys, skewed_buckets, similarity, layout))
            for keys in keys_by_pass
        ]
    per_pair = reduce(DataFrame.union, pass_counts).groupBy("a", "b", "longer")
    totals = per_pair.agg(
        F.sum("shared").alias("shared"), F.sum("unmoved").alias("unmoved")
    )
    max_length = col("longer")
    overlaps = totals.withColumn("quorum", _min_shared_keys(max_length, similarity))

    stats_struct = expr("struct(shared AS keys, shared >= quorum AS suffice)")
    hot_key_stats = materialize(
        overlaps.filter("b IS NULL").select("a", stats_struct.alias("crowds"))
    )
    pairs = (
        overlaps.filter("b IS NOT NULL")
        .join(hot_key_stats.toDF("a", "of_a"), "a", "left")
        .filter("shared + nvl(of_a.keys, 0) >= quorum")
        .join(hot_key_stats.toDF("b", "of_b"), "b", "left")
        .filter("shared + nvl(of_b.keys, 0) >= quorum")
        .filter("(of_a.suffice AND of_b.suffice) IS NOT TRUE")
    )
    hot_lines = hot_key_stats.filter("crowds.suffice").selectExpr("a AS line")
    within_edit_limit = max_length - col("unmoved") <= _allowed_edits(
        max_length, max_length, similarity
    )
    is_match = (max_length < ROUGH_WORDS) & within_edit_limit
    return materialize(pairs.select("a", "b", is_match.alias("is_link"))), hot_lines


def _meetings(
    keys: DataFrame,
    skewed_buckets: DataFrame,
    similarity: float,
    layout: KeyLayout | None = None,
) -> DataFrame:
    """Count the keys that lines ``a`` and ``b`` share in small buckets.

    Rows with a null ``b`` count the keys of ``a`` that fall in hot buckets. An n-gram counts as
    ``shared`` only if the allowed edits cover the differences in word count before and after it,
    or if the ``longer`` line is too long for this position filter. It counts as ``unmoved`` if it
    starts at the same position in both lines. ``skewed_buckets`` are already known to be hot.
    """
    layout = layout or fit_layout(keys.select("line", "length").distinct())
    key_lists = layout.gather(
        keys.join(broadcast(skewed_buckets), "bucket", "left"), isnotnull("count")
    )
    positions = struct(
        *unpack_start_and_length("key"), *unpack_start_and_length("mate")
    )
    # Use a generator so that positions are unpacked once rather than in every predicate.
    unpacked = inline(array(positions)).alias("start", "length", "other_start", "other")
    key_matches = layout.mates(key_lists, CROWD).select("key", "mate", unpacked)

    max_length = greatest("length", "other")
    total_shift = expr(
        "abs(start - other_start) + abs((length - start) - (other - other_start))"
    )
    # Rounding adds less than three steps to the shift and lowers the edit limit by at most one step.
    tolerance = when(max_length >= ROUGH_WORDS, 4 * ROUGH_STEP).otherwise(0)
    is_aligned = (
        total_shift
        <= _allowed_edits(col("length"), col("other"), similarity) + tolerance
    )
    return (
        key_matches.filter(
            isnull("mate") | is_aligned | (max_length == LONG_LINE_WORDS)
        )
        .withColumns(
            {"a": layout.line("key"), "b": layout.line("mate"), "longer": max_length}
        )
        .groupBy("a", "b", "longer")
        .agg(
            F.count("*").alias("shared"),
            expr("count_if(start = other_start) AS unmoved"),
        )
        .filter("a IS DISTINCT FROM b")
    )


def _bucket_by_rarest_ngrams(lines: DataFrame, similarity: float) -> DataFrame:
    """Assign each line a ``bucket`` for each of its rarest n-grams, skipping those seen only once.

    ``previous`` is the line's preceding n-gram in rarity order, or a negative sentinel unique to
    the line if there is none. Lines with the same ``previous`` are already paired in that bucket.
    """
    size = _choose_ngram_size(2, similarity)
    exploded, words = _explode_ngrams(lines, size)
    ngrams = exploded.select("line", "length", _key(*words).alias("bucket"))
    repeated_ngrams = ngrams.groupBy("bucket").count().filter("count > 1")
    ngrams_with_counts = broadcast_or_salted_join(
        ngrams, repeated_ngrams, ["bucket"], ["line"]
    )
    # Pack (count, bucket) into a single bigint sort key. N-grams that occur once get a count of 0.
    sort_key = expr(
        f"(least(nvl(count, 0), {(1 << 63 - KEY_BITS) - 1}) << {KEY_BITS}) + bucket"
    )
    prefix_length = _max_ngrams_lost(col("length"), size, similarity) + 1
    rarest = F.slice(sort_array(collect_list(sort_key)), 1, prefix_length).alias(
        "rarest"
    )
    mask = (1 << KEY_BITS) - 1
    previous_sql = f"coalesce(get(rarest, rank - 1) & {mask}, ~line) AS previous"
    return (
        ngrams_with_counts.groupBy("line", "length")
        .agg(rarest)
        .selectExpr("*", "posexplode(rarest) AS (rank, run)")
        .filter(f"run > {mask} AND run IS DISTINCT FROM get(rarest, rank - 1)")
        .selectExpr("line", "length", f"run & {mask} AS bucket", previous_sql)
    )


def _allowed_edits(first: Column, second: Column, similarity: float) -> Column:
    return floor(greatest(first, second) * (1 - similarity) + 1e-9).cast("int")


def _passes_length_filter(first: str, second: str, similarity: float) -> Column:
    lengths = col(first), col(second)
    return F.abs(lengths[0] - lengths[1]) <= _allowed_edits(*lengths, similarity)


def _cluster_similar_lines(
    pairs: DataFrame, hot_lines: DataFrame, lines: DataFrame, similarity: float
) -> DataFrame:
    """Return the connected component (``group``) of every ``line`` that has a near-duplicate.

    Each hot line is first compared with the next line by length in each of its buckets, which
    connects large clusters in a linear number of comparisons. After that, lines in a bucket are
    compared only if they are still in different groups. The result is the same as comparing all
    pairs within each bucket.
    """
    confirmed_pairs, unverified_pairs = (
        pairs.filter(condition).select("a", "b")
        for condition in ("is_link", "NOT is_link")
    )
    candidate_ids = (
        unverified_pairs.selectExpr("explode(array(a, b)) AS line")
        .union(hot_lines)
        .distinct()
    )
    line_words = lines.select("line", "length", "words")
    with preferring(lines.sparkSession, PLAIN_LIST_PARQUET_OPTIONS):
        candidates = materialize(
            broadcast_or_salted_join(
                line_words, candidate_ids, ["line"], ["line"], "left_semi"
            )
        )
    num_candidates = candidates.count()
    encoded_lines = materialize(
        _encode_words_as_chars(candidates).join(_compute_signatures(candidates), "line")
    )
    hot_candidates = broadcast_or_salted_join(
        candidates, hot_lines, ["line"], ["line"], "left_semi", num_candidates
    )
    prefix_buckets = _bucket_by_rarest_ngrams(hot_candidates, similarity)
    with preferring(lines.sparkSession, fit_layout(candidates).settings()):
        bucket_members = materialize(prefix_buckets)

    next_line_agg = {"next": first_after(struct("line", "length"))}
    initial_pairs = materialize(
        with_running_aggregates(
            bucket_members, ["bucket"], ["length", "line"], next_line_agg
        )
        .filter(_passes_length_filter("length", "next.length", similarity))
        .selectExpr("line AS a", "next.line AS b")
        .distinct()
        .union(unverified_pairs)
    )
    components = connected_components(
        _verified(initial_pairs, encoded_lines, similarity).union(confirmed_pairs)
    )
    labels = materialize(components.toDF("line", "group"))
    num_labels = labels.count()
    remaining_pairs = materialize(
        _pairs_across_groups(
            bucket_members, labels, encoded_lines, num_labels, similarity
        )
    )
    cross_group_matches = _verified(remaining_pairs, encoded_lines, similarity)
    merged_components = connected_components(
        cross_group_matches.selectExpr("group_a AS a", "group_b AS b")
    )

    group_mapping = materialize(
        merged_components.toDF("group", "merged"), at_most=num_candidates
    )
    merged_labels = broadcast_or_salted_join(
        labels, group_mapping, ["group"], ["line"], at_most=num_candidates
    )
    # A group id is the id of one of its lines, so each mapping row doubles as that line's label.
    other_labels = merged_labels.filter("line <> group OR merged IS NULL")
    return other_labels.selectExpr("line", "coalesce(merged, group) AS group").union(
        group_mapping
    )


def _get_duplicate_groups(lines: DataFrame, links: DataFrame) -> DataFrame:
    """Map ``digest`` to ``group`` for every distinct line with an exact or near-duplicate."""
    duplicated_lines = broadcast_or_salted_join(
        lines, links, ["line"], ["line"]
    ).filter("copies > 1 OR group IS NOT NULL")
    return duplicated_lines.selectExpr("digest", "coalesce(group, line) AS group")


def _with_group_labels(lines: DataFrame, labels: DataFrame, count: int) -> DataFrame:
    """Add each line's ``group``, defaulting to its own id if it has no label."""
    joined = broadcast_or_salted_join(lines, labels, ["line"], ["line"], at_most=count)
    return joined.withColumn("group", nvl("group", "line"))


def _encode_words_as_chars(lines: DataFrame) -> DataFrame:
    """Encode each line as a string with one character per word.

    Word hashes map to the roughly one million code points outside the Basic Multilingual Plane.
    """
    code_points_sql = (
        "transform(words, word -> lpad(hex(65536 + (word & 1048575)), 8, '0'))"
    )
    encoded_sql = (
        f"decode(unhex(array_join({code_points_sql}, '')), 'UTF-32') AS spelling"
    )
    return lines.selectExpr("line", encoded_sql)


def _compute_signatures(lines: DataFrame) -> DataFrame:
    """Compute each line's parity ``signature`` by XORing one hash-selected bit per word."""
    words = lines.select("line", explode("words").alias("word"))
    field_index_sql = f"(word >>> 6) % {SIGNATURE_LONGS}"
    xor_aggs = [
        expr(f"bit_xor(if({field_index_sql} = {n}, 1L << (word & 63), 0L)) AS s{n}")
        for n in range(SIGNATURE_LONGS)
    ]
    return words.groupBy("line").agg(struct(*xor_aggs).alias("signature"))


def _edit_distance_lower_bound(
    signatures: tuple[str, str], lengths: tuple[Column, Column]
) -> Column:
    """Return a lower bound on the edit distance between two lines.

    An edit either flips at most two signature bits, or flips one and changes the length by one.
    """
    first, second = signatures
    hamming_distances = [
        expr(f"bit_count({first}.s{n} ^ {second}.s{n})") for n in range(SIGNATURE_LONGS)
    ]
    return shiftright(reduce(add, hamming_distances, F.abs(lengths[0] - lengths[1])), 1)


def _edit_distance_upper_bound(first: Column, second: Column) -> Column:
    """Return an upper bound on the edit distance of encoded lines, summed over aligned chunks."""

    def add_chunk_distance(acc: Column, start: Column) -> Column:
        chunks = [substring(encoded, start, PIECE_WORDS) for encoded in (first, second)]
        # levenshtein returns -1 above the threshold; pmod maps that to replacing the whole chunk.
        distance = pmod(levenshtein(*chunks, PIECE_EDITS), lit(PIECE_WORDS + 1))
        return acc + when(chunks[0] == chunks[1], 0).otherwise(distance)

    max_length = greatest(F.length(first), F.length(second))
    return aggregate(
        sequence(lit(1), max_length, lit(PIECE_WORDS)), lit(0), add_chunk_distance
    )


def _pairs_across_groups(
    bucket_members: DataFrame,
    labels: DataFrame,
    encoded_lines: DataFrame,
    count: int,
    similarity: float,
) -> DataFrame:
    """Return same-bucket pairs from different groups that pass the length and signature filters.

    A bucket's largest group is never joined with itself. Buckets whose lines all share the same
    previous bucket yield no new pairs, which skips all but the first n-gram of a shared passage.
    """
    labeled_members = materialize(_with_group_labels(bucket_members, labels, count))
    group_stats = labeled_members.groupBy("bucket", "group").agg(
        F.count("*").alias("count"),
        F.min("previous").alias("low"),
        F.max("previous").alias("high"),
    )
    largest_group = expr("max(struct(count, group)).group AS commonest")
    has_pairs = expr("count(*) > 1 AND min(low) < max(high) AS has_pairs")
    candidate_buckets = (
        group_stats.groupBy("bucket")
        .agg(largest_group, has_pairs)
        .filter("has_pairs")
        .drop("has_pairs")
    )
    candidate_members = broadcast_or_salted_join(
        labeled_members, candidate_buckets, ["bucket"], ["line"], "inner"
    )
    signatures = encoded_lines.select("line", "signature")
    candidates = materialize(
        salted_join(
            candidate_members,
            signatures,
            ["line"],
            ["bucket"],
            "inner",
            like=labeled_members,
        )
    )

    probe = struct("line", "length", "group", "previous", "signature").alias("probe")
    probes = candidates.filter("group <> commonest").select("bucket", probe)
    lengths = col("length"), col("probe.length")
    min_edits = _edit_distance_lower_bound(("signature", "probe.signature"), lengths)
    return (
        salted_join(candidates, probes, ["bucket"], ["line"], "inner")
        .filter(
            "previous <> probe.previous AND (group = commonest OR group < probe.group)"
        )
        .filter(_passes_length_filter("length", "probe.length", similarity))
        .filter(min_edits <= _allowed_edits(*lengths, similarity))
        .selectExpr(
            "line AS a", "probe.line AS b", "group AS group_a", "probe.group AS group_b"
        )
        .distinct()
    )


def _verified(
    pairs: DataFrame, encoded_lines: DataFrame, similarity: float
) -> DataFrame:
    """Filter candidate pairs (``a``, ``b``) to those within the allowed edit distance.

    Most matches are close to the signature lower bound, so long lines are first compared chunk by
    chunk, and a narrow-band Levenshtein distance is tried before the full threshold.
    """
    num_pairs = pairs.count()
    left_lines = encoded_lines.toDF("a", "first", "of_a")
    right_lines = encoded_lines.toDF("b", "second", "of_b")
    encoded_pairs = salted_join(pairs, left_lines, ["a"], ["b"], "inner", num_pairs)
    encoded_pairs = salted_join(
        encoded_pairs, right_lines, ["b"], ["a"], "inner", num_pairs, pairs
    )
    lengths = F.length("first"), F.length("second")
    max_edits = _allowed_edits(*lengths, similarity)
    min_edits = _edit_distance_lower_bound(("of_a", "of_b"), lengths)
    edit_bounds = struct(min_edits.alias("fewest"), max_edits.alias("allowed"))
    pairs_with_bounds = compute_once(encoded_pairs, "edits", edit_bounds).select(
        "*", "edits.*"
    )
    narrow_band_sql = "levenshtein(first, second, least(allowed, 2 * fewest + 2)) >= 0"
    full_band_sql = (
        "allowed > 2 * fewest + 2 AND levenshtein(first, second, allowed) >= 0"
    )
    is_long = greatest(*lengths) > 2 * PIECE_WORDS
    matches_by_chunks = is_long & (
        _edit_distance_upper_bound(col("first"), col("second")) <= col("allowed")
    )
    is_match = when(matches_by_chunks, True).otherwise(
        expr(f"if({narrow_band_sql}, true, {full_band_sql})")
    )
    return (
        pairs_with_bounds.filter("fewest <= allowed")
        .filter(is_match)
        .select(*pairs.columns)
    )


def _find_duplicate_occurrences(occurrences: DataFrame, groups: DataFrame) -> DataFrame:
    """Return the ``row`` and ``line_no`` of every occurrence except the first in each group."""
    num_digests = groups.count()
    labeled_occurrences = broadcast_or_salted_join(
        occurrences, groups, ["digest"], ["place"], "inner", num_digests
    )
    positions = materialize(labeled_occurrences.select("group", "place"))
    first_positions = positions.groupBy("group").agg(F.min("place").alias("first"))
    joined = broadcast_or_salted_join(
        positions, first_positions, ["group"], ["place"], "inner", num_digests
    )
    return joined.filter("place <> first").select("place.*")
