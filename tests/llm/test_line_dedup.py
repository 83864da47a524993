import random
import re
from collections import Counter
from itertools import combinations, product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, lower, regexp_extract_all, transform

from rowtide.llm import line_dedup
from rowtide.llm.corpus import with_row_key
from rowtide.llm.line_dedup import dedup_lines, build_line_keys
from rowtide.workspace import materialize
from tests.helpers import to_multiset, make_df, get_physical_plan
from tests.llm import samples


def edit_distance(first, second):
    row = list(range(len(second) + 1))
    for i, first_word in enumerate(first, start=1):
        prev_row, row = row, [i]
        for j, second_word in enumerate(second):
            row.append(
                min(
                    prev_row[j] + (first_word != second_word),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row[-1]


def share_a_bucket(first, second):
    return not set(first.keys).isdisjoint(second.keys)


def compute_fingerprints(spark, texts):
    return sorted(
        build_line_keys(
            with_row_key(samples.make_documents(spark, enumerate(texts))), 0.8
        ).collect()
    )


def find_candidates(spark, texts, similarity=0.8):
    docs_df = with_row_key(samples.make_documents(spark, enumerate(texts)))
    lines_df = materialize(line_dedup._occurrences_and_distinct_lines(docs_df)).filter(
        "length IS NOT NULL"
    )
    return line_dedup._find_candidates(lines_df, similarity)


def spy_on_row_counts(monkeypatch, func_name):
    counts = []
    original = getattr(line_dedup, func_name)

    def spy(df, *args):
        counts.append(df.count())
        return original(df, *args)

    monkeypatch.setattr(line_dedup, func_name, spy)
    return counts


def test_single_edit_copies_share_a_bucket_and_unrelated_lines_do_not(spark):
    rng = random.Random(10)
    lines = [samples.words(rng, count) for count in [12, 20, 50, 200] * 100 + [20_000]]
    fingerprints = compute_fingerprints(
        spark,
        [
            " ".join([*words, "\n", *samples.apply_random_edits(rng, words, 1)])
            for words in lines
        ],
    )
    originals = fingerprints[::2]
    copies = fingerprints[1::2]
    assert sum(map(share_a_bucket, originals, copies)) == len(lines)
    assert share_a_bucket(originals[-1], copies[-1])
    assert not any(share_a_bucket(*pair) for pair in combinations(originals, 2))


def test_long_lines_stay_candidates_after_several_edits(spark):
    rng = random.Random(12)
    lines = [(samples.words(rng, count), count // 25) for count in [75, 100, 150] * 100]
    texts = [
        " ".join([*words, "\n", *samples.apply_random_edits(rng, words, n)])
        for words, n in lines
    ]
    fingerprints = compute_fingerprints(spark, texts)
    assert sum(map(share_a_bucket, fingerprints[::2], fingerprints[1::2])) == len(lines)


def test_unrelated_lines_of_frequent_words_rarely_share_keys(spark):
    rng = random.Random(15)
    vocabulary = samples.words(rng, 60)
    texts = [" ".join(rng.choices(vocabulary, k=50)) for _ in range(300)]
    bucket_sizes = Counter(
        key for line in compute_fingerprints(spark, texts) for key in line.keys
    )
    assert (
        sum(size for size in bucket_sizes.values() if size > 1)
        < bucket_sizes.total() / 100
    )


def test_keys_are_split_across_multiple_shuffles(spark, monkeypatch):
    rng = random.Random(16)
    texts = [" ".join(samples.words(rng, 50)) for _ in range(40)]
    shuffle_sizes = spy_on_row_counts(monkeypatch, "_meetings")
    deduped_df = dedup_lines(samples.make_documents(spark, enumerate(texts * 2)))
    assert to_multiset(
        deduped_df.filter("text <> ''"), "doc.doc_id", "text"
    ) == to_multiset(list(enumerate(texts)))
    num_keys = sum(len(line.keys) for line in compute_fingerprints(spark, texts))
    assert sum(shuffle_sizes) == num_keys and max(shuffle_sizes) < 0.6 * num_keys


def test_shared_passage_at_distant_offsets_yields_no_candidates_and_small_shuffles(
    spark, monkeypatch
):
    rng = random.Random(18)
    segments = [[" ".join(samples.words(rng, 30)) for _ in range(3)] for _ in range(40)]
    texts = [
        f"{prefix} {passage}\n{passage} {suffix}"
        for prefix, passage, suffix in segments
    ]
    shuffle_sizes = spy_on_row_counts(monkeypatch, "_meetings")
    pairs_df, hot_buckets_df = find_candidates(spark, texts)
    assert pairs_df.isEmpty() and hot_buckets_df.isEmpty()
    assert max(shuffle_sizes) < 0.3 * sum(shuffle_sizes)


@pytest.mark.parametrize("percent", [90, 80, 75, 50])
def test_evenly_spaced_edits_within_threshold_yield_a_candidate_pair(spark, percent):
    rng, texts = random.Random(19), []
    for count in range(2, 42):
        num_edits = count * (100 - percent) // 100
        for offset, num_inserted in product(
            range(count // num_edits if num_edits else 0), (0, 1)
        ):
            words = samples.words(rng, count)
            edited = list(words)
            for position in reversed(
                range(offset, count, count // num_edits)[:num_edits]
            ):
                edited[position : position + 1] = samples.words(rng, num_inserted)
            # Add a unique suffix so that different pairs have no words in common.
            lines = [
                " ".join(f"{word}{len(texts)}" for word in line)
                for line in (words, edited)
            ]
            texts.append("\n".join(lines))
    pairs_df, hot_buckets_df = find_candidates(spark, texts, percent / 100)
    assert pairs_df.count() == len(texts) and hot_buckets_df.isEmpty()


def test_lines_sharing_only_a_passage_are_not_compared_pairwise(spark, monkeypatch):
    rng = random.Random(17)
    passage = samples.words(rng, 42)
    lines = [samples.words(rng, 18) + passage for _ in range(150)]
    # Up to 12 of 60 words may differ, so only the first of these two is a near-duplicate.
    lines += [samples.words(rng, count) + lines[count][count:] for count in (12, 13)]
    comparison_counts = spy_on_row_counts(monkeypatch, "_verified")
    deduped_df = dedup_lines(
        samples.make_documents(spark, enumerate(map(" ".join, lines)))
    )
    assert to_multiset(deduped_df.filter("text = ''"), "doc.doc_id") == to_multiset(
        [(150,)]
    )
    assert sum(comparison_counts) < 3 * len(lines)


def test_short_lines_sharing_only_first_and_last_words_have_distinct_keys(spark):
    rng = random.Random(20)
    texts = [
        " ".join(["yesterday", *samples.words(rng, 4), "afterwards"])
        for _ in range(200)
    ]
    keys = [key for line in compute_fingerprints(spark, texts) for key in line.keys]
    assert len(set(keys)) == len(keys) == 6 * len(texts)


def test_tokenizes_any_unicode_script_in_one_pass(spark):
    texts = [
        "\tE\u0301TÉ—Жук_٣4 𐐀😀a  ",
        "e\u0301té жук ٣4 𐐨 a",
        "e té жук ٣4 𐐨 a",
        "😀 …",
    ]
    lines_df = line_dedup._hash_lines(
        with_row_key(samples.make_documents(spark, enumerate(texts)))
    )
    original, equivalent, different = (
        line.words for line in sorted(lines_df.collect())
    )
    assert original == equivalent != different and len(original) == 5
    assert "regexp_replace" not in get_physical_plan(lines_df)


def test_duplicate_clusters_match_brute_force(spark, without_broadcasts):
    rng = random.Random(11)
    base = samples.words(rng, 20)
    # Permutations have the same SimHash but a large edit distance, so they separate similar neighbours.
    orderings = [base, base, base, *(rng.sample(base, len(base)) for _ in range(5))]
    lines = [
        samples.apply_random_edits(rng, rng.choice(orderings), rng.randrange(6))
        for _ in range(180)
    ]
    texts = [
        "\n".join(map(" ".join, lines[start : start + 3])) for start in range(0, 180, 3)
    ]
    edges = [
        (a, b)
        for a, b in combinations(range(180), 2)
        if 5 * edit_distance(lines[a], lines[b]) <= max(len(lines[a]), len(lines[b]))
    ]
    canonical_ids = set(samples.get_component_min_ids(180, edges).values())
    expected = [
        (
            id,
            "\n".join(
                " ".join(lines[n])
                for n in range(3 * id, 3 * id + 3)
                if n in canonical_ids
            ),
        )
        for id in range(60)
    ]
    deduped_df = dedup_lines(samples.make_documents(spark, enumerate(texts)))
    assert 6 < len(canonical_ids) < 90 and to_multiset(
        deduped_df, "doc.doc_id", "text"
    ) == to_multiset(expected)


@pytest.mark.parametrize("percent", [80, 60])
def test_short_templated_and_repetitive_lines_match_brute_force(spark, percent):
    # All lines are synthetic.
    rng = random.Random(14)
    lines = [["posted", "by", name, "at", "noon"] for name in samples.words(rng, 60)]
    lines += [["all", "rights", "reserved", *samples.words(rng, 2)] for _ in range(40)]
    lines += [rng.choices("ab", k=rng.randint(1, 11)) for _ in range(40)]
    for count in [*range(2, 16), 24, 40] * 5:
        words = samples.words(rng, count)
        lines += [
            words,
            samples.apply_random_edits(
                rng, words, max(count * (100 - percent) // 100, 1)
            ),
        ]
    edges = [
        (a, b)
        for (a, first), (b, second) in combinations(enumerate(lines), 2)
        if 100 * edit_distance(first, second)
        <= (100 - percent) * max(len(first), len(second))
    ]
    canonical_ids = set(samples.get_component_min_ids(len(lines), edges).values())
    deduped_df = dedup_lines(
        samples.make_documents(spark, enumerate(map(" ".join, lines))), percent / 100
    )
    assert {
        doc.doc_id for doc, text, _ in deduped_df.collect() if text
    } == canonical_ids


def test_ignores_case_and_punctuation_and_handles_edge_case_rows(spark):
    rows = [
        (1, "Sign  UP!\n\n---\nsign up\r\nÉté 1"),
        (2, "\n---\nété, 1\nété 2\n"),
        *samples.make_edge_case_rows(10),
    ]
    duplicate_text = rows[8][1]
    changed = [
        (1, "Sign  UP!\n\n---\nÉté 1", (3,)),
        (2, "\n---\nété 2\n", (2,)),
        (15, "", (0,)),
        (16, "", (0,)),
        (None, "", (0,)),
    ]
    unchanged = [
        (id, text, ())
        for id, text, *_ in rows
        if id not in (1, 2, 15) and text != duplicate_text
    ]
    deduped_rows = dedup_lines(samples.make_documents(spark, rows)).collect()
    actual = [(doc.doc_id, text, tuple(removed)) for doc, text, removed in deduped_rows]
    assert to_multiset(actual) == to_multiset(
        [*changed, *unchanged, (16, duplicate_text, ())]
    )


def test_word_pattern_matches_runs_of_letters_marks_and_digits(spark):
    texts = [("".join(chars),) for chars in product("a𐐨́٣ -", repeat=4)]
    patterns = line_dedup.WORD_PATTERN, r"[\p{L}\p{M}\p{N}]+"
    match_cols = [regexp_extract_all("text", lit(pattern), 0) for pattern in patterns]
    results = make_df(spark, texts, "text string").select(*match_cols).collect()
    assert all(words == expected for words, expected in results)


def test_edit_distance_bound_is_exact_for_scattered_substitutions_and_never_underestimates(
    spark,
):
    rng = random.Random(21)
    lines = [rng.choices("abcdefgh", k=count) for count in (1, 31, 32, 33, 64, 65, 130)]
    edit_cases = [(line, len(line) // divisor) for line in lines for divisor in (5, 30)]
    pairs = [
        (line, samples.apply_random_edits(rng, line, count))
        for line, count in edit_cases
    ]
    pairs += [(line, line + ["z"] * count) for line in lines for count in (1, 40)]
    string_pairs = [("ab" * 5_000, ("ab" * 24 + "az") * 200)] + [
        tuple(map("".join, p)) for p in pairs
    ]
    bound_col = line_dedup._edit_distance_upper_bound(col("first"), col("second"))
    results = (
        make_df(spark, string_pairs, "first string, second string")
        .select("*", bound_col)
        .collect()
    )
    *short_rows, longest_row = sorted(results, key=lambda row: len(row[0]))
    assert longest_row[2] == 200
    assert all(
        upper_bound >= edit_distance(first, second)
        for first, second, upper_bound in short_rows
    )


def test_long_lines_match_within_threshold_regardless_of_chunk_alignment(spark):
    rng, texts = random.Random(22), []
    for num_edits in (40, 41):
        replace_base, shift_base = samples.words(rng, 200), samples.words(rng, 200)
        positions = [32 * chunk + n for chunk in range(7) for n in range(6)][:num_edits]
        edited = [
            f"new{n}" if n in positions else word for n, word in enumerate(replace_base)
        ]
        texts += map(
            " ".join, [replace_base, edited, shift_base, shift_base[num_edits:]]
        )
    deduped_df = dedup_lines(samples.make_documents(spark, enumerate(texts)))
    assert to_multiset(deduped_df.filter("text = ''"), "doc.doc_id") == to_multiset(
        [(1,), (3,)]
    )


def test_near_duplicates_with_few_substitutions_skip_edit_distance_verification(
    spark, monkeypatch
):
    rng, texts = random.Random(23), []
    for count in (20, 50, 200):
        words = samples.words(rng, count)
        edited = [f"new{n}" if n % 20 == 19 else word for n, word in enumerate(words)]
        texts += map(" ".join, [words, edited])
    comparison_counts = spy_on_row_counts(monkeypatch, "_verified")
    deduped_df = dedup_lines(samples.make_documents(spark, enumerate(texts)))
    assert to_multiset(deduped_df.filter("text = ''"), "doc.doc_id") == to_multiset(
        [(1,), (3,), (5,)]
    )
    assert sum(comparison_counts) == 0


def test_keys_are_shuffled_once_as_two_columns(spark):
    keys_df = make_df(
        spark, [(7, 1, 0, 9)], "bucket bigint, line bigint, start int, length int"
    )
    largest_buckets_df = make_df(spark, [(8, 40)], "bucket bigint, count bigint")
    plan = get_physical_plan(line_dedup._meetings(keys_df, largest_buckets_df, 0.8))
    shuffled_columns = re.findall(r"\) Exchange\nInput \[(\d+)\]", plan)
    assert len(shuffled_columns) == 2 and shuffled_columns[0] == "2"


def test_lines_exceeding_max_encodable_length_match_within_threshold(spark):
    rng, texts = random.Random(24), []
    for num_edits in (1_000, 1_001):
        replace_base = samples.words(rng, 5_000)
        shift_base = samples.words(rng, 5_000)
        edited = replace_base[:-num_edits] + [f"new{n}" for n in range(num_edits)]
        texts += map(
            " ".join, [replace_base, edited, shift_base, shift_base[num_edits:]]
        )
    deduped_df = dedup_lines(samples.make_documents(spark, enumerate(texts)))
    assert to_multiset(deduped_df.filter("text = ''"), "doc.doc_id") == to_multiset(
        [(1,), (3,)]
    )


def test_keys_are_grouped_without_window_or_sort(spark):
    keys_df = make_df(
        spark, [(7, 1, 0, 9)], "bucket bigint, line bigint, start int, length int"
    )
    largest_buckets_df = make_df(spark, [(8, 40)], "bucket bigint, count bigint")
    plan = get_physical_plan(line_dedup._meetings(keys_df, largest_buckets_df, 0.8))
    assert not re.search(r"\) (Window|Sort)\b", plan)


def test_phrase_tokenization_matches_per_word_regex(spark):
    texts = ["".join(chars) for chars in product("aÉ𐐨\u0301٣ -", repeat=4)]
    texts += [
        f"a{chr(code_point)}b" for code_point in range(0x400) if chr(code_point) != "\n"
    ]
    texts += ["aж " * 50_000]
    docs_df = with_row_key(samples.make_documents(spark, enumerate(texts)))
    words = regexp_extract_all(lower("doc.text"), lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    expected = docs_df.select(
        "row", transform(words, lambda word: F.hash(word))
    ).collect()
    actual = line_dedup._hash_lines(docs_df).collect()
    assert {line.row: line.words for line in actual} == {
        row: hashes for row, hashes in expected if hashes
    }
    digest_pairs = {(line.digest, tuple(line.words)) for line in actual}
    assert all(len(set(values)) == len(digest_pairs) for values in zip(*digest_pairs))


def test_position_rounding_causes_no_false_negatives_or_positives(spark):
    rng, texts, duplicate_ids = random.Random(25), [], []
    for count, excess_edits in product(
        (255, 256, 257, 287, 319, 320, 4_063, 4_064), (0, 1)
    ):
        num_edits = count // 5 + excess_edits
        for retained, is_substitution in product(
            (slice(num_edits, None), slice(-num_edits)), (0, 1)
        ):
            words = samples.words(rng, count)
            inserted = [
                f"new{len(texts)}x{n}" for n in range(num_edits * is_substitution)
            ]
            texts += map(
                " ".join,
                [
                    words,
                    (
                        inserted + words[retained]
                        if retained.start
                        else words[retained] + inserted
                    ),
                ],
            )
            duplicate_ids += [] if excess_edits else [(len(texts) - 1,)]
    deduped_df = dedup_lines(samples.make_documents(spark, enumerate(texts)))
    assert to_multiset(deduped_df.filter("text = ''"), "doc.doc_id") == to_multiset(
        duplicate_ids
    )
