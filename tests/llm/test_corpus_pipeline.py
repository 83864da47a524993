import random

import pytest

import corpus_pipeline
from rowtide.llm import queries
from rowtide.llm.corpus import TABLES
from rowtide.workspace import materialize
from tests.helpers import to_multiset, make_df
from tests.llm import samples


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("empty")
    for name, schema in TABLES.items():
        make_df(spark, [], schema).write.parquet(f"{corpus_dir}/{name}.parquet")
    return str(corpus_dir)


def test_each_stage_processes_previous_stage_output(spark, empty_dir):
    rng = random.Random(13)
    footer = " ".join(samples.words(rng, 12))
    story_words = samples.words(rng, 90)
    rows = [
        (
            doc_id,
            " ".join(samples.words(rng, 60)) + f"\n{footer}",
            "en",
            "hot" if doc_id % 2 else f"site{doc_id % 12}",
        )
        for doc_id in range(120)
    ]
    # A copy with different line breaks passes line deduplication but is caught by shingle matching.
    rewrapped = "\n".join(
        " ".join(story_words[start : start + 30]) for start in (0, 30, 60)
    )
    rows += [
        (200, " ".join(story_words), None, "site0"),
        (201, rewrapped, "en", "site0"),
        *samples.make_edge_case_rows(300),
    ]
    stage_dfs = [samples.make_documents(spark, rows)]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], empty_dir)))
    *filtered_dfs, packed_df = stage_dfs
    assert all(df.dtypes == stage_dfs[0].dtypes for df in filtered_dfs)

    ids = [to_multiset(df, "doc_id") for df in filtered_dfs]
    assert ids[0] - ids[1] == to_multiset([(300,), (301,), (302,), (303,), (None,)])
    assert filtered_dfs[1].filter("lang IS NULL").isEmpty()
    assert ids[1] - ids[2] == to_multiset([(305,), (306,), (None,)])
    has_footer_or_wrong_length = (
        f"contains(text, '{footer}') OR n_chars <> length(text)"
    )
    assert to_multiset(
        filtered_dfs[2].filter(has_footer_or_wrong_length), "doc_id"
    ) == to_multiset([(0,)])
    assert ids[2] - ids[3] == to_multiset([(201,)])
    counts_before, counts_after = (to_multiset(df, "source") for df in filtered_dfs[3:])
    assert 22 <= counts_after["hot",] <= 27 and set(counts_before - counts_after) == {
        ("hot",)
    }
    assert set(to_multiset(packed_df.filter("sequence IS NOT NULL"), "doc_id")) == set(
        ids[4]
    )


@pytest.mark.parametrize(
    "query",
    [
        corpus_pipeline.run,
        queries.secret_scan,
        queries.toxicity,
        queries.sharding,
        queries.exact_dedup,
        queries.hamming_top_k,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []


def test_each_stage_releases_memory_from_completed_jobs(spark, empty_dir, monkeypatch):
    release_calls = []
    monkeypatch.setattr("rowtide.memory._has_executors", lambda _: True)
    monkeypatch.setattr("rowtide.memory.LEAST_PAUSE_SECONDS", 3600)
    monkeypatch.setattr("rowtide.memory.release_memory", release_calls.append)
    corpus_pipeline.run(spark, empty_dir)
    assert release_calls == [spark] * len(corpus_pipeline.STAGES)
