"""End-to-end tests of the CLI commands, from input files to output files."""

import json

import pytest

from rowtide import cli
from rowtide.plans.documents import expected_sql as documents_sql
from rowtide.plans.listings import expected_sql as listings_sql
from rowtide.plans.listings.pricing import read_priced
from rowtide.plans.replication import expected_sql as replication_sql
from rowtide.schemas import LISTING_EVENT_SCHEMA
from rowtide.sources.jdbc import read_jdbc
from rowtide.sources.tables import Table, open_table
from rowtide.sources.topics import RECORD_SCHEMA, RECORD_COLUMNS, Topic, scan_topic
from tests import database
from tests.compare import assert_matches_sql
from tests.helpers import (
    Inbox,
    make_ad,
    make_timestamp,
    to_multiset,
    make_envelope,
    records,
)


@pytest.fixture
def run(spark, tmp_path, odd_dir):
    """Run a command, expanding ``@name`` to a table in ``odd_dir`` and ``+name`` to a temp path."""

    def expand_arg(arg):
        paths_by_prefix = {
            "@": f"{odd_dir}/{arg[1:]}.parquet",
            "+": f"{tmp_path}/{arg[1:]}",
        }
        return paths_by_prefix.get(arg[0], arg)

    return lambda *parts: cli.main([expand_arg(arg) for arg in " ".join(parts).split()])


@pytest.mark.parametrize(
    ("options", "expected"),
    [
        ("--mode literal", replication_sql.LITERAL_REPLICA),
        (
            "--topic change_topic --group replica_writer @consumer_offsets",
            replication_sql.REPLICA_FROM_OFFSETS,
        ),
    ],
    ids=["literal", "taking over"],
)
def test_replicate_and_dump(spark, tmp_path, odd_dir, run, options, expected):
    run(
        "replicate --broker @change_topic --target +replica --start-from @ad_replica",
        "--quarantine +bad --checkpoint +checkpoint",
        options,
    )
    run("dump --target +replica --output +plain")
    assert_matches_sql(spark.read.parquet(f"{tmp_path}/plain"), odd_dir, expected)


def test_replicate_by_source_position_ignores_redelivered_change(spark, tmp_path, run):
    envelopes = [
        make_envelope("u", after=make_ad(1, price=pos), source={"pos": pos})
        for pos in (1, 2, 1)
    ]
    Inbox(spark, tmp_path / "topic", RECORD_SCHEMA).deliver(records(envelopes))
    run(
        "replicate --broker +topic --order source --target +out --quarantine +bad --checkpoint +c"
    )
    assert to_multiset(
        open_table(spark, f"{tmp_path}/out").read(), "id", "price"
    ) == to_multiset([(1, 2)])


def test_capture(spark, tmp_path, run):
    run(
        "capture --log @ad_binlog --tables market.ads outlet.ads --prefix cdc",
        "--broker +broker --checkpoint +checkpoint",
    )
    topics = to_multiset(scan_topic(spark, Topic(f"{tmp_path}/broker")), "topic")
    assert set(topics) == {("cdc.market.ads",), ("cdc.outlet.ads",)}


def test_mirror(spark, tmp_path, odd_dir, run):
    run(
        "mirror --dump @ads --log @ad_binlog --broker +broker --topic ads --target +replica",
        "--quarantine +bad --checkpoint +checkpoint",
    )
    run("dump --target +replica --output +plain")
    dump_df = spark.read.parquet(f"{tmp_path}/plain")
    assert_matches_sql(dump_df, odd_dir, replication_sql.REPLICA_OVER_TOPIC)


def test_flatten_is_idempotent_per_delivery_number(spark, tmp_path, odd_dir, run):
    for _ in range(2):
        run(
            "flatten --path @nested_docs --target +flat --start-from @flat_rows",
            "--refused +refused --delivery 1",
        )
    flat_df = Table(spark, f"{tmp_path}/flat").read()
    assert_matches_sql(flat_df, odd_dir, documents_sql.LOADED_FLAT_TABLE)


def test_flatten_loads_json_collection_into_database(spark, tmp_path, run):
    url = database.create(
        spark, "CREATE TABLE flat (a INT, b INT, c_c1 VARCHAR(255), c_c2 INT)"
    )
    elements = [{"c1": "x", "c2": 1}, None, {"c1": "y", "c2": 2**31}]
    (tmp_path / "docs.json").write_text(
        json.dumps({"_id": "one", "a": 1, "b": 2, "c": elements})
    )
    run(
        "flatten --format json --path +docs.json --id-field _id --refused +refused",
        f"--target flat --jdbc-url {url} --delivery 1",
    )
    assert to_multiset(read_jdbc(spark, url, "flat")) == to_multiset(
        [(1, 2, "x", 1), (1, 2, None, None)]
    )
    rejected_df = Table(spark, f"{tmp_path}/refused").read()
    assert to_multiset(rejected_df, "object_id", "violations") == to_multiset(
        [("one", "c_c2_out_of_range")]
    )


def test_flatten_infers_schema_for_selected_array_and_preserves_mixed_types(
    spark, tmp_path, run
):
    documents = [
        {"who": {"n": 1}, "v": 1, "tags": ["a", {"k": 2}]},
        {"v": "x", "tags": [3]},
        {"v": 2},
    ]
    (tmp_path / "docs.json").write_text("\n".join(map(json.dumps, documents)))
    run("flatten --format json --path +docs.json --array tags --target +tags")
    tags_df = Table(spark, f"{tmp_path}/tags").read()
    assert to_multiset(
        tags_df.selectExpr("who.n", "to_json(v)", "tags_k", "to_json(tags)")
    ) == to_multiset(
        [(1, "1", None, '"a"'), (1, "1", 2, None), (None, '"x"', None, "3")]
    )
    run("flatten --path @nested_docs --array c --target +flat")
    flat_df = Table(spark, f"{tmp_path}/flat").read()
    assert flat_df.columns == ["object_id", "a", "b", "c_c1", "c_c2"]


def test_flatten_export(spark, tmp_path, run):
    (tmp_path / "export.jsonl").write_text('\n{"a": 1, "b": 10, "c": [{"c2": 3}]}\n')
    run(
        "flatten-export --export +export.jsonl --output +flat --format orc --set-aside +aside"
    )
    assert to_multiset(
        spark.read.orc(f"{tmp_path}/flat"), "line_no", "a", "c_c2"
    ) == to_multiset([(2, 1, 3)])
    assert to_multiset(
        Table(spark, f"{tmp_path}/aside").read(), "line_no"
    ) == to_multiset([(1,)])


def test_publish(spark, tmp_path, run):
    (tmp_path / "feed.jsonl").write_text('{"id": "x", "price": 5}\n[]\n{"price": 6}\n')
    run(
        "publish --files +feed.jsonl --broker +broker --topic feed --set-aside +aside --first-id 7"
    )
    stored_records = scan_topic(spark, Topic(f"{tmp_path}/broker", "feed")).collect()
    messages = [
        json.loads(record.msg_value)
        for record in stored_records
        if record.msg_key is None
    ]
    assert to_multiset(
        (message["id"], message["price"]) for message in messages
    ) == to_multiset([(7, 5), (8, 6)])
    assert to_multiset(
        Table(spark, f"{tmp_path}/aside").read(), "line_no"
    ) == to_multiset([(2,)])


def test_price(spark, tmp_path, odd_dir, run):
    run(
        "price --broker @listing_topic --output +csv --quarantine +bad --checkpoint +checkpoint"
    )
    priced_df = read_priced(spark, f"{tmp_path}/csv")
    assert_matches_sql(priced_df, odd_dir, listings_sql.PRICED_CLOSED_WINDOWS)


def test_store(spark, tmp_path, odd_dir, run):
    run(
        "store --broker @change_topic --target +records --flush-rows 50 --checkpoint +checkpoint"
    )
    stored_df = open_table(spark, f"{tmp_path}/records").read()
    source_sql = f"SELECT {', '.join(RECORD_COLUMNS)} FROM change_topic"
    assert_matches_sql(stored_df.drop("flush_no"), odd_dir, source_sql)
    assert len(to_multiset(stored_df, "flush_no")) > 1


def test_list_describes_runnable_jobs(spark, tmp_path, odd_dir, run, capsys):
    run("list")
    assert "document_size_profile\n    How the" in capsys.readouterr().out
    run(f"run document_size_profile --data {odd_dir} --output +result")
    result_df = spark.read.parquet(f"{tmp_path}/result")
    assert_matches_sql(result_df, odd_dir, documents_sql.SIZE_PROFILE)


def test_run_forwards_parameters_and_rejects_unknown_ones(
    spark, tmp_path, odd_dir, run, capsys
):
    run(
        f"run restore_ads_to_time --data {odd_dir} --output +result --set point=2020-01-01T00:00"
    )
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/result"), odd_dir, "SELECT * FROM ads"
    )
    with pytest.raises(SystemExit):
        run(f"run restore_ads_to_time --data {odd_dir} --set moment=2020-01-01")
    assert "no parameter moment" in capsys.readouterr().err


def test_run_resumes_stream_from_work_directory(spark, tmp_path, run):
    inbox = Inbox(
        spark, tmp_path / "data" / "listing_events.parquet", LISTING_EVENT_SCHEMA
    )
    for rows in (
        [(1, make_timestamp("12:00"), 7)],
        [(2, make_timestamp("12:01"), 7), (3, make_timestamp("12:01"), 8)],
    ):
        inbox.deliver(rows)
        run("run stream_drop_resent_listings --data +data --work +work")
    table = open_table(spark, f"{tmp_path}/work/first-copies")
    assert (
        to_multiset(table.read(), "arrival_no") == to_multiset([(1,), (3,)])
        and table.latest().number == 2
    )


@pytest.mark.parametrize(
    ("options", "complaint"),
    [
        ("--widen --jdbc-url jdbc:none", "need a target folder"),
        ("--group writer +offsets", "needs --topic"),
        ("--jdbc-options +missing.json", "not a readable file"),
    ],
)
def test_invalid_options_are_rejected_before_execution(run, capsys, options, complaint):
    with pytest.raises(SystemExit):
        run(
            "replicate --broker +in --target +out --quarantine +bad --checkpoint +c",
            options,
        )
    assert complaint in capsys.readouterr().err
