import json
from datetime import datetime

import pytest
from pyspark.sql.functions import lit

from rowtide.operators import envelopes
from rowtide.operators.merge import Mode
from rowtide.schemas import AD_SCHEMA, AD_FIELDS, AD_KEY
from rowtide.sources.topics import RECORD_SCHEMA
from tests.helpers import (
    make_ad,
    make_timestamp,
    to_multiset,
    configured,
    make_envelope,
    make_df,
    get_physical_plan,
    records,
)

# Synthetic messages, some deliberately malformed: (message, MIRROR verdict, LITERAL verdict).
CLASSIFICATION_CASES = [
    (None, "tombstone", "tombstone"),
    (b"{bad", "bad_json", "bad_json"),
    (b"\xff", "bad_json", "bad_json"),
    (b"[1]", "bad_json", "bad_json"),
    (b"{}", "no_payload", "no_payload"),
    (b'{"payload": {}}', "no_payload", "no_payload"),
    (b'{"payload": {"other": null}}', "unknown_op", "unknown_op"),
    (make_envelope("C", after=make_ad(1)), "unknown_op", "unknown_op"),
    (make_envelope("c"), "no_after", "no_after"),
    (make_envelope("u", after={}), "no_after", "no_after"),
    (make_envelope("c", after=make_ad(None)), "bad_value", "bad_value"),
    (make_envelope("c", after=make_ad(1, "abc")), "bad_value", "bad_value"),
    (
        make_envelope("c", after=make_ad(1, created_at="2026-01-02T03:04:05.6Z")),
        "bad_value",
        "bad_value",
    ),
    (make_envelope("c", after=make_ad(1, None)), "accepted", "bad_value"),
    (make_envelope("u", after=make_ad(1, created_at=None)), "accepted", "bad_value"),
    (make_envelope("r", after=make_ad(1, "12")), "accepted", "accepted"),
    (make_envelope("d", before=make_ad(1)), "accepted", "no_after"),
    (make_envelope("d", after=make_ad(1, "abc")), "accepted", "accepted"),
    (make_envelope("d", before=make_ad("1")), "bad_value", "no_after"),
]


@pytest.mark.parametrize(("mode", "column"), [(Mode.MIRROR, 1), (Mode.LITERAL, 2)])
def test_cdc_screen_reports_first_validation_error(spark, mode, column):
    topic_df = make_df(
        spark, records(case[0] for case in CLASSIFICATION_CASES), RECORD_SCHEMA
    )
    classified_df = envelopes.cdc_screen(topic_df, AD_FIELDS, AD_KEY, mode)
    assert to_multiset(classified_df, "msg_offset", "verdict") == to_multiset(
        enumerate(case[column] for case in CLASSIFICATION_CASES)
    )


def test_cdc_unwrap_nulls_invalid_value_and_keeps_row(spark):
    messages = [
        make_envelope("u", make_ad(1), make_ad(2, "12.50", new=1)),
        make_envelope("x"),
        b'{"payload": {}}',
    ]
    changes_df = envelopes.cdc_unwrap(
        make_df(spark, records(messages), RECORD_SCHEMA), AD_FIELDS, AD_KEY
    )
    assert to_multiset(
        changes_df, "op", "before_id", "id", "price", "created_at"
    ) == to_multiset(
        [
            ("u", 1, 2, None, datetime(2026, 1, 2, 3, 4, 5)),
            ("x", None, None, None, None),
        ]
    )


def test_snapshot_message_serializes_nulls_and_truncates_timestamps(spark):
    df = make_df(
        spark,
        [(1, "", None, 5, "Shop", make_timestamp("02:30:00.9", day=8))],
        AD_SCHEMA,
    )
    snapshot_df = envelopes.cdc_snapshot(df, AD_KEY)
    message = envelopes.cdc_encode(snapshot_df, AD_KEY, {"db": lit("market")}).first()
    after = make_ad(1, 5, title="", description=None, created_at="2026-03-08T02:30:00Z")
    assert json.loads(message.msg_key) == {"payload": {"id": 1}}
    assert json.loads(message.msg_value) == {
        "payload": {
            "op": "r",
            "before": None,
            "after": after,
            "source": {"db": "market"},
        }
    }


def test_cdc_capture_distinguishes_null_from_empty_string_and_missing_row(spark):
    old_df = make_df(
        spark, [(1, None), (2, None), (3, None), (4, "a")], "id int, text string"
    )
    new_df = make_df(
        spark, [(1, None), (2, ""), (4, "A"), (5, None)], "id int, text string"
    )
    assert to_multiset(envelopes.cdc_capture(old_df, new_df, ["id"])) == to_multiset(
        [
            (2, "u", (2, None), (2, "")),
            (3, "d", (3, None), None),
            (4, "u", (4, "a"), (4, "A")),
            (5, "c", None, (5, None)),
        ]
    )


def test_cdc_route_matches_exactly_and_broadcasts_only_small_table_lists(
    spark, monkeypatch
):
    schema = "db_name string, table_name string"
    changes_df = make_df(
        spark, [("market", "ads"), ("market", "Ads"), ("outlet", "ads")], schema
    )
    allowlist_df = make_df(spark, [("market", "ads")] * 2, schema)
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        routed_df = envelopes.cdc_route(changes_df, allowlist_df, "cdc")
        assert to_multiset(routed_df, "topic") == to_multiset([("cdc.market.ads",)])
        assert "Broadcast" in get_physical_plan(routed_df)
        monkeypatch.setattr(envelopes, "MAX_BROADCAST_TABLES", 1)
        assert "Broadcast" not in get_physical_plan(
            envelopes.cdc_route(changes_df, allowlist_df)
        )
