from rowtide.operators.json_codec import decode_json, encode_json
from rowtide.schemas import LISTING_SCHEMA, LISTING_LINE_FIELDS, LISTING_COLUMNS
from tests.helpers import to_multiset, make_df, get_physical_plan
from tests.odd_tables import TEXTS

# Synthetic messages, most deliberately malformed, mapped to their expected decode status.
STATUSES = {
    None: "no_value",
    b"": "bad_json",
    b'{"id": 1': "bad_json",
    b'{"id": 1} x': "bad_json",
    b'{"id": 1}{"id": 2}': "bad_json",
    b'{"id": 1},0]': "bad_json",
    b"{'id': 1}": "bad_json",
    b'{"kdv": NaN}': "bad_json",
    b'[{"id": 1}]': "bad_json",
    b"null": "bad_json",
    b'{"product": "\xff"}': "bad_json",
    b'{"id": "1"}': "bad_field",
    b'{"product": 1}': "bad_field",
    b"{}": "ok",
    b' {"ID": "other field", "price": null}\n': "ok",
}


def test_decode_status_reports_first_error(spark):
    messages_df = make_df(spark, enumerate(STATUSES), "no int, msg_value binary")
    decoded_df = decode_json(messages_df, LISTING_LINE_FIELDS)
    assert to_multiset(decoded_df, "no", "status") == to_multiset(
        enumerate(STATUSES.values())
    )


def test_encode_decode_round_trip(spark):
    rows = [(2**63 - 1, text, None, -5, 0.1 + 0.2) for text in TEXTS]
    messages_df = encode_json(make_df(spark, rows, LISTING_SCHEMA)).select("msg_value")
    assert b'"description":null' in messages_df.first().msg_value
    assert to_multiset(
        decode_json(messages_df, LISTING_LINE_FIELDS), *LISTING_COLUMNS
    ) == to_multiset(rows)


def test_json_is_parsed_once_when_filtering_on_decoded_columns(spark):
    messages_df = spark.range(3).selectExpr("binary(string(id)) AS msg_value")
    filtered_df = decode_json(messages_df, LISTING_LINE_FIELDS).filter(
        "status = 'ok' AND price > id"
    )
    assert get_physical_plan(filtered_df).count("parseJson") == 1
