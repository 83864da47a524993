"""Table schemas, message schemas and column constraints for the marketplace dataset."""

from datetime import datetime

from rowtide.functions.json_values import (
    clock_time,
    integer,
    iso_time,
    number,
    string,
    truncated_int,
)
from rowtide.operators.constraints import ColumnRule

AD_KEY = ["id"]
AD_VALUE_COLUMNS = ["title", "description", "price", "seller", "created_at"]
LISTING_COLUMNS = ["id", "product", "description", "price", "kdv"]
FLAT_COLUMNS = ["a", "b", "c_c1", "c_c2"]

# Table schemas. ``kdv`` is the VAT rate as a fraction.
AD_IMAGE_SCHEMA = "title string, description string, price int, seller string, created_at timestamp_ntz"
AD_SCHEMA = f"id bigint, {AD_IMAGE_SCHEMA}"
BINLOG = (
    "log_pos bigint, txn_id bigint, committed_at timestamp_ntz, db_name string, table_name string, "
    f"op string, id bigint, old_id bigint, before_row struct<{AD_IMAGE_SCHEMA}>, "
    f"after_row struct<{AD_IMAGE_SCHEMA}>"
)
SNAPSHOT_CHUNK_SCHEMA = (
    "chunk_no bigint, first_id bigint, last_id bigint, low_pos bigint, high_pos bigint"
)
CONSUMER_OFFSET_SCHEMA = (
    "group_name string, topic string, partition_no int, next_offset bigint"
)
LISTING_SCHEMA = (
    "id bigint, product string, description string, price bigint, kdv double"
)
LISTING_EVENT_SCHEMA = f"arrival_no bigint, arrived_at timestamp_ntz, {LISTING_SCHEMA}, timestamp_column timestamp_ntz"
PRICED_LISTING_SCHEMA = (
    f"{LISTING_SCHEMA}, price_with_kdv double, window_start timestamp_ntz"
)
DOCUMENT_BODY_SCHEMA = "a bigint, b bigint, c array<struct<c1 string, c2 bigint>>"
DOCUMENT_SCHEMA = f"object_id string, {DOCUMENT_BODY_SCHEMA}"
FLAT_ROW_SCHEMA = "a int, b int, c_c1 string, c_c2 int"

# JSON message schemas, mapping each field to its parser.
AD_FIELDS = {
    "id": integer,
    "title": string,
    "description": string,
    "price": truncated_int,
    "seller": string,
    "created_at": iso_time,
}
OFFER_FIELDS = {
    "product": string,
    "description": string,
    "price": integer,
    "kdv": number,
}
LISTING_LINE_FIELDS = {"id": integer, **OFFER_FIELDS}
LISTING_FIELDS = {**LISTING_LINE_FIELDS, "timestamp_column": clock_time}
DOCUMENT_FIELDS = {"a": integer, "b": integer, "c": [{"c1": string, "c2": integer}]}

# Column constraints of the flat relational table.
FLAT_RULES = [
    ColumnRule("a", "int"),
    ColumnRule("b", "int"),
    ColumnRule("c_c1", "string", max_chars=255),
    ColumnRule("c_c2", "int"),
]


def get_source_ad_rules(load_time: datetime) -> list[ColumnRule]:
    """Return the source ad table's constraints, with ``created_at`` defaulting to ``load_time``."""
    return [
        ColumnRule("id", "bigint"),
        ColumnRule("title", "string", required=True, max_chars=255),
        ColumnRule("description", "string", max_bytes=65_535),
        ColumnRule("price", "int", required=True),
        ColumnRule("seller", "string", required=True, max_chars=100),
        ColumnRule("created_at", "timestamp_ntz", default=load_time.isoformat()),
    ]
