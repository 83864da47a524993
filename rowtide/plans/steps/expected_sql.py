"""Expected results of the individual steps, implemented independently in DuckDB SQL."""

from rowtide.plans.listings.expected_sql import (
    DECODED_LINES_CTES,
    LATENESS_CLASSIFICATION,
    WINDOWED_CTES,
)
from rowtide.plans.sql_fragments import (
    AD_EVENTS_CTES,
    AD_VALUE_COLUMNS,
    CHANGE_MESSAGES_CTES,
    DATETIME_FORMAT,
    ELEMENTS_CTES,
    number,
)

_ROW_IMAGE = f"struct_pack(id, {AD_VALUE_COLUMNS})"

UNREAD_LISTING_RECORDS = """
SELECT partition_no, msg_offset, NULL::BLOB AS msg_key, msg_value, broker_time FROM listing_topic t
WHERE NOT EXISTS (
    FROM consumer_offsets o
    WHERE group_name = 'archiver' AND topic = 'listing_topic' AND o.partition_no = t.partition_no
        AND next_offset > msg_offset)
"""

ALL_LISTINGS = "SELECT * FROM listing_events"

LISTING_VALUES = "SELECT id, product, description, price, kdv FROM listing_events"

REPLAYED_LISTINGS = """
SELECT arrival_no AS msg_offset, id, product, description, price, kdv FROM listing_events
"""

ADS_BY_YEAR = "SELECT *, year(created_at)::INTEGER AS year FROM ads"

LOGGED_PRICES = """
SELECT log_pos, before_row.price AS old_price, after_row.price AS new_price FROM ad_binlog
"""

TAXED_LISTINGS = "SELECT *, price * (1 + kdv) AS price_with_kdv FROM listing_events"

FLATTENED_AFTER_IMAGES = """
SELECT log_pos, after_row.title AS after_row_title, after_row.description AS after_row_description,
    after_row.price AS after_row_price, after_row.seller AS after_row_seller,
    after_row.created_at AS after_row_created_at
FROM ad_binlog
"""

NESTED_ELEMENTS = "SELECT object_id, a, b, unnest(c) AS c FROM nested_docs"

VALID_FLAT_ROWS = f"WITH {ELEMENTS_CTES} SELECT * FROM fitting"

NUMBERED_LISTINGS = """
SELECT * REPLACE (row_number() OVER (ORDER BY arrival_no) - 1 AS id) FROM listing_events
"""

FIRST_ADS = "SELECT * FROM ads ORDER BY id LIMIT 20"

DECODED_OFFERS = f"""
WITH {DECODED_LINES_CTES}
SELECT file_name, line_no,
    CASE WHEN j IS NULL THEN 'bad_json' WHEN is_offer THEN 'ok' ELSE 'bad_field' END AS status,
    product, description, price, kdv
FROM decoded
"""

ENCODED_DOCUMENTS = (
    "SELECT object_id, to_json(d)::VARCHAR AS message FROM nested_docs d"
)

CREATION_TIMES = f"WITH {CHANGE_MESSAGES_CTES} SELECT partition_no, msg_offset, created_at FROM messages"

COERCED_PRICES = (
    f"WITH {CHANGE_MESSAGES_CTES} SELECT partition_no, msg_offset, price FROM messages"
)

TIMESTAMPED_LINES = f"""
SELECT file_name, line_no, strftime(received_at, '{DATETIME_FORMAT}') AS timestamp_column
FROM listing_lines
"""

SNAPSHOT_ENVELOPES = f"""
SELECT id, 'r' AS op, CASE WHEN false THEN {_ROW_IMAGE} END AS before, {_ROW_IMAGE} AS after FROM ad_replica
"""

NET_ENVELOPES = f"""
WITH {AD_EVENTS_CTES}
SELECT id, CASE WHEN before IS NULL THEN 'c' WHEN after IS NULL THEN 'd' ELSE 'u' END AS op,
    before, after
FROM (SELECT id, {_ROW_IMAGE} AS before FROM ads)
FULL JOIN (SELECT id, {_ROW_IMAGE} AS after FROM live_ads) USING (id)
WHERE to_json(before) IS DISTINCT FROM to_json(after)
"""

ROUTED_CHANGES = """
SELECT log_pos, 'mysql.' || db_name || '.' || table_name AS topic, op, id
FROM ad_binlog SEMI JOIN capture_list USING (db_name, table_name)
"""

PRICE_FEED = f"""
WITH {CHANGE_MESSAGES_CTES}
SELECT partition_no, msg_offset, op, id, {number("j", "$.payload.after.price")} AS price
FROM messages WHERE has_payload
"""

LITERAL_VALIDATION_RESULTS = f"""
WITH {CHANGE_MESSAGES_CTES}
SELECT partition_no, msg_offset,
    CASE WHEN msg_value IS NULL THEN 'tombstone'
         WHEN j IS NULL THEN 'bad_json'
         WHEN NOT has_payload THEN 'no_payload'
         WHEN op IS NULL OR op NOT IN ('c', 'u', 'd', 'r') THEN 'unknown_op'
         WHEN NOT has_after THEN 'no_after'
         WHEN id IS NULL OR created_at IS NULL OR (op <> 'd' AND price IS NULL) THEN 'bad_value'
         ELSE 'accepted' END AS verdict
FROM messages
"""


def _latest_rows_by_op_sql(op: str) -> str:
    return f"""
WITH {AD_EVENTS_CTES}
SELECT DISTINCT ON (id) id, {AD_VALUE_COLUMNS} FROM timeline WHERE sets AND coalesce(op = '{op}', true)
ORDER BY id, log_pos DESC NULLS LAST
"""


ADS_WITH_INSERTS = _latest_rows_by_op_sql("c")

ADS_WITH_UPDATES = (
    f"SELECT * FROM ({_latest_rows_by_op_sql('u')}) SEMI JOIN ads USING (id)"
)

ADS_WITHOUT_DELETED = f"""
WITH {AD_EVENTS_CTES} SELECT * FROM ads WHERE id NOT IN (SELECT id FROM ad_log WHERE op = 'd')
"""

LISTING_WINDOWS = f"WITH {WINDOWED_CTES} SELECT arrival_no, timestamp_column, window_start FROM windowed"

ADS_PER_WINDOW = f"WITH {WINDOWED_CTES} SELECT DISTINCT id, window_start FROM priced"

ON_TIME_LISTINGS = f"""
SELECT * FROM listing_events
WHERE arrival_no IN (SELECT arrival_no FROM ({LATENESS_CLASSIFICATION}) WHERE verdict = 'kept')
"""

CLOSED_WINDOW_COUNTS = f"""
WITH {WINDOWED_CTES}
SELECT window_start, count(*) AS row_count FROM windowed
WHERE window_end + INTERVAL 5 SECOND <= (SELECT max(timestamp_column) FROM listing_events)
GROUP BY window_start
"""
