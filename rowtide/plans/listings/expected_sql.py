"""Independent DuckDB SQL queries that define the expected results of the listing queries."""

from rowtide.plans.sql_fragments import (
    DATETIME_FORMAT,
    integer,
    is_absent,
    json_object,
    number,
    string,
    window_start,
)

PRICED_COLUMNS = "id, product, description, price, kdv, price * (1 + kdv) AS price_with_kdv, window_start"
WINDOWED_CTES = f"""
windowed AS (
    SELECT *, {window_start("timestamp_column")} AS window_start,
        window_start + INTERVAL 2 MINUTE AS window_end,
        max(timestamp_column) OVER (
            ORDER BY arrival_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest
    FROM listing_events
),
priced AS (SELECT DISTINCT {PRICED_COLUMNS} FROM windowed WHERE window_start IS NOT NULL)"""


def _fields_valid_sql(*field_names: str) -> str:
    return " AND ".join(
        f"({name} IS NOT NULL OR {is_absent('j', '$.' + name)})" for name in field_names
    )


def _build_decode_ctes(table: str, json_expr: str) -> str:
    return rf"""
parsed AS MATERIALIZED (SELECT *, {json_object(json_expr)} AS j FROM {table}),
decoded AS (
    SELECT *, {integer("j", "$.id")} AS id, {string("j", "$.product")} AS product,
        {string("j", "$.description")} AS description, {integer("j", "$.price")} AS price,
        {number("j", "$.kdv")} AS kdv,
        CASE WHEN regexp_full_match(j ->> '$.timestamp_column',
                                    '\d{{4}}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d(\.\d{{1,3}})?')
             THEN try_cast(j ->> '$.timestamp_column' AS TIMESTAMP) END AS timestamp_column,
        j IS NOT NULL AND {_fields_valid_sql("product", "description", "price", "kdv")} AS is_offer,
        is_offer AND {_fields_valid_sql("id")} AS is_line,
        is_line AND {_fields_valid_sql("timestamp_column")} AS is_listing
    FROM parsed
)"""


DECODED_LINES_CTES = _build_decode_ctes("listing_lines", "line_text")
DECODED_TOPIC_CTES = _build_decode_ctes("listing_topic", "try(decode(msg_value))")

FILE_VALIDATION = rf"""
WITH {DECODED_LINES_CTES}
SELECT file_name, count(*) AS total_lines,
    count(*) FILTER (WHERE regexp_full_match(line_text, '[ \t\r\n]*')) AS blank_lines,
    count(*) FILTER (WHERE j IS NULL) - blank_lines AS malformed_lines,
    count(*) FILTER (WHERE j IS NOT NULL AND NOT is_line) AS mistyped_lines,
    count(*) FILTER (WHERE is_line) AS valid_lines,
    valid_lines - count(DISTINCT line_text) FILTER (WHERE is_line) AS repeated_lines
FROM decoded GROUP BY file_name
"""

PUBLISHED_LISTINGS = f"""
WITH {DECODED_LINES_CTES}
SELECT row_number() OVER (ORDER BY file_name, line_no) - 1 AS id, product, description, price, kdv,
    strftime(received_at, '{DATETIME_FORMAT}') AS timestamp_column
FROM decoded WHERE is_offer
"""

SEQUENCE_GAPS = f"""
WITH {DECODED_TOPIC_CTES}
SELECT lag(id) OVER (ORDER BY id) + 1 AS first_missing, id - 1 AS last_missing,
    id - first_missing AS missing_ids
FROM decoded WHERE id IS NOT NULL
QUALIFY missing_ids > 0
"""

DECODED_LISTINGS = f"""
WITH {DECODED_TOPIC_CTES}
SELECT partition_no, msg_offset, 'ok' AS status, id, product, description, price, kdv,
    timestamp_column
FROM decoded WHERE is_listing
UNION ALL BY NAME
SELECT partition_no, msg_offset,
    CASE WHEN msg_value IS NULL THEN 'no_value' WHEN j IS NULL THEN 'bad_json'
         ELSE 'bad_field' END AS status
FROM decoded WHERE NOT is_listing
"""

PRICED_CLOSED_WINDOWS = f"""
WITH {DECODED_TOPIC_CTES},
kept AS (SELECT *, {window_start("timestamp_column")} AS window_start FROM decoded WHERE is_listing)
SELECT DISTINCT {PRICED_COLUMNS} FROM kept
WHERE window_start + INTERVAL 125 SECOND <= (SELECT max(timestamp_column) FROM kept)
"""

PRICED_WINDOWS = f"WITH {WINDOWED_CTES} SELECT * FROM priced"

WINDOW_TOTALS = f"""
WITH {WINDOWED_CTES}
SELECT window_start, product, count(*) AS listings,
    (sum(price) FILTER (WHERE kdv IS NOT NULL))::DECIMAL(38, 0) AS net_total,
    sum(price_with_kdv) AS gross_total
FROM priced
WHERE window_start + INTERVAL 125 SECOND <= (SELECT max(timestamp_column) FROM listing_events)
GROUP BY ALL
"""

LATENESS_CLASSIFICATION = f"""
WITH {WINDOWED_CTES}
SELECT arrival_no, window_start, latest - INTERVAL 5 SECOND AS watermark_at,
    CASE WHEN timestamp_column IS NULL THEN 'no_time' WHEN window_end <= watermark_at THEN 'late'
         ELSE 'kept' END AS verdict
FROM windowed
"""

LATE_CORRECTIONS = f"""
WITH {WINDOWED_CTES}
SELECT {PRICED_COLUMNS}, min(arrival_no) AS first_arrival_no
FROM windowed WHERE window_start IS NOT NULL
GROUP BY ALL
HAVING count(*) = count(*) FILTER (WHERE window_end <= latest - INTERVAL 5 SECOND)
"""

DELAY_TRADEOFF = f"""
WITH {WINDOWED_CTES}
SELECT delay_seconds, count(arrival_no) AS timed_rows,
    count(*) FILTER (WHERE timestamp_column < latest - to_seconds(delay_seconds)) AS behind_rows,
    count(*) FILTER (WHERE window_end <= latest - to_seconds(delay_seconds)) AS dropped_rows,
    dropped_rows / nullif(timed_rows, 0) AS dropped_share
FROM (SELECT unnest([0, 5, 30, 120, 600, 3600]) AS delay_seconds)
LEFT JOIN windowed ON timestamp_column IS NOT NULL
GROUP BY delay_seconds
"""

VAT_ROLLUP = f"""
WITH {WINDOWED_CTES},
dated AS (SELECT *, window_start::DATE AS event_date FROM priced WHERE price_with_kdv IS NOT NULL)
SELECT CASE WHEN grouping(event_date) = 1 THEN 'total' WHEN grouping(product) = 1 THEN 'day'
            ELSE 'product' END AS grain,
    event_date, product, count(*) AS listings, sum(price)::DECIMAL(38, 0) AS net_total,
    sum(price * kdv) AS vat_total, sum(price_with_kdv) AS gross_total
FROM dated GROUP BY ROLLUP (event_date, product) HAVING count(*) > 0
"""

TOP_PRICED_ADS = """
SELECT event_date, product,
    (row_number() OVER (
        PARTITION BY event_date, product ORDER BY price_with_kdv DESC, id))::INTEGER AS place,
    id, price_with_kdv
FROM (
    SELECT timestamp_column::DATE AS event_date, product, id,
        max(price * (1 + kdv)) AS price_with_kdv
    FROM listing_events GROUP BY ALL
)
WHERE event_date IS NOT NULL AND id IS NOT NULL AND price_with_kdv IS NOT NULL
QUALIFY place <= 3
"""

TRAFFIC_SPIKES = f"""
WITH counts AS (
    SELECT {window_start("arrived_at")} AS window_start, count(*) AS row_count
    FROM listing_events GROUP BY ALL
),
compared AS (
    SELECT *, coalesce(sum(row_count) OVER (ORDER BY window_start
        RANGE BETWEEN INTERVAL 60 MINUTE PRECEDING AND INTERVAL 2 MINUTE PRECEDING), 0) AS earlier
    FROM counts
)
SELECT window_start, row_count, earlier / 30 AS baseline FROM compared
WHERE row_count >= 10 AND row_count * 10 > earlier
    AND window_start >= (SELECT min(window_start) + INTERVAL 1 HOUR FROM counts)
"""

ARCHIVE_SUMMARY = """
SELECT timestamp_column::DATE AS event_date, count(*) AS row_count,
    min(arrival_no) AS first_arrival_no, max(arrival_no) AS last_arrival_no,
    coalesce(sum(price), 0)::DECIMAL(38, 0) AS price_total,
    coalesce(sum(length(description)), 0)::BIGINT AS description_chars
FROM listing_events GROUP BY ALL
"""

CLOSED_SESSIONS = """
WITH marked AS (
    SELECT *, timestamp_column AS t,
        t > lag(t) OVER (PARTITION BY id ORDER BY t) + INTERVAL 30 MINUTE AS starts
    FROM listing_events WHERE id IS NOT NULL AND timestamp_column IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (WHERE starts) OVER (PARTITION BY id ORDER BY t) AS session
    FROM marked
)
SELECT id, min(t) AS first_seen, max(t) AS last_seen, count(*) AS listings,
    min(price) AS low_price, max(price) AS high_price
FROM numbered GROUP BY id, session
HAVING max(t) + INTERVAL 1805 SECOND <= (SELECT max(t) FROM marked)
"""

SLIDING_RATES = f"""
SELECT {window_start("arrived_at")} - to_minutes(back) AS window_start, count(*) AS row_count,
    count(*) / 600 AS rows_per_second,
    count(*) FILTER (WHERE arrived_at > timestamp_column + INTERVAL 5 SECOND) AS delayed_rows
FROM (SELECT *, unnest([0, 2, 4, 6, 8]) AS back FROM listing_events)
GROUP BY window_start
"""

DEDUPLICATED_LISTINGS = """
SELECT min(arrival_no) AS arrival_no, id, product, description, price, kdv, timestamp_column
FROM listing_events GROUP BY ALL
"""

LATEST_LISTINGS = """
SELECT id, arrival_no, product, description, price, kdv, price * (1 + kdv) AS price_with_kdv,
    timestamp_column
FROM listing_events WHERE id IS NOT NULL AND timestamp_column IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY timestamp_column DESC, arrival_no DESC) = 1
"""

ENRICHED_LISTINGS = """
SELECT arrival_no, l.id, l.price * (1 + kdv) AS price_with_kdv, ads.id IS NOT NULL AS ad_found,
    title, seller, ads.price AS ad_price
FROM listing_events l LEFT JOIN ads ON l.id = ads.id
"""

NEXT_CHANGES = """
SELECT arrival_no, l.id, log_pos, op, committed_at, after_row.price AS new_price
FROM listing_events l JOIN ad_binlog c ON l.id = c.id
    AND committed_at BETWEEN timestamp_column AND timestamp_column + INTERVAL 1 HOUR
WHERE db_name = 'market' AND table_name = 'ads'
QUALIFY row_number() OVER (PARTITION BY arrival_no ORDER BY committed_at, log_pos) = 1
"""

ROLLED_FILES = """
WITH placed AS (
    SELECT arrival_no, date_trunc('hour', arrived_at) AS hour_start,
        row_number() OVER (PARTITION BY hour_start ORDER BY arrival_no) - 1 AS place
    FROM listing_events
),
filed AS (
    SELECT *, place // (SELECT ceil(count(*) / count(DISTINCT hour_start))::BIGINT FROM placed
                        HAVING count(*) > 0) + 1 AS file_no
    FROM placed
)
SELECT hour_start, file_no::INTEGER AS file_no, count(*) AS row_count,
    min(arrival_no) AS first_arrival_no, max(arrival_no) AS last_arrival_no
FROM filed GROUP BY ALL
"""

PRICED_FILES = f"""
WITH published AS (
    SELECT *, timestamp_column::TIMESTAMP AS sent_at, {window_start("sent_at")} AS window_start
    FROM ({PUBLISHED_LISTINGS})
)
SELECT {PRICED_COLUMNS} FROM published
WHERE window_start + INTERVAL 125 SECOND <= (SELECT max(sent_at) FROM published)
"""

CLOSING_TIMES = f"""
WITH {WINDOWED_CTES},
windows AS (
    SELECT window_start, window_end, count(*) AS row_count FROM windowed
    WHERE window_start IS NOT NULL GROUP BY ALL
),
advances AS (
    SELECT arrival_no, arrived_at, timestamp_column - INTERVAL 5 SECOND AS watermark FROM windowed
    WHERE timestamp_column IS NOT NULL AND (timestamp_column <= latest) IS NOT TRUE
)
SELECT window_start, row_count, arrival_no AS closing_arrival_no, arrived_at AS closed_at,
    epoch_ms(date_trunc('millisecond', arrived_at)) - epoch_ms(window_end) AS latency_ms
FROM windows ASOF LEFT JOIN advances ON window_end <= watermark
"""

COMPLETION_TIMES = f"""
WITH {DECODED_TOPIC_CTES},
timed AS MATERIALIZED (
    SELECT partition_no, msg_offset, broker_time,
        {window_start("timestamp_column")} AS window_start,
        {window_start("timestamp_column - INTERVAL 5 SECOND")} AS slot,
        max(slot) OVER (PARTITION BY partition_no ORDER BY msg_offset
                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reached
    FROM decoded WHERE is_listing AND timestamp_column IS NOT NULL
),
advances AS (
    SELECT partition_no, slot,
        max(broker_time) OVER (PARTITION BY partition_no ORDER BY msg_offset) AS passed_at
    FROM timed WHERE (slot <= reached) IS NOT TRUE
),
places AS (
    SELECT window_start, unnest((SELECT list(DISTINCT partition_no) FROM timed)) AS partition_no
    FROM (SELECT DISTINCT window_start FROM timed)
)
SELECT DISTINCT ON (window_start) window_start, passed_at AS completed_at,
    p.partition_no AS slowest_partition
FROM places p ASOF LEFT JOIN advances a ON p.partition_no = a.partition_no AND window_start < slot
ORDER BY window_start, passed_at DESC NULLS FIRST, p.partition_no DESC
"""
