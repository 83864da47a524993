"""Independent DuckDB reference SQL for the history, audit and monitoring queries."""

from rowtide.plans.replication.expected_sql import (
    MESSAGE_VALIDATION_RESULTS,
    ROWS_DIFFER,
)
from rowtide.plans.sql_fragments import (
    AD_EVENTS_CTES,
    AD_VALUE_COLUMNS,
    CHANGE_MESSAGES_CTES,
    DATETIME_FORMAT,
    integer,
)

VERSION_HISTORY = f"""
WITH {AD_EVENTS_CTES}
SELECT id, count(*) FILTER (WHERE sets) OVER by_id AS version_no, {AD_VALUE_COLUMNS},
    log_pos AS from_pos, committed_at AS valid_from,
    lead(log_pos) OVER by_id AS to_pos, lead(committed_at) OVER by_id AS valid_to
FROM timeline
WINDOW by_id AS (PARTITION BY id ORDER BY log_pos NULLS FIRST)
QUALIFY sets
"""

RESTORED_ADS = f"""
WITH {AD_EVENTS_CTES}
SELECT id, {AD_VALUE_COLUMNS} FROM timeline
WHERE txn_id IS NULL OR txn_id IN (
    SELECT txn_id FROM ad_binlog GROUP BY txn_id
    HAVING max(committed_at) <= TIMESTAMP '2026-03-12 12:00:00')
QUALIFY sets AND row_number() OVER (PARTITION BY id ORDER BY log_pos DESC NULLS LAST) = 1
"""

DAILY_TOTALS = f"""
WITH {AD_EVENTS_CTES},
days AS (
    SELECT unnest(generate_series(
        min(committed_at)::DATE, max(committed_at)::DATE, INTERVAL 1 DAY))::DATE AS snapshot_date
    FROM ad_binlog
),
states AS (
    SELECT snapshot_date, id, price, seller
    FROM days JOIN timeline ON committed_at IS NULL OR committed_at::DATE <= snapshot_date
    QUALIFY sets AND row_number() OVER (
        PARTITION BY snapshot_date, id ORDER BY log_pos DESC NULLS LAST) = 1
)
SELECT snapshot_date, count(id) AS live_ads, coalesce(sum(price), 0)::BIGINT AS price_total,
    count(DISTINCT seller) AS sellers
FROM days LEFT JOIN states USING (snapshot_date)
GROUP BY snapshot_date
"""

LISTINGS_WITH_ADS = f"""
WITH {AD_EVENTS_CTES},
states AS (
    SELECT *, coalesce(committed_at, TIMESTAMP '0001-01-01') AS since FROM timeline
    QUALIFY row_number() OVER (PARTITION BY id, committed_at ORDER BY log_pos DESC) = 1
)
SELECT arrival_no, l.id, coalesce(s.sets, false) AS ad_found, s.price AS ad_price, s.seller
FROM listing_events l ASOF LEFT JOIN states s ON l.id = s.id AND l.timestamp_column >= s.since
"""

PRICE_MOVEMENTS = """
SELECT db_name, table_name, id, committed_at::DATE AS move_date,
    arg_min(before_row.price, log_pos) AS opening_price,
    arg_max(after_row.price, log_pos) AS closing_price,
    least(min(before_row.price), min(after_row.price)) AS low_price,
    greatest(max(before_row.price), max(after_row.price)) AS high_price,
    count(DISTINCT log_pos) AS moves,
    count(DISTINCT log_pos) FILTER (WHERE after_row.price < before_row.price) AS cuts
FROM ad_binlog WHERE op = 'u' AND before_row.price <> after_row.price
GROUP BY ALL
"""


def _column_changes_sql(column: str, text_template: str = "{}::VARCHAR") -> str:
    old = f"before_row.{column}"
    new = f"after_row.{column}"
    return f"""
UNION ALL
SELECT log_pos, '{column}', db_name, table_name, id, committed_at,
    {text_template.format(old)}, {text_template.format(new)}
FROM updates WHERE {old} IS DISTINCT FROM {new}"""


COLUMN_CHANGES = f"""
WITH updates AS (
    SELECT DISTINCT * FROM ad_binlog
    WHERE op = 'u' AND before_row IS NOT NULL AND after_row IS NOT NULL
)
SELECT log_pos, 'id' AS column_name, db_name, table_name, id, committed_at,
    old_id::VARCHAR AS old_value, id::VARCHAR AS new_value
FROM updates WHERE old_id <> id
{"".join(_column_changes_sql(column) for column in ("title", "description", "price", "seller"))}
{_column_changes_sql("created_at", f"strftime({{}}, '{DATETIME_FORMAT}')")}
"""

BROKEN_CHAINS = """
WITH log AS (SELECT DISTINCT *, coalesce(old_id, id) AS checked_id FROM ad_binlog),
leavings AS (
    SELECT db_name, table_name, id, log_pos, after_row AS image FROM log
    UNION ALL
    SELECT db_name, table_name, old_id, log_pos, NULL FROM log WHERE old_id <> id
)
SELECT log.log_pos, log.db_name, log.table_name, checked_id, p.log_pos AS previous_pos,
    CASE WHEN before_row IS NULL THEN 'unexpected_row' WHEN image IS NULL THEN 'missing_row'
         ELSE 'stale_image' END AS problem
FROM log ASOF JOIN leavings p
    ON log.db_name = p.db_name AND log.table_name = p.table_name AND checked_id = p.id
    AND log.log_pos > p.log_pos
WHERE to_json(before_row) IS DISTINCT FROM to_json(image)
"""

LITERAL_DRIFT = f"""
WITH {AD_EVENTS_CTES},
applied AS (
    SELECT * FROM timeline WHERE sets
    QUALIFY bool_or(op IS DISTINCT FROM 'u') OVER (PARTITION BY id ORDER BY log_pos NULLS FIRST)
),
literal AS (
    SELECT * FROM applied
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY log_pos DESC NULLS LAST) = 1
)
SELECT id, 'ghost' AS drift, price, seller FROM literal ANTI JOIN live_ads USING (id)
UNION ALL
SELECT id, 'missing', price, seller FROM live_ads ANTI JOIN literal USING (id)
"""

RANGE_DIFFERENCES = f"""
SELECT coalesce(r.id, s.id) - (coalesce(r.id, s.id) % 100 + 100) % 100 AS range_start,
    count(s.id) AS source_rows, count(r.id) AS replica_rows,
    count(*) FILTER (WHERE r.id IS NULL) AS missing_rows,
    count(*) FILTER (WHERE s.id IS NULL) AS extra_rows,
    count(*) FILTER (WHERE r.id = s.id AND {ROWS_DIFFER}) AS different_rows
FROM ad_replica r FULL JOIN ads s ON r.id = s.id
GROUP BY range_start
"""

TRANSACTIONS = """
SELECT txn_id, min(log_pos) AS first_pos, max(log_pos) AS last_pos,
    max(committed_at) AS committed_at,
    count(DISTINCT log_pos) FILTER (WHERE op = 'c') AS inserts,
    count(DISTINCT log_pos) FILTER (WHERE op = 'u') AS updates,
    count(DISTINCT log_pos) FILTER (WHERE op = 'd') AS deletes,
    count(DISTINCT (db_name, table_name)) AS tables_touched,
    count(DISTINCT (db_name, table_name, id)) AS keys_touched
FROM ad_binlog GROUP BY txn_id
"""

FINAL_KEYS = """
WITH RECURSIVE moves AS (
    SELECT DISTINCT log_pos, db_name, table_name, old_id, id FROM ad_binlog
    WHERE op = 'u' AND old_id <> id
),
links AS MATERIALIZED (
    SELECT *, (
        SELECT min(n.log_pos) FROM moves n
        WHERE (n.db_name, n.table_name, n.old_id) = (m.db_name, m.table_name, m.id)
            AND n.log_pos > m.log_pos) AS next_pos
    FROM moves m
),
walks AS (
    SELECT log_pos, db_name, table_name, old_id, id, next_pos, 1::BIGINT AS hops FROM links
    UNION ALL
    SELECT w.log_pos, w.db_name, w.table_name, w.old_id, n.id, n.next_pos, hops + 1
    FROM walks w JOIN links n ON n.log_pos = w.next_pos
)
SELECT log_pos, db_name, table_name, old_id, id AS final_id, hops FROM walks WHERE next_pos IS NULL
"""

RESENT_MESSAGES = """
SELECT partition_no, msg_offset, first_value(msg_offset) OVER copies AS original_offset,
    row_number() OVER copies AS copy_no,
    epoch_ms(date_trunc('millisecond', broker_time))
        - epoch_ms(date_trunc('millisecond', first_value(broker_time) OVER copies)) AS delay_ms
FROM change_topic WHERE octet_length(msg_value) > 0
WINDOW copies AS (PARTITION BY partition_no, msg_value ORDER BY msg_offset)
QUALIFY copy_no > 1
"""

CAPTURE_LAG = f"""
WITH {CHANGE_MESSAGES_CTES},
lags AS (
    SELECT date_trunc('hour', broker_time) AS hour_start,
        epoch_ms(date_trunc('millisecond', broker_time))::HUGEINT
            - {integer("j", "$.payload.source.ts_ms")} AS lag
    FROM messages WHERE op IN ('c', 'u', 'd')
),
hours AS (
    SELECT hour_start, count(*) AS n,
        list(greatest(least(lag, {2**63 - 1}), {-(2**63)})::BIGINT ORDER BY lag) AS sorted
    FROM lags WHERE lag IS NOT NULL GROUP BY hour_start
)
SELECT hour_start, n AS messages, sorted[(n + 1) // 2] AS median_lag_ms,
    sorted[(99 * n + 99) // 100] AS p99_lag_ms, sorted[n] AS max_lag_ms
FROM hours
"""

_RECORDS_CTE = """
records AS (
    SELECT 'change_topic' AS topic, * FROM change_topic
    UNION ALL BY NAME
    SELECT 'listing_topic' AS topic, * FROM listing_topic
)"""

CONSUMER_LAG = f"""
WITH {_RECORDS_CTE},
places AS (
    SELECT group_name, topic, partition_no FROM consumer_offsets
    UNION
    SELECT group_name, topic, r.partition_no FROM consumer_offsets JOIN records r USING (topic)
)
SELECT p.group_name, p.topic, p.partition_no, next_offset, count(msg_offset) AS unread_records,
    coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS unread_bytes,
    min(broker_time) AS oldest_unread
FROM places p
LEFT JOIN consumer_offsets USING (group_name, topic, partition_no)
LEFT JOIN records r ON r.topic = p.topic AND r.partition_no = p.partition_no
    AND (next_offset IS NULL OR msg_offset >= next_offset)
GROUP BY ALL
"""

SILENCES = """
SELECT db_name, lag(committed_at) OVER (PARTITION BY db_name ORDER BY committed_at) AS silent_from,
    committed_at AS silent_until,
    (epoch_us(silent_until) - epoch_us(silent_from)) // 1000000 AS silent_seconds
FROM (SELECT DISTINCT db_name, committed_at FROM ad_binlog)
QUALIFY silent_until > silent_from + INTERVAL 10 MINUTE
"""

FIELD_DRIFT = f"""
WITH {CHANGE_MESSAGES_CTES}
SELECT field.key AS field_name,
    CASE WHEN field.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
         WHEN field.type = 'VARCHAR' THEN 'string' ELSE lower(field.type) END AS json_type,
    count(*) AS messages, min(broker_time) AS first_seen, max(broker_time) AS last_seen,
    field.key IN ('id', 'title', 'description', 'price', 'seller', 'created_at') AS in_replica
FROM messages, json_each(j, '$.payload.after') AS field
WHERE has_after
GROUP BY ALL
"""

SELLER_TOTALS = f"""
WITH {AD_EVENTS_CTES}
SELECT seller, count(*) AS live_ads, coalesce(sum(price), 0)::BIGINT AS price_total,
    max(price) AS top_price
FROM live_ads GROUP BY seller
"""

HOURLY_CHANGE_COUNTS = """
SELECT db_name, table_name, date_trunc('hour', committed_at) AS hour_start,
    count(DISTINCT log_pos) FILTER (WHERE op = 'c') AS inserts,
    count(DISTINCT log_pos) FILTER (WHERE op = 'u') AS updates,
    count(DISTINCT log_pos) FILTER (WHERE op = 'd') AS deletes,
    count(DISTINCT log_pos) FILTER (WHERE old_id <> id) AS key_changes,
    max(log_pos) AS last_pos
FROM ad_binlog GROUP BY ALL
"""

CAPTURE_COVERAGE = """
WITH logged AS (
    SELECT db_name, table_name, count(DISTINCT log_pos) AS changes, max(committed_at) AS last_commit
    FROM ad_binlog GROUP BY ALL
)
SELECT db_name, table_name,
    CASE WHEN EXISTS (FROM capture_list c WHERE c.db_name = l.db_name
                      AND c.table_name = l.table_name) THEN 'captured'
         WHEN EXISTS (FROM capture_list c WHERE lower(c.db_name) = lower(l.db_name)
                      AND lower(c.table_name) = lower(l.table_name)) THEN 'listed_in_other_case'
         ELSE 'not_listed' END AS status,
    changes, last_commit
FROM logged l
UNION
SELECT db_name, table_name, 'never_logged', 0, NULL
FROM capture_list ANTI JOIN logged USING (db_name, table_name)
"""

REJECTION_RATES = f"""
WITH judged AS (
    SELECT date_trunc('hour', broker_time) AS hour_start, verdict,
        count(*) OVER (PARTITION BY hour_start) AS all_messages
    FROM ({MESSAGE_VALIDATION_RESULTS}) JOIN change_topic USING (partition_no, msg_offset)
)
SELECT hour_start, verdict AS reason, count(*) AS messages, count(*) / max(all_messages) AS share
FROM judged WHERE verdict <> 'accepted' GROUP BY hour_start, verdict
"""

PARTITION_LOAD = f"""
WITH {_RECORDS_CTE},
measured AS (
    SELECT *, count(*) OVER (PARTITION BY topic) AS topic_records,
        max(broker_time) OVER (PARTITION BY topic) AS topic_end,
        count(*) OVER (PARTITION BY topic, partition_no, date_trunc('hour', broker_time)) AS hourly
    FROM records
)
SELECT topic, partition_no, count(*) AS records,
    coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS message_bytes,
    max(hourly) AS peak_hour_records, max(broker_time) AS last_record,
    count(*) / max(topic_records) AS share,
    (epoch_us(max(topic_end)) - epoch_us(max(broker_time))) // 1000000 AS idle_seconds
FROM measured GROUP BY topic, partition_no
"""

OVERTAKEN_CHANGES = f"""
WITH {CHANGE_MESSAGES_CTES},
accepted AS (
    SELECT partition_no, msg_offset, {integer("j", "$.payload.source.pos")} AS pos,
        unnest(CASE WHEN op = 'd' THEN [coalesce(before_id, id)]
                    WHEN op = 'u' AND before_id <> id THEN [before_id, id] ELSE [id] END) AS ad
    FROM messages
    WHERE (op = 'd' AND coalesce(before_id, id) IS NOT NULL)
        OR (op IN ('c', 'r', 'u') AND id IS NOT NULL AND price_is_sound AND time_is_sound)
),
applied AS (
    SELECT DISTINCT ON (ad) * FROM accepted ORDER BY ad, msg_offset DESC, partition_no DESC
),
newest AS (
    SELECT DISTINCT ON (ad) * FROM accepted
    ORDER BY ad, pos DESC NULLS LAST, msg_offset DESC, partition_no DESC
)
SELECT ad AS id, a.partition_no AS applied_partition, a.msg_offset AS applied_offset,
    a.pos AS applied_pos, n.partition_no AS newest_partition, n.msg_offset AS newest_offset,
    n.pos AS newest_pos
FROM applied a JOIN newest n USING (ad) WHERE a.pos < n.pos
"""

UNDO_CHANGES = """
WITH log AS (SELECT DISTINCT * FROM ad_binlog),
visits AS (
    SELECT txn_id, db_name, table_name, id, log_pos,
        CASE WHEN (old_id <> id) IS NOT TRUE THEN before_row END AS was, after_row AS became
    FROM log
    UNION ALL
    SELECT txn_id, db_name, table_name, old_id, log_pos, before_row, NULL
    FROM log WHERE old_id <> id
),
spans AS (
    SELECT *, last_value(became) OVER own AS final, max(log_pos) OVER own AS last_pos,
        max(log_pos) OVER (PARTITION BY db_name, table_name, id) AS newest_pos
    FROM visits
    WINDOW own AS (PARTITION BY txn_id, db_name, table_name, id ORDER BY log_pos
                   ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
    QUALIFY log_pos = min(log_pos) OVER own
)
SELECT txn_id, db_name, table_name, id,
    CASE WHEN was IS NULL THEN 'd' WHEN final IS NULL THEN 'c' ELSE 'u' END AS undo_op,
    was.*, newest_pos > last_pos AS changed_since
FROM spans
WHERE to_json(was) IS DISTINCT FROM to_json(final)
    AND txn_id IN (SELECT txn_id FROM log GROUP BY txn_id HAVING count(*) >= 20)
"""
