"""Expected results of the replication queries, implemented independently in DuckDB SQL."""

from rowtide.plans.sql_fragments import (
    AD_EVENTS_CTES,
    AD_VALUE_COLUMNS,
    CHANGE_MESSAGES_CTES,
    DATETIME_FORMAT,
    ISO_FORMAT,
    integer,
    string,
)


def _build_mirror_sql(condition: str) -> str:
    return f"""
WITH {CHANGE_MESSAGES_CTES},
unread AS (SELECT * FROM messages m WHERE {condition}),
upserts AS (
    SELECT * FROM unread
    WHERE op IN ('c', 'r', 'u') AND id IS NOT NULL AND price_is_sound AND time_is_sound
),
steps AS (
    SELECT msg_offset, partition_no, true AS sets, id, {AD_VALUE_COLUMNS} FROM upserts
    UNION ALL BY NAME
    SELECT msg_offset, partition_no, false AS sets, before_id AS id
    FROM upserts WHERE op = 'u' AND before_id <> upserts.id
    UNION ALL BY NAME
    SELECT msg_offset, partition_no, false AS sets, coalesce(before_id, id) AS id
    FROM unread WHERE op = 'd'
    UNION ALL BY NAME
    SELECT *, true AS sets FROM ad_replica
)
SELECT id, {AD_VALUE_COLUMNS} FROM steps
QUALIFY sets AND row_number() OVER (
    PARTITION BY id ORDER BY msg_offset DESC NULLS LAST, partition_no DESC) = 1
"""


MIRRORED_REPLICA = _build_mirror_sql("true")

REPLICA_FROM_OFFSETS = _build_mirror_sql("""NOT EXISTS (
        SELECT 1 FROM consumer_offsets o
        WHERE group_name = 'replica_writer' AND topic = 'change_topic'
            AND o.partition_no = m.partition_no AND next_offset > msg_offset)""")

LITERAL_REPLICA = f"""
WITH {CHANGE_MESSAGES_CTES},
steps AS (
    SELECT msg_offset, partition_no, op, id, {AD_VALUE_COLUMNS} FROM messages
    WHERE id IS NOT NULL AND created_at IS NOT NULL
        AND (op = 'd' OR (op IN ('c', 'u') AND price IS NOT NULL))
    UNION ALL BY NAME
    SELECT *, 'c' AS op FROM ad_replica
),
effective AS (
    SELECT * FROM steps
    QUALIFY op <> 'u' OR 'c' = last_value(nullif(op, 'u') IGNORE NULLS) OVER (
        PARTITION BY id ORDER BY msg_offset NULLS FIRST, partition_no)
)
SELECT id, {AD_VALUE_COLUMNS} FROM effective
QUALIFY op <> 'd' AND row_number() OVER (
    PARTITION BY id ORDER BY msg_offset DESC NULLS LAST, partition_no DESC) = 1
"""

PUBLISHED_CHANGES = f"""
SELECT DISTINCT log_pos, 'mysql.' || db_name || '.' || table_name AS topic, id AS key_id, op,
    CASE WHEN before_row IS NOT NULL THEN coalesce(old_id, id) END AS before_id,
    before_row.price AS before_price,
    CASE WHEN after_row IS NOT NULL THEN id END AS after_id,
    after_row.title AS after_title, after_row.description AS after_description,
    after_row.price AS after_price, after_row.seller AS after_seller,
    strftime(after_row.created_at, '{ISO_FORMAT}') AS after_created_at
FROM ad_binlog SEMI JOIN capture_list USING (db_name, table_name)
"""

SNAPSHOT_MESSAGES = f"""
SELECT id, 'mysql.market.ads' AS topic, id AS key_id, 'r' AS op, title, description, price, seller,
    strftime(created_at, '{ISO_FORMAT}') AS created_at
FROM ads
"""

REPLICA_OVER_TOPIC = f"""
WITH {AD_EVENTS_CTES}
SELECT id, title, description, price, seller, date_trunc('second', created_at) AS created_at
FROM live_ads
"""

CAPTURED_REPLICAS = f"""
WITH steps AS (
    SELECT db_name, table_name, id, log_pos, true AS sets, after_row.*
    FROM ad_binlog WHERE op IN ('c', 'u') AND after_row IS NOT NULL
    UNION ALL BY NAME
    SELECT db_name, table_name, old_id AS id, log_pos, false AS sets
    FROM ad_binlog WHERE op IN ('c', 'u') AND after_row IS NOT NULL AND old_id <> ad_binlog.id
    UNION ALL BY NAME
    SELECT db_name, table_name, id, log_pos, false AS sets FROM ad_binlog WHERE op = 'd'
    UNION ALL BY NAME
    SELECT 'market' AS db_name, 'ads' AS table_name, true AS sets, * FROM ads
)
SELECT db_name, table_name, id, {AD_VALUE_COLUMNS}
FROM steps SEMI JOIN capture_list USING (db_name, table_name)
QUALIFY sets AND row_number() OVER (
    PARTITION BY db_name, table_name, id ORDER BY log_pos DESC NULLS LAST) = 1
"""

SOFT_DELETED_REPLICA = f"""
WITH {AD_EVENTS_CTES},
last_sets AS (
    SELECT * FROM timeline WHERE sets
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY log_pos DESC NULLS LAST) = 1
),
marks AS (
    SELECT s.id, arg_min(e.committed_at, e.log_pos) AS deleted_at
    FROM last_sets s JOIN events e
        ON e.id = s.id AND NOT e.sets AND (s.log_pos IS NULL OR e.log_pos > s.log_pos)
    GROUP BY s.id
)
SELECT id, {AD_VALUE_COLUMNS}, deleted_at IS NOT NULL AS is_deleted, deleted_at
FROM last_sets LEFT JOIN marks USING (id)
"""

MESSAGE_VALIDATION_RESULTS = f"""
WITH {CHANGE_MESSAGES_CTES}
SELECT partition_no, msg_offset,
    CASE WHEN msg_value IS NULL THEN 'tombstone'
         WHEN j IS NULL THEN 'bad_json'
         WHEN NOT has_payload THEN 'no_payload'
         WHEN op IS NULL OR op NOT IN ('c', 'u', 'd', 'r') THEN 'unknown_op'
         WHEN op <> 'd' AND NOT has_after THEN 'no_after'
         WHEN op = 'd' AND coalesce(before_id, id) IS NULL THEN 'bad_value'
         WHEN op <> 'd' AND (id IS NULL OR NOT price_is_sound OR NOT time_is_sound) THEN 'bad_value'
         ELSE 'accepted' END AS verdict
FROM messages
"""

UNWRAPPED_CHANGES = f"""
WITH {CHANGE_MESSAGES_CTES}
SELECT partition_no, msg_offset, op, before_id, id, {AD_VALUE_COLUMNS} FROM messages WHERE has_payload
"""

ROWS_DIFFER = """(r.title, r.description, r.price, r.seller, r.created_at)
    IS DISTINCT FROM (s.title, s.description, s.price, s.seller, s.created_at)"""

TABLE_DIFFERENCES = f"""
SELECT coalesce(r.id, s.id) AS id,
    CASE WHEN r.id IS NULL THEN 'c' WHEN s.id IS NULL THEN 'd' ELSE 'u' END AS op,
    r.title AS before_title, r.description AS before_description, r.price AS before_price,
    r.seller AS before_seller, r.created_at AS before_created_at,
    s.title AS after_title, s.description AS after_description, s.price AS after_price,
    s.seller AS after_seller, s.created_at AS after_created_at
FROM ad_replica r FULL JOIN ads s ON r.id = s.id
WHERE r.id IS NULL OR s.id IS NULL OR {ROWS_DIFFER}
"""

UPSERTED_REPLICA = f"""
SELECT s.*,
    CASE WHEN r.id IS NULL THEN 'inserted' WHEN {ROWS_DIFFER} THEN 'updated'
         ELSE 'unchanged' END AS outcome
FROM ads s LEFT JOIN ad_replica r ON r.id = s.id
UNION ALL
SELECT *, 'kept' FROM ad_replica ANTI JOIN ads USING (id)
"""

UPDATED_REPLICA = f"""
WITH {AD_EVENTS_CTES},
updates AS (
    SELECT id, {AD_VALUE_COLUMNS}, log_pos AS applied_pos FROM events WHERE sets AND op = 'u'
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY log_pos DESC) = 1
)
SELECT * FROM updates SEMI JOIN ad_replica USING (id)
UNION ALL
SELECT *, NULL FROM ad_replica ANTI JOIN updates USING (id)
"""

PURGED_REPLICA = f"""
WITH {AD_EVENTS_CTES}
SELECT * FROM ad_replica
WHERE id NOT IN (SELECT id FROM ad_log GROUP BY id HAVING arg_max(op, log_pos) = 'd')
"""

BOOTSTRAPPED_REPLICA = f"WITH {AD_EVENTS_CTES} SELECT id, {AD_VALUE_COLUMNS}, log_pos AS last_pos FROM live_ads"

NET_ACTIONS = f"""
WITH {AD_EVENTS_CTES}
SELECT r.id,
    CASE WHEN NOT r.sets THEN 'delete' WHEN s.id IS NULL THEN 'insert'
         ELSE 'update' END AS net_action,
    r.log_pos AS last_pos, r.title, r.description, r.price, r.seller, r.created_at
FROM last_events r LEFT JOIN ads s ON r.id = s.id
WHERE r.sets <> (s.id IS NOT NULL) OR (r.sets AND {ROWS_DIFFER})
"""

CONFORMED_REPLICA = """
SELECT id, title, description, price, seller,
    coalesce(created_at, TIMESTAMP '2026-03-09') AS created_at,
    nullif(concat_ws(',',
        CASE WHEN title IS NULL THEN 'title_null' END,
        CASE WHEN length(title) > 255 THEN 'title_too_long' END,
        CASE WHEN strlen(description) > 65535 THEN 'description_too_long' END,
        CASE WHEN price IS NULL THEN 'price_null' END,
        CASE WHEN seller IS NULL THEN 'seller_null' END,
        CASE WHEN length(seller) > 100 THEN 'seller_too_long' END), '') AS violations
FROM ad_replica
"""

COMPACTED_TOPIC = """
SELECT partition_no, msg_offset, msg_key, msg_value, broker_time FROM change_topic
QUALIFY msg_key IS NULL OR (
    msg_value IS NOT NULL
    AND msg_offset = max(msg_offset) OVER (PARTITION BY partition_no, msg_key))
"""

REPAIRED_CHANGES = rf"""
WITH {CHANGE_MESSAGES_CTES},
mended AS (
    SELECT *,
        {string("j", "$.payload.after.price")} AS price_text,
        {string("j", "$.payload.after.created_at")} AS time_text,
        CASE WHEN regexp_full_match(price_text, '-?\d+\.\d+')
             THEN try_cast(trunc(try_cast(price_text AS DOUBLE)) AS INTEGER) END AS new_price,
        CASE WHEN regexp_full_match(time_text, '\d{{4}}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d+Z')
                  OR regexp_full_match(time_text, '\d{{4}}-\d\d-\d\d \d\d:\d\d:\d\d')
             THEN try_strptime(replace(left(time_text, 19), 'T', ' '), '{DATETIME_FORMAT}')
             ELSE date_trunc('second', try(epoch_ms({integer("j", "$.payload.after.created_at")})))
             END AS new_time,
        msg_key IS NOT NULL
            AND msg_offset < max(msg_offset) OVER (PARTITION BY partition_no, msg_key) AS superseded
    FROM messages
)
SELECT partition_no, msg_offset, id, coalesce(new_price, price) AS price,
    coalesce(new_time, created_at) AS created_at, superseded
FROM mended
WHERE op IN ('c', 'u', 'r') AND id IS NOT NULL
    AND (new_price IS NOT NULL OR new_time IS NOT NULL)
    AND (new_price IS NOT NULL OR price_is_sound) AND (new_time IS NOT NULL OR time_is_sound)
"""

RESYNCED_REPLICA = f"""
SELECT s.id, s.title, s.description, s.price, s.seller,
    CASE WHEN r.id IS NULL OR {ROWS_DIFFER} THEN date_trunc('second', s.created_at)
         ELSE s.created_at END AS created_at
FROM ads s LEFT JOIN ad_replica r ON r.id = s.id
"""

NEW_FIELDS = f"""
WITH {CHANGE_MESSAGES_CTES}
SELECT DISTINCT field.key FROM messages m, json_each(j, '$.payload.after') AS field
WHERE op IN ('c', 'r', 'u') AND m.id IS NOT NULL AND price_is_sound AND time_is_sound
    AND field.type <> 'NULL'
    AND field.key NOT IN ('id', 'title', 'description', 'price', 'seller', 'created_at')
"""

ADS_WITH_TARGET_COLUMNS = f"""
WITH {AD_EVENTS_CTES},
own AS (
    SELECT id, count(arrival_no) AS listings, max(arrived_at) AS last_listed_at
    FROM ads LEFT JOIN listing_events USING (id)
    WHERE id NOT IN (SELECT id FROM events WHERE NOT sets)
    GROUP BY id
)
SELECT id, {AD_VALUE_COLUMNS}, listings, last_listed_at FROM live_ads LEFT JOIN own USING (id)
"""

INCREMENTAL_COPY = f"""
WITH {AD_EVENTS_CTES},
ids AS (SELECT id FROM events UNION SELECT id FROM snapshot_rows),
chosen AS (
    SELECT id, chunk_no, low_pos
    FROM ids JOIN snapshot_chunks ON id BETWEEN first_id AND last_id AND high_pos IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY high_pos DESC, chunk_no DESC) = 1
),
by_log AS (
    SELECT * FROM last_events LEFT JOIN chosen USING (id)
    WHERE log_pos IS NOT NULL AND (chunk_no IS NULL OR log_pos > low_pos)
)
SELECT id, {AD_VALUE_COLUMNS}, 'log' AS origin, chunk_no FROM by_log WHERE sets
UNION ALL
SELECT id, {AD_VALUE_COLUMNS}, 'snapshot', chunk_no FROM chosen JOIN snapshot_rows USING (id, chunk_no)
WHERE id NOT IN (SELECT id FROM by_log)
"""
