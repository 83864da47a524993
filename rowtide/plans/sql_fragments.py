"""DuckDB SQL fragments shared by the expected-result queries of several jobs."""

AD_VALUE_COLUMNS = "title, description, price, seller, created_at"
ISO_FORMAT = "%Y-%m-%dT%H:%M:%SZ"
DATETIME_FORMAT = "%Y-%m-%d %H:%M:%S"


def json_object(text: str) -> str:
    """Build SQL that parses text as a JSON object, or yields null if it is not one."""
    return f"CASE WHEN try(json_type({text})) = 'OBJECT' THEN try({text}::JSON) END"


def is_absent(doc: str, path: str) -> str:
    """Build SQL that checks whether a JSON field is missing or null."""
    return f"(coalesce(json_type({doc}, '{path}'), 'NULL') = 'NULL')"


def string(doc: str, path: str) -> str:
    """Build SQL that extracts a JSON field if it is a string, else null."""
    return (
        f"CASE WHEN json_type({doc}, '{path}') = 'VARCHAR' THEN {doc} ->> '{path}' END"
    )


def integer(doc: str, path: str) -> str:
    """Build SQL that extracts a JSON field if it is a 64-bit integer, else null."""
    is_integer = f"json_type({doc}, '{path}') IN ('BIGINT', 'UBIGINT')"
    return f"CASE WHEN {is_integer} THEN try_cast({doc} ->> '{path}' AS BIGINT) END"


def number(doc: str, path: str) -> str:
    """Build SQL that extracts a JSON field as a double if it is numeric, else null."""
    is_number = f"json_type({doc}, '{path}') IN ('BIGINT', 'UBIGINT', 'DOUBLE')"
    return f"CASE WHEN {is_number} THEN try_cast({doc} ->> '{path}' AS DOUBLE) END"


def window_start(timestamp: str, size: str = "2 MINUTE") -> str:
    """Build SQL for the start of a timestamp's epoch-aligned tumbling window."""
    return f"time_bucket(INTERVAL {size}, {timestamp}, TIMESTAMP '1970-01-01')"


# Change events from the ad table's binlog: one row for each id that is upserted or deleted.
AD_EVENTS_CTES = """
ad_log AS (
    SELECT DISTINCT * FROM ad_binlog WHERE db_name = 'market' AND table_name = 'ads'
),
events AS (
    SELECT id, log_pos, txn_id, committed_at, op, true AS sets, after_row.*
    FROM ad_log WHERE op IN ('c', 'u') AND after_row IS NOT NULL
    UNION ALL BY NAME
    SELECT old_id AS id, log_pos, txn_id, committed_at, op, false AS sets
    FROM ad_log WHERE op IN ('c', 'u') AND after_row IS NOT NULL AND old_id <> id
    UNION ALL BY NAME
    SELECT id, log_pos, txn_id, committed_at, op, false AS sets FROM ad_log WHERE op = 'd'
),
timeline AS (SELECT * FROM events UNION ALL BY NAME SELECT *, true AS sets FROM ads),
last_events AS (
    SELECT * FROM timeline
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY log_pos DESC NULLS LAST) = 1
),
live_ads AS (SELECT * FROM last_events WHERE sets)"""

_PRICE = "$.payload.after.price"
_TIME = "$.payload.after.created_at"

# The change topic's records with their parsed JSON and typed fields.
CHANGE_MESSAGES_CTES = rf"""
parsed AS MATERIALIZED (
    SELECT *, {json_object("try(decode(msg_value))")} AS j FROM change_topic
),
messages AS (
    SELECT *,
        {string("j", "$.payload.op")} AS op,
        {integer("j", "$.payload.before.id")} AS before_id,
        {integer("j", "$.payload.after.id")} AS id,
        {string("j", "$.payload.after.title")} AS title,
        {string("j", "$.payload.after.description")} AS description,
        coalesce(
            try_cast(trunc({number("j", _PRICE)}) AS INTEGER),
            CASE WHEN regexp_full_match({string("j", _PRICE)}, '-?\d+')
                 THEN try_cast(j ->> '{_PRICE}' AS INTEGER) END) AS price,
        {string("j", "$.payload.after.seller")} AS seller,
        CASE WHEN regexp_full_match(j ->> '{_TIME}', '\d{{4}}-\d\d-\d\dT\d\d:\d\d:\d\dZ')
             THEN try_strptime(j ->> '{_TIME}', '{ISO_FORMAT}') END AS created_at,
        price IS NOT NULL OR {is_absent("j", _PRICE)} AS price_is_sound,
        created_at IS NOT NULL OR {is_absent("j", _TIME)} AS time_is_sound,
        coalesce(len(json_keys(j, '$.payload')), 0) > 0 AS has_payload,
        coalesce(len(json_keys(j, '$.payload.after')), 0) > 0 AS has_after
    FROM parsed
)"""


def select_valid_flat_rows(source_table: str) -> str:
    """Build SQL that selects rows meeting the flat table's constraints, cast to its column types."""
    return f"""
    SELECT a::INTEGER AS a, b::INTEGER AS b, c_c1, c_c2::INTEGER AS c_c2 FROM {source_table}
    WHERE least(a, b, c_c2, 0) >= -2147483648 AND greatest(a, b, c_c2, 0) <= 2147483647
        AND coalesce(length(c_c1), 0) <= 255"""


# One row per array element of the document collection.
ELEMENTS_CTES = f"""
elements AS (
    SELECT object_id, element_no::INTEGER AS element_no, a, b,
        element.c1 AS c_c1, element.c2 AS c_c2, element IS NULL AS element_is_null
    FROM (SELECT *, unnest(c) AS element, generate_subscripts(c, 1) AS element_no FROM nested_docs)
),
fitting AS ({select_valid_flat_rows("elements")})"""
