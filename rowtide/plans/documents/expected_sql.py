"""Independent DuckDB SQL implementations that give the expected results of the document queries."""

from rowtide.plans.sql_fragments import (
    ELEMENTS_CTES,
    select_valid_flat_rows,
    integer,
    is_absent,
    json_object,
    string,
)

_EXPORT_CTES = f"""
parsed AS MATERIALIZED (SELECT *, {json_object("line_text")} AS j FROM doc_export),
typed AS (
    SELECT file_name, line_no, j, {string("j", '$._id."$oid"')} AS object_id,
        {integer("j", "$.a")} AS a, {integer("j", "$.b")} AS b,
        CASE WHEN json_type(j, '$.c') = 'ARRAY' THEN json_extract(j, '$.c[*]') END AS items
    FROM parsed WHERE j IS NOT NULL
),
exported AS (
    SELECT file_name, line_no, object_id, a, b,
        [{{'c1': {string("e", "$.c1")}, 'c2': {integer("e", "$.c2")}}} FOR e IN items] AS fields,
        [CASE WHEN json_type(e) = 'OBJECT' THEN fields[i] END FOR e, i IN items] AS c
    FROM typed
    WHERE (a IS NOT NULL OR {is_absent("j", "$.a")}) AND (b IS NOT NULL OR {is_absent("j", "$.b")})
        AND ({is_absent("j", "$.c")} OR NOT list_contains([
            coalesce(json_type(e), 'NULL') IN ('NULL', 'OBJECT')
            AND ({string("e", "$.c1")} IS NOT NULL OR {is_absent("e", "$.c1")})
            AND ({integer("e", "$.c2")} IS NOT NULL OR {is_absent("e", "$.c2")})
            FOR e IN items], false))
),
latest AS (
    SELECT object_id, a, b, c FROM exported WHERE object_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY object_id ORDER BY file_name DESC, line_no DESC) = 1
)"""

LOADED_FLAT_TABLE = (
    f"WITH {ELEMENTS_CTES} SELECT * FROM flat_rows UNION ALL SELECT * FROM fitting"
)

MISSING_FLAT_ROWS = (
    f"WITH {ELEMENTS_CTES} SELECT * FROM fitting EXCEPT ALL SELECT * FROM flat_rows"
)

FLAT_TABLE_WITHOUT_SURPLUS = f"""
WITH {ELEMENTS_CTES}
(SELECT * FROM flat_rows INTERSECT ALL SELECT * FROM fitting)
UNION ALL
SELECT * FROM flat_rows s WHERE to_json(s) NOT IN (SELECT to_json(f) FROM fitting f)
"""

FLAT_TABLE_DIFFERENCES = f"""
WITH {ELEMENTS_CTES},
expected AS (SELECT a, b, c_c1, c_c2, count(*) AS copies FROM elements GROUP BY ALL),
stored AS (SELECT a, b, c_c1, c_c2, count(*) AS copies FROM flat_rows GROUP BY ALL),
pairs AS (
    SELECT coalesce(e.b, s.b) AS b, coalesce(e.copies, 0) AS m, coalesce(s.copies, 0) AS n
    FROM expected e FULL JOIN stored s
        ON e.a IS NOT DISTINCT FROM s.a AND e.b IS NOT DISTINCT FROM s.b
        AND e.c_c1 IS NOT DISTINCT FROM s.c_c1 AND e.c_c2 IS NOT DISTINCT FROM s.c_c2
)
SELECT b, sum(m)::BIGINT AS expected_rows, sum(n)::BIGINT AS stored_rows,
    sum(if(m > n, m - n, 0))::BIGINT AS missing_rows,
    sum(if(n > m AND m > 0, n - m, 0))::BIGINT AS duplicate_rows,
    sum(if(m = 0, n, 0))::BIGINT AS orphan_rows
FROM pairs GROUP BY b
"""

LIMIT_VIOLATIONS = f"""
WITH {ELEMENTS_CTES}
SELECT object_id, element_no, column_name, 'out_of_range' AS reason, measured
FROM (UNPIVOT elements ON a, b, c_c2 INTO NAME column_name VALUE measured)
WHERE measured NOT BETWEEN -2147483648 AND 2147483647
UNION ALL
SELECT object_id, element_no, 'c_c1', 'too_long', length(c_c1) FROM elements
WHERE length(c_c1) > 255
"""

FLAT_ROWS = (
    f"WITH {ELEMENTS_CTES} SELECT object_id, element_no, a, b, c_c1, c_c2 FROM elements"
)

FIRST_FLAT_ROWS = f"{FLAT_ROWS} ORDER BY object_id, element_no LIMIT 20"

SIZE_PROFILE = """
SELECT CASE WHEN len(c) = 0 THEN 0 ELSE pow(2, floor(log2(len(c))))::INTEGER END AS size_class,
    count(*) AS documents, coalesce(sum(len(c)), 0)::BIGINT AS flat_row_count,
    coalesce(sum(len([e FOR e IN c IF e IS NULL])), 0)::BIGINT AS null_elements,
    coalesce(sum(list_sum([strlen(e.c1) FOR e IN c])), 0)::BIGINT AS text_bytes
FROM nested_docs GROUP BY size_class
"""

PARENTS_WITH_CHILDREN = f"""
WITH {ELEMENTS_CTES}
SELECT object_id, element_no, d.a, d.b, len(c)::INTEGER AS element_count, c_c1, c_c2,
    element_is_null
FROM nested_docs d LEFT JOIN elements USING (object_id)
"""

NESTED_FLAT_ROWS = """
SELECT a::BIGINT AS a, b::BIGINT AS b,
    list({'c1': c_c1, 'c2': c_c2::BIGINT} ORDER BY c_c1 NULLS FIRST, c_c2 NULLS FIRST) AS c
FROM flat_rows GROUP BY a, b
"""

FLAT_EXPORT = f"""
WITH {_EXPORT_CTES}
SELECT file_name, line_no, a, b, element.c1 AS c_c1, element.c2 AS c_c2
FROM (SELECT *, unnest(c) AS element FROM exported)
"""

MERGED_COLLECTION = f"""
WITH {_EXPORT_CTES}
SELECT *, if(object_id IN (SELECT object_id FROM nested_docs), 'replaced', 'inserted') AS outcome
FROM latest
UNION ALL
SELECT *, 'kept' FROM nested_docs ANTI JOIN latest USING (object_id)
"""

ELEMENT_CHANGES = f"""
WITH {_EXPORT_CTES}, {ELEMENTS_CTES},
olds AS (SELECT *, true AS was FROM elements SEMI JOIN latest USING (object_id)),
news AS (
    SELECT object_id, generate_subscripts(c, 1)::INTEGER AS element_no, unnest(c) AS e,
        true AS stays
    FROM latest
)
SELECT object_id, element_no,
    CASE WHEN was IS NULL THEN 'c' WHEN stays IS NULL THEN 'd' ELSE 'u' END AS op,
    c_c1 AS before_c1, c_c2 AS before_c2, e.c1 AS after_c1, e.c2 AS after_c2
FROM olds FULL JOIN news USING (object_id, element_no)
WHERE op <> 'u' OR c_c1 IS DISTINCT FROM e.c1 OR c_c2 IS DISTINCT FROM e.c2
"""

PATH_PROFILE = f"""
WITH RECURSIVE nodes AS (
    SELECT file_name, line_no, NULL::VARCHAR AS path, {json_object("line_text")} AS value,
        'OBJECT' AS type
    FROM doc_export
    UNION ALL
    SELECT file_name, line_no,
        CASE WHEN n.type = 'ARRAY' THEN n.path || '[]' ELSE concat_ws('.', n.path, child.key) END,
        child.value, child.type
    FROM nodes n, json_each(n.value) AS child
    WHERE n.type IN ('OBJECT', 'ARRAY')
)
SELECT path,
    CASE WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE')
         THEN if(value::DOUBLE % 1 = 0 AND try_cast(value AS BIGINT) IS NOT NULL,
                 'integer', 'fraction')
         WHEN type = 'VARCHAR' THEN 'string' ELSE lower(type) END AS json_type,
    count(*) AS occurrences, count(DISTINCT (file_name, line_no)) AS documents
FROM nodes WHERE path IS NOT NULL
GROUP BY ALL
"""

FLAT_TABLE_WITH_EXPORT = (
    f"SELECT * FROM flat_rows UNION ALL {select_valid_flat_rows(f'({FLAT_EXPORT})')}"
)

SYNCED_CHILDREN = f"""
SELECT object_id, element_no::INTEGER AS element_no, element.c1 AS c_c1, element.c2 AS c_c2
FROM (
    SELECT object_id, unnest(c) AS element, generate_subscripts(c, 1) AS element_no
    FROM ({MERGED_COLLECTION})
)
"""

ELEMENT_CELLS = f"""
WITH arrays AS (
    SELECT file_name, line_no, array_column, {json_object("line_text")} -> array_column AS items
    FROM doc_export, (VALUES ('c'), ('tags')) AS chosen(array_column)
),
elements AS (
    SELECT array_column, file_name, line_no, item.key::INTEGER + 1 AS element_no,
        item.value, item.type
    FROM (FROM arrays WHERE json_type(items) = 'ARRAY'), json_each(items) AS item
),
cells AS (
    SELECT e.* EXCLUDE (value, type), array_column || '_' || part.key AS column_name,
        part.value, part.type
    FROM (FROM elements WHERE type = 'OBJECT') e, json_each(e.value) AS part
    UNION ALL BY NAME
    SELECT *, array_column AS column_name FROM elements WHERE type <> 'OBJECT'
)
SELECT array_column, file_name, line_no, element_no, column_name,
    CASE WHEN c.type IN ('VARCHAR', 'BOOLEAN') THEN c.value ->> '$'
         WHEN try_cast(c.value AS DOUBLE) % 1 = 0 THEN try_cast(c.value AS BIGINT)::VARCHAR
         END AS value
FROM elements LEFT JOIN (FROM cells WHERE type <> 'NULL') c
    USING (array_column, file_name, line_no, element_no)
"""
