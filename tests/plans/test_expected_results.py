"""Compare every job that has a SQL equivalent against DuckDB, on regular and edge-case data."""

import pytest
from rowtide.plans.documents import expected_sql as documents_sql
from rowtide.plans.documents import queries as documents
from rowtide.plans.listings import queries as listings
from rowtide.plans.replication import expected_sql as replication_sql
from rowtide.plans.replication import queries as replication
from rowtide.plans.sql_fragments import ELEMENTS_CTES
from rowtide.workspace import JOB_FOLDER_SETTING
from tests.compare import assert_matches_sql
from tests.helpers import to_multiset, configured

# Jobs that return only the changes they applied, so a rerun returns no rows.
IDEMPOTENT_JOBS = [replication.merge_net_changes, documents.load_missing_flat_rows]
# Expected results for jobs whose second run is meant to differ from the first.
SECOND_RUN_SQL = {
    documents.flatten_documents_to_table: (
        f"({documents_sql.LOADED_FLAT_TABLE}) UNION ALL (WITH {ELEMENTS_CTES} FROM fitting)"
    ),
    replication.upsert_dump_into_replica: (
        "SELECT * REPLACE (if(outcome = 'kept', outcome, 'unchanged') AS outcome) "
        f"FROM ({replication_sql.UPSERTED_REPLICA})"
    ),
    documents.upsert_exported_documents: (
        "SELECT * REPLACE (if(outcome = 'kept', outcome, 'replaced') AS outcome) "
        f"FROM ({documents_sql.MERGED_COLLECTION})"
    ),
}


@pytest.mark.parametrize(
    ("query", "key"),
    [
        (documents.spread_rows_for_sink, ["object_id", "element_no"]),
        (replication.widen_change_topic, ["partition_no", "msg_offset"]),
        (replication.continue_change_topic, ["log_pos"]),
        (listings.stream_adaptive_write_policy, ["flush_no"]),
    ],
)
def test_other_write_jobs_return_same_unique_keys_on_rerun(
    spark, tmp_path, odd_dir, query, key
):
    with configured(spark, {JOB_FOLDER_SETTING: str(tmp_path)}):
        first_run, second_run = (
            to_multiset(query(spark, odd_dir), *key) for _ in range(2)
        )
    assert first_run == second_run and set(first_run.values()) == {1}
