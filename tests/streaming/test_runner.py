from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from rowtide.sources.tables import Table
from rowtide.streaming import runner
from tests.helpers import Inbox, to_multiset, crashing_after

ROWS = [(i,) for i in range(5)]


@pytest.fixture
def inbox(spark, tmp_path):
    return Inbox(spark, tmp_path / "in", "no int")


def test_batch_written_before_crash_is_not_duplicated_on_restart(
    spark, tmp_path, inbox
):
    table = Table(spark, f"{tmp_path}/table")
    checkpoint = f"{tmp_path}/checkpoint"
    inbox.deliver(ROWS[:2], ROWS[2:])
    with crashing_after(table, "append"):
        runner.run_batches(inbox.stream(), table.append, checkpoint)
    assert to_multiset(table.read()) == to_multiset(ROWS[:2])
    runner.run_batches(inbox.stream(), table.append, checkpoint)
    assert to_multiset(table.read()) == to_multiset(ROWS)


def test_batches_from_new_checkpoint_are_not_treated_as_replays(spark, tmp_path, inbox):
    table = Table(spark, f"{tmp_path}/table")
    inbox.deliver(ROWS)
    for checkpoint_name in ("first", "second"):
        runner.run_batches(
            inbox.stream(), table.append, f"{tmp_path}/{checkpoint_name}"
        )
    assert to_multiset(table.read()) == to_multiset(ROWS * 2)


def test_running_query_flushes_on_interval_and_rolls_files_by_row_count(
    spark, tmp_path, inbox
):
    sink = runner.csv_sink(
        inbox.stream(), f"{tmp_path}/out", timedelta(milliseconds=200), 2
    )
    query = runner.start_checkpointed(spark, sink, f"{tmp_path}/checkpoint")
    try:
        inbox.deliver(ROWS)
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    contents = sorted(file.read_text() for file in (tmp_path / "out").glob("*.csv"))
    assert contents == ["0\n1\n", "2\n3\n", "4\n"]


def test_query_failure_stops_concurrent_queries(spark, tmp_path, inbox):
    stream = inbox.deliver(ROWS).stream()
    failing_stream = stream.selectExpr("int(raise_error('broken')) AS no")
    writers = {
        "endless": runner.parquet_sink(stream, f"{tmp_path}/a", timedelta(seconds=1)),
        "failing": runner.parquet_sink(failing_stream, f"{tmp_path}/b"),
    }
    with pytest.raises(StreamingQueryException, match="broken"):
        runner.run_concurrently(spark, writers, f"{tmp_path}/checkpoint")
    assert not spark.streams.active


def test_every_batch_is_logged_once(spark, tmp_path, inbox, caplog):
    stream = inbox.deliver(ROWS[:2], ROWS[2:]).stream()
    with caplog.at_level("INFO", logger=runner.log.name):
        runner.write_parquet_stream(stream, f"{tmp_path}/out", f"{tmp_path}/checkpoint")
    progress_logs = [message.split(" in ")[0] for message in caplog.messages]
    assert progress_logs == ["query: batch 0 read 2 rows", "query: batch 1 read 3 rows"]
