"""Validate JSON Lines listing files and publish them to a topic."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import btrim, col, expr, lit, when

from rowtide.functions import json_values
from rowtide.operators.columns import stamp_event_time
from rowtide.operators.json_codec import decode_json, encode_json
from rowtide.operators.ordered import (
    assign_sequence_ids,
    max_before,
    with_running_aggregates,
)
from rowtide.schemas import LISTING_FIELDS, LISTING_LINE_FIELDS, OFFER_FIELDS
from rowtide.sources.lines import LINE_KEY, usable_lines
from rowtide.sources.tables import AppendTarget, Batch
from rowtide.sources.topics import Topic, write_topic
from rowtide.workspace import materialize


def validate(lines: DataFrame) -> DataFrame:
    """Count the blank, malformed, mistyped, valid and duplicate lines in each file.

    Valid lines are compared by their SHA-256 digests, so their text is never shuffled.
    """
    classified = decode_json(lines, LISTING_LINE_FIELDS, "line_text").select(
        "file_name",
        when(btrim("line_text", lit(" \t\r\n")) == "", "blank")
        .otherwise(col("status"))
        .alias("status"),
        expr("if(status = 'ok', unhex(sha2(line_text, 256)), NULL) AS digest"),
    )
    categories = {
        "blank": "blank",
        "malformed": "bad_json",
        "mistyped": "bad_field",
        "valid": "ok",
    }
    count_exprs = [
        f"sum(if(status = '{status}', count, 0)) AS {name}_lines"
        for name, status in categories.items()
    ]
    return (
        classified.groupBy("file_name", "status", "digest")
        .count()
        .groupBy("file_name")
        .agg(
            expr("sum(count) AS total_lines"),
            *map(expr, count_exprs),
            expr("sum(if(status = 'ok', count - 1, 0)) AS repeated_lines"),
        )
    )


def publish(
    lines: DataFrame,
    topic: Topic,
    quarantine: AppendTarget,
    first_id: int = 0,
    batch: Batch | None = None,
) -> None:
    """Publish each valid line as a keyless JSON message, timestamped with its file's arrival time.

    Existing IDs are replaced with a gapless sequence ordered by file and line.
    """
    with usable_lines(
        decode_json(lines, OFFER_FIELDS, "line_text"), quarantine, batch
    ) as offers:
        numbered = assign_sequence_ids(offers, LINE_KEY, start=first_id)
        listings = stamp_event_time(numbered, clock="received_at")
        messages = encode_json(listings, list(LISTING_FIELDS))
        write_topic(messages.selectExpr("msg_value", "id AS position"), topic, batch)


def find_sequence_gaps(records: DataFrame) -> DataFrame:
    """Return the ranges of sequence IDs that are missing from the topic."""
    decoded = decode_json(records, {"id": json_values.integer})
    ids = materialize(decoded.select("id").dropna().distinct())
    return (
        with_running_aggregates(ids, [], ["id"], {"previous": max_before(col("id"))})
        .filter("previous + 1 < id")
        .selectExpr(
            "previous + 1 AS first_missing",
            "id - 1 AS last_missing",
            "try_subtract(id - 1, previous) AS missing_ids",
        )
    )
