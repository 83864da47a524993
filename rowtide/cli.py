"""Change replication, document flattening and windowed pricing on Spark."""

import json
import logging
import textwrap
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta
from pathlib import Path

from pyspark.sql import SparkSession

from rowtide import schemas
from rowtide.operators.merge import Mode
from rowtide.operators.nested import flatten_array
from rowtide.operators.windows import WATERMARK_DELAY, WINDOW_SIZE
from rowtide.plans.catalog import Query, all_queries, get_query_parameters
from rowtide.plans.documents import exports, loading
from rowtide.plans.listings import pricing, publishing
from rowtide.plans.replication import capture, row_log
from rowtide.plans.replication.consumer import (
    ORDERING_STRATEGIES,
    ChangeConsumer,
    ConsumerGroup,
    open_offsets_table,
)
from rowtide.plans.replication.widening import WideningConsumer
from rowtide.session import build_session, preferring
from rowtide.sources import dataset, files
from rowtide.sources.jdbc import JdbcTable
from rowtide.sources.lines import read_lines
from rowtide.sources.tables import Batch, KeyedTable, Table, open_table
from rowtide.sources.topics import Topic
from rowtide.streaming.write_policy import FlushPolicy, store_topic
from rowtide.workspace import JOB_FOLDER_SETTING

Job = Callable[[SparkSession, Namespace], None]


def _seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


def _json_file(path: str) -> dict[str, str]:
    try:
        return {
            name: str(value)
            for name, value in json.loads(Path(path).read_text()).items()
        }
    except (OSError, ValueError, AttributeError) as error:
        raise ArgumentTypeError(
            f"{path} is not a readable file with a JSON object"
        ) from error


def _table_name(text: str) -> tuple[str, str]:
    db_name, _, table_name = text.partition(".")
    if not table_name:
        raise ArgumentTypeError(f"{text} is not written like db.table")
    return db_name, table_name


def _add_topic_args(parser: ArgumentParser, name_required: bool = False) -> None:
    add_arg = parser.add_argument_group("topic").add_argument
    add_arg("--broker", required=True, help="kafka://host:port, or a folder of records")
    add_arg("--topic", required=name_required, help="the topic's name")
    add_arg(
        "--partitions",
        type=int,
        help="the topic's number of partitions; Kafka needs none",
    )
    add_arg(
        "--batch-limit",
        type=int,
        help="the most records (Kafka) or files in a micro-batch",
    )
    add_arg(
        "--kafka-options",
        type=_json_file,
        default={},
        metavar="FILE",
        help="a JSON object",
    )


def _build_topic(args: Namespace) -> Topic:
    return Topic(
        args.broker, args.topic, args.partitions, args.batch_limit, args.kafka_options
    )


def _add_streaming_args(parser: ArgumentParser) -> None:
    add_arg = parser.add_argument_group("progress").add_argument
    add_arg(
        "--checkpoint",
        required=True,
        help="where the job keeps its position; reuse it to resume",
    )
    add_arg(
        "--every",
        type=_seconds,
        metavar="SECONDS",
        help="keep running, with a batch this often",
    )


def _add_target_args(parser: ArgumentParser) -> None:
    add_arg = parser.add_argument_group("target").add_argument
    add_arg(
        "--target",
        required=True,
        help="a folder or, with --jdbc-url, an existing table",
    )
    add_arg(
        "--start-from",
        metavar="DUMP",
        help="Parquet rows that a new target folder begins with",
    )
    add_arg("--jdbc-url", help="the database that holds the target")
    add_arg(
        "--jdbc-options",
        type=_json_file,
        metavar="FILE",
        help="a JSON object, e.g. credentials",
    )


def _build_target(
    spark: SparkSession, args: Namespace, schema: str | None, keys: Sequence[str] = ()
) -> Table | KeyedTable | JdbcTable:
    if args.jdbc_url:
        return JdbcTable(spark, args.jdbc_url, args.target, keys, args.jdbc_options)
    path = args.target
    table = (
        KeyedTable(spark, path, keys, schema) if keys else Table(spark, path, schema)
    )
    return table.start_from(args.start_from) if args.start_from else table


def _add_delivery_arg(parser: ArgumentParser) -> None:
    help_text = "a rising number for this load; running it again with the same one writes nothing"
    parser.add_argument("--delivery", type=int, help=help_text)


def _get_delivery_batch(args: Namespace) -> Batch | None:
    return None if args.delivery is None else Batch(args.command, args.delivery)


def _capture(parser: ArgumentParser) -> Job:
    """Publish the logged row changes of the selected tables, one topic per table."""
    parser.add_argument(
        "--log", required=True, help="the Parquet folder of the row log"
    )
    parser.add_argument(
        "--tables", required=True, nargs="+", type=_table_name, metavar="DB.TABLE"
    )
    parser.add_argument(
        "--prefix", default="mysql", help="the first part of the topics' names"
    )
    _add_topic_args(parser)
    _add_streaming_args(parser)

    def job(spark: SparkSession, args: Namespace) -> None:
        binlog_df = files.stream_parquet(
            spark, args.log, schemas.BINLOG, args.batch_limit
        )
        tables_df = spark.createDataFrame(args.tables, dataset.TABLES["capture_list"])
        capture.publish_log(
            binlog_df,
            tables_df,
            _build_topic(args),
            args.checkpoint,
            args.prefix,
            args.every,
        )

    return job


def _replicate(parser: ArgumentParser) -> Job:
    """Apply change events from a topic to a replica of the ad table."""
    parser.add_argument(
        "--quarantine", required=True, help="the folder for unusable messages"
    )
    parser.add_argument("--mode", type=Mode, choices=list(Mode), default=Mode.MIRROR)
    parser.add_argument(
        "--order",
        choices=ORDERING_STRATEGIES,
        default="offset",
        help="what orders the changes",
    )
    parser.add_argument(
        "--widen", action="store_true", help="add columns as new fields appear"
    )
    parser.add_argument(
        "--group", nargs=2, metavar=("NAME", "OFFSETS"), help="take over a group"
    )
    _add_topic_args(parser)
    _add_target_args(parser)
    _add_streaming_args(parser)

    def job(spark: SparkSession, args: Namespace) -> None:
        group = None
        if args.group:
            group_name, dump_path = args.group
            offsets = open_offsets_table(
                spark, f"{args.checkpoint}/offsets"
            ).start_from(dump_path)
            group = ConsumerGroup(offsets, group_name, args.topic)
        consumer_cls = WideningConsumer if args.widen else ChangeConsumer
        target = _build_target(spark, args, schemas.AD_SCHEMA, schemas.AD_KEY)
        quarantine = Table(spark, args.quarantine)
        consumer = consumer_cls(
            target,
            quarantine,
            args.mode,
            order=ORDERING_STRATEGIES[args.order],
            group=group,
        )
        consumer.run(spark, _build_topic(args), args.checkpoint, args.every)

    return job


def _mirror(parser: ArgumentParser) -> Job:
    """Publish a table's snapshot and change log to a topic, and build a replica from that topic."""
    parser.add_argument(
        "--dump", required=True, help="the table's rows when its log begins"
    )
    parser.add_argument(
        "--log", required=True, help="the Parquet folder of the row log"
    )
    parser.add_argument(
        "--table", type=_table_name, default=row_log.ADS_TABLE, metavar="DB.TABLE"
    )
    parser.add_argument(
        "--quarantine", required=True, help="the folder for unusable messages"
    )
    _add_topic_args(parser, name_required=True)
    _add_target_args(parser)
    _add_streaming_args(parser)

    def job(spark: SparkSession, args: Namespace) -> None:
        capture.capture_and_replicate(
            spark.read.schema(schemas.AD_SCHEMA).parquet(args.dump),
            files.stream_parquet(spark, args.log, schemas.BINLOG),
            _build_topic(args),
            _build_target(spark, args, schemas.AD_SCHEMA, schemas.AD_KEY),
            Table(spark, args.quarantine),
            args.checkpoint,
            args.table,
            args.every,
        )

    return job


def _flatten(parser: ArgumentParser) -> Job:
    """Append a collection of nested documents to a flat table, one row per array element."""
    parser.add_argument("--format", default="parquet", help="mongodb, or a file format")
    parser.add_argument("--path", help="the collection's folder, for a file format")
    parser.add_argument("--options", type=_json_file, default={}, metavar="FILE")
    parser.add_argument(
        "--id-field", default="object_id", help="the field that names a document"
    )
    add_exclusive_arg = parser.add_mutually_exclusive_group(required=True).add_argument
    add_exclusive_arg(
        "--refused", help="for the usual schema: the folder for rows that don't fit"
    )
    add_exclusive_arg(
        "--array", metavar="FIELD", help="infer the schema and flatten on this array"
    )
    _add_target_args(parser)
    _add_delivery_arg(parser)

    def job(spark: SparkSession, args: Namespace) -> None:
        options = args.options | ({"path": args.path} if args.path else {})
        if args.array:
            _run_flatten_inferred(spark, args, options)
            return
        schema = f"`{args.id_field}` string, {schemas.DOCUMENT_BODY_SCHEMA}"
        documents_df = files.read_documents(spark, args.format, options, schema)
        loading.flatten_collection(
            documents_df.withColumnRenamed(args.id_field, "object_id"),
            _build_target(spark, args, schemas.FLAT_ROW_SCHEMA),
            Table(spark, args.refused),
            _get_delivery_batch(args),
        )

    return job


def _run_flatten_inferred(
    spark: SparkSession, args: Namespace, options: dict[str, str]
) -> None:
    target = _build_target(spark, args, schema=None)
    if args.format == "json":
        exports.flatten_array_field(
            read_lines(spark, options["path"]),
            args.array,
            target,
            _get_delivery_batch(args),
        )
    else:
        documents_df = files.read_documents(spark, args.format, options)
        target.append(
            flatten_array(documents_df, args.array), _get_delivery_batch(args)
        )


def _flatten_export(parser: ArgumentParser) -> Job:
    """Flatten a collection's JSON Lines export into partitioned columnar files."""
    parser.add_argument(
        "--export", required=True, help="the folder of the JSON-lines files"
    )
    parser.add_argument("--output", required=True, help="a new folder")
    parser.add_argument("--format", choices=files.COLUMNAR_FORMATS, default="parquet")
    parser.add_argument(
        "--set-aside", required=True, help="the folder for unusable lines"
    )

    def job(spark: SparkSession, args: Namespace) -> None:
        lines = read_lines(spark, args.export)
        quarantine = Table(spark, args.set_aside)
        exports.flatten_export(lines, args.output, quarantine, args.format)

    return job


def _publish(parser: ArgumentParser) -> Job:
    """Assign IDs and timestamps to listings from JSON Lines files and publish them to a topic."""
    parser.add_argument(
        "--files", required=True, help="the folder of the JSON-lines files"
    )
    parser.add_argument(
        "--set-aside", required=True, help="the folder for unusable lines"
    )
    parser.add_argument(
        "--first-id", type=int, default=0, help="where the counter starts"
    )
    _add_topic_args(parser, name_required=True)
    _add_delivery_arg(parser)

    def job(spark: SparkSession, args: Namespace) -> None:
        lines = read_lines(spark, args.files)
        quarantine = Table(spark, args.set_aside)
        publishing.publish(
            lines,
            _build_topic(args),
            quarantine,
            args.first_id,
            _get_delivery_batch(args),
        )

    return job


def _price(parser: ArgumentParser) -> Job:
    """Write the distinct listings of each closed event-time window, with VAT, to CSV files."""
    parser.add_argument("--output", required=True, help="the folder for the CSV files")
    parser.add_argument(
        "--quarantine", required=True, help="the folder for unusable messages"
    )
    parser.add_argument(
        "--strict", action="store_true", help="stop at a malformed message"
    )
    parser.add_argument(
        "--window", type=_seconds, default=WINDOW_SIZE, metavar="SECONDS"
    )
    parser.add_argument(
        "--delay", type=_seconds, default=WATERMARK_DELAY, metavar="SECONDS"
    )
    parser.add_argument("--max-rows-per-file", type=int)
    _add_topic_args(parser)
    _add_streaming_args(parser)

    def job(spark: SparkSession, args: Namespace) -> None:
        pricing.price_topic(
            spark,
            _build_topic(args),
            args.output,
            args.quarantine,
            args.checkpoint,
            strict=args.strict,
            size=args.window,
            delay=args.delay,
            interval=args.every,
            max_rows_per_file=args.max_rows_per_file,
        )

    return job


def _store(parser: ArgumentParser) -> Job:
    """Copy a topic's raw records to a directory, adapting flushes to the load and the sink."""
    parser.add_argument("--target", required=True, help="the folder for the records")
    parser.add_argument("--flush-rows", type=int, default=FlushPolicy.first_flush_rows)
    _add_topic_args(parser)
    _add_streaming_args(parser)

    def job(spark: SparkSession, args: Namespace) -> None:
        policy = FlushPolicy(args.every or FlushPolicy.interval, args.flush_rows)
        store_topic(
            spark,
            _build_topic(args),
            args.target,
            args.checkpoint,
            policy,
            bool(args.every),
        )

    return job


def _dump(parser: ArgumentParser) -> Job:
    """Export a target table's current rows as plain columnar files for use by other tools."""
    parser.add_argument(
        "--target", required=True, help="a folder that a job has committed to"
    )
    parser.add_argument("--output", required=True, help="a new folder")
    parser.add_argument("--format", choices=files.COLUMNAR_FORMATS, default="parquet")

    def job(spark: SparkSession, args: Namespace) -> None:
        files.write_columnar(
            open_table(spark, args.target).read(), args.output, args.format
        )

    return job


def _parse_job_arguments(query: Query, assignments: Sequence[str]) -> dict[str, object]:
    """Parse ``name=value`` pairs into job arguments, converting each to the type of its default."""
    defaults = get_query_parameters(query)
    arguments = {}
    for name, _, text in (assignment.partition("=") for assignment in assignments):
        if name not in defaults:
            raise ValueError(f"{query.__name__} has no parameter {name}")
        param_type = type(defaults[name])
        convert = {datetime: datetime.fromisoformat, timedelta: _seconds}.get(
            param_type, param_type
        )
        arguments[name] = convert(text)
    return arguments


def _run(parser: ArgumentParser) -> Job:
    """Run a job shown by `list` on a directory of marketplace tables."""
    parser.add_argument("name", choices=all_queries(), metavar="NAME")
    parser.add_argument("--data", required=True, help="the folder of the tables")
    parser.add_argument(
        "--output", help="a new Parquet folder; without it, some rows are shown"
    )
    parser.add_argument(
        "--work", help="this job's own folder; reuse it to resume a stream"
    )
    help_text = "parameters that `list` shows: times like 2026-03-12T12:00, durations in seconds"
    parser.add_argument(
        "--set", nargs="+", default=[], metavar="NAME=VALUE", help=help_text
    )

    def job(spark: SparkSession, args: Namespace) -> None:
        with preferring(spark, {JOB_FOLDER_SETTING: args.work} if args.work else {}):
            result_df = all_queries()[args.name](spark, args.data, **args.arguments)
        if args.output:
            result_df.write.parquet(args.output)
        else:
            result_df.show()

    return job


def _list_jobs() -> None:
    for name, query in all_queries().items():
        defaults = ", ".join(
            f"{key}={value}" for key, value in get_query_parameters(query).items()
        )
        print(f"{name} ({defaults})" if defaults else name)
        print(
            textwrap.indent(textwrap.fill(" ".join(query.__doc__.split()), 92), "    ")
        )


COMMANDS = {
    "capture": _capture,
    "replicate": _replicate,
    "mirror": _mirror,
    "flatten": _flatten,
    "flatten-export": _flatten_export,
    "publish": _publish,
    "price": _price,
    "store": _store,
    "dump": _dump,
    "run": _run,
}


def parse_args(argv: Sequence[str] | None) -> Namespace:
    """Parse command-line arguments. Sets ``job`` to the command's handler, except for ``list``."""
    parser = ArgumentParser(prog="rowtide", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="Name and describe the jobs that `run` takes.")
    for name, setup in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=setup.__doc__, description=setup.__doc__
        )
        subparser.set_defaults(job=setup(subparser))
    args = parser.parse_args(argv)
    provided_args = {name for name, value in vars(args).items() if value}
    if "jdbc_url" in provided_args and provided_args & {"widen", "start_from"}:
        parser.error("--widen and --start-from need a target folder, not a database")
    if "group" in provided_args and "topic" not in provided_args:
        parser.error("--group needs --topic to find the group's offsets")
    if args.command == "run":
        try:
            args.arguments = _parse_job_arguments(all_queries()[args.name], args.set)
        except ValueError as error:
            parser.error(str(error))
    return args


def main(argv: Sequence[str] | None = None) -> None:
    """Run the requested command in the active Spark session, creating one if needed."""
    args = parse_args(argv)
    if args.command == "list":
        _list_jobs()
        return
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("rowtide").setLevel(logging.INFO)
    args.job(
        SparkSession.getActiveSession() or build_session(f"rowtide {args.command}"),
        args,
    )
