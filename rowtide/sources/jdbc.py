"""JDBC sources and sinks.

A plain append writes directly from the executors to the target table. Merges and appends with a
batch ID load a staging table instead. A single transaction of standard SQL then applies the staged
rows and records the batch, so a failed or replayed load leaves the target unchanged.
"""

import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import closing, contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, monotonically_increasing_id

from rowtide.operators.merge import (
    ACTION,
    DECIDED,
    DELETE,
    SEQ,
    UPSERT,
    Mode,
    compact_actions,
    changes_to_actions,
)
from rowtide.sources.tables import Batch
from rowtide.workspace import materialize

LEDGER = "rowtide_batches"
_CREATE_LEDGER = (
    f"CREATE TABLE {LEDGER} (target VARCHAR(255) NOT NULL, writer VARCHAR(255) NOT NULL, "
    "batch_no BIGINT NOT NULL, PRIMARY KEY (target, writer, batch_no))"
)
_FIND_BATCH = (
    f"SELECT 1 FROM {LEDGER} WHERE target = ? AND writer = ? AND batch_no >= ?"
)
_RECORD_BATCH = f"INSERT INTO {LEDGER} VALUES (?, ?, ?)"

# Few databases benefit from more connections than this; caller options can override both values.
WRITE_OPTIONS = {"numPartitions": "16", "batchsize": "10000"}


def _build_reader(
    spark: SparkSession, url: str, options: Mapping[str, str] | None
) -> DataFrameReader:
    read_options = {
        "url": url,
        "preferTimestampNTZ": "true",
        "fetchsize": "10000",
        **(options or {}),
    }
    return spark.read.format("jdbc").options(**read_options)


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    split_by: str | None = None,
    partitions: int = 16,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a table, range-partitioned on the integer column ``split_by`` if one is given."""
    reader = _build_reader(spark, url, options).option("dbtable", table)
    if split_by:
        bounds_query = (
            f"SELECT MIN({split_by}) AS low, MAX({split_by}) AS high FROM {table}"
        )
        low, high = _build_reader(spark, url, options).load(query=bounds_query).first()
        if low is not None:
            reader = reader.options(
                partitionColumn=split_by,
                lowerBound=low,
                upperBound=high,
                numPartitions=partitions,
            )
    return reader.load()


def append_jdbc(
    df: DataFrame, url: str, table: str, options: Mapping[str, str] | None = None
) -> None:
    """Append rows to an existing table in parallel, with one transaction per task.

    Not idempotent: calling it again, or retrying a task that has committed, writes duplicates.
    """
    write_options = {**WRITE_OPTIONS, **(options or {}), "url": url, "dbtable": table}
    df.write.save(format="jdbc", mode="append", **write_options)


def _execute(connection: JavaObject, sql: str, *parameters: str | int) -> bool:
    """Execute a statement and return whether it produced any rows."""
    with closing(connection.prepareStatement(sql)) as statement:
        for index, value in enumerate(parameters, start=1):
            statement.setObject(index, value)
        return statement.execute() and statement.getResultSet().next()


class JdbcTable:
    """An existing relational table used as a target for appends and merges.

    Sequence values are not stored, so the changes for each key must arrive in order.
    """

    keeps_sequence = False

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        table: str,
        keys: Sequence[str] = (),
        options: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.url = url
        self.table = table
        self.keys = list(keys)
        self.options = dict(options or {})
        target_columns = read_jdbc(spark, url, table, options=options).columns
        self._stored_name = {name.lower(): name for name in target_columns}

    def read(self) -> DataFrame:
        """Read the table with lowercase column names."""
        df = read_jdbc(self.spark, self.url, self.table, options=self.options)
        column_types = {name.lower(): column_type for name, column_type in df.dtypes}
        if self.keys and column_types[self.keys[0].lower()] in ("int", "bigint"):
            df = read_jdbc(
                self.spark, self.url, self.table, self.keys[0], options=self.options
            )
        return df.toDF(*column_types)

    def includes(self, batch: Batch) -> bool:
        """Return whether this batch, or a later one from the same writer, has been committed."""
        with closing(self._connect()) as connection:
            return self._has_committed(connection, batch)

    def append(self, df: DataFrame, batch: Batch | None = None) -> None:
        """Insert rows in parallel, or atomically and exactly once if ``batch`` is given."""
        if batch is None:
            append_jdbc(df, self.url, self.table, self.options)
            return
        numbered_df = materialize(df.withColumn("_row", monotonically_increasing_id()))
        self._commit(
            numbered_df.withColumn(ACTION, lit(UPSERT)), ["_row"], df.columns, batch
        )

    def merge(self, actions: DataFrame, batch: Batch | None = None) -> None:
        """Compact actions to one per key and apply them, unless the batch is already committed.

        Rows are updated in place, so columns missing from the actions keep their values.
        """
        was_deleted = F.max((col(ACTION) == DELETE).cast("int"))
        compacted_df = compact_actions(actions, self.keys, _deleted=was_deleted).drop(
            SEQ, DECIDED
        )
        self._commit(
            compacted_df,
            self.keys,
            compacted_df.drop(ACTION, "_deleted").columns,
            batch,
        )

    def _commit(
        self,
        df: DataFrame,
        key_columns: list[str],
        columns: list[str],
        batch: Batch | None,
    ) -> None:
        with closing(self._connect()) as connection:
            if batch and self._has_committed(connection, batch):
                return
            quote_char = connection.getMetaData().getIdentifierQuoteString()

            def quote(name: str) -> str:
                return (
                    quote_char + name.replace(quote_char, quote_char * 2) + quote_char
                )

            with self._staging_table(connection, df) as staging_table:
                key_list = ", ".join(map(quote, key_columns))
                _execute(
                    connection,
                    f"CREATE INDEX {staging_table}_key ON {staging_table} ({key_list})",
                )
                with self._transaction(connection):
                    if batch:
                        _execute(connection, _RECORD_BATCH, self.table, *batch)
                    for sql in self._statements(
                        staging_table, key_columns, columns, quote
                    ):
                        _execute(connection, sql)

    def _statements(
        self,
        staging_table: str,
        key_columns: list[str],
        columns: list[str],
        quote: Callable[[str], str],
    ) -> Iterator[str]:
        def quote_target_column(name: str) -> str:
            return quote(self._stored_name[name.lower()])

        action_col = f"{staging_table}.{quote(ACTION)}"
        copy_col = quote("_copy")
        same_row = " AND ".join(
            f"twin.{name} = {staging_table}.{name}" for name in map(quote, key_columns)
        )
        duplicates_query = f"SELECT 1 FROM {staging_table} twin WHERE {same_row} AND twin.{copy_col} < {staging_table}.{copy_col}"
        should_apply = f"NOT EXISTS ({duplicates_query})"
        if key_columns == self.keys:
            join_condition = " AND ".join(
                f"{staging_table}.{quote(key)} = {self.table}.{quote_target_column(key)}"
                for key in key_columns
            )
            match_clause = f"FROM {staging_table} WHERE {join_condition}"
            was_deleted = (
                f"EXISTS (SELECT 1 {match_clause} AND {quote('_deleted')} = 1)"
            )
            yield f"DELETE FROM {self.table} WHERE {was_deleted}"
            if assignments := [
                f"{quote_target_column(name)} = (SELECT {staging_table}.{quote(name)} {match_clause} AND {should_apply})"
                for name in columns
                if name not in key_columns
            ]:
                is_staged = f"EXISTS (SELECT 1 {match_clause})"
                yield f"UPDATE {self.table} SET {', '.join(assignments)} WHERE {is_staged}"
            should_apply += (
                f" AND NOT EXISTS (SELECT 1 FROM {self.table} WHERE {join_condition})"
            )
        yield (
            f"INSERT INTO {self.table} ({', '.join(map(quote_target_column, columns))}) "
            f"SELECT {', '.join(map(quote, columns))} FROM {staging_table} "
            f"WHERE {action_col} = '{UPSERT}' AND {should_apply}"
        )

    def _connect(self) -> JavaObject:
        jvm = self.spark._jvm
        properties = jvm.java.util.Properties()
        for name, value in self.options.items():
            properties.setProperty(name, value)
        return jvm.java.sql.DriverManager.getConnection(self.url, properties)

    def _has_committed(self, connection: JavaObject, batch: Batch) -> bool:
        metadata = connection.getMetaData()
        ledger_table = (
            LEDGER.upper() if metadata.storesUpperCaseIdentifiers() else LEDGER
        )
        with closing(
            metadata.getTables(connection.getCatalog(), None, ledger_table, None)
        ) as tables:
            exists = tables.next()
        if not exists:
            _execute(connection, _CREATE_LEDGER)
        return _execute(connection, _FIND_BATCH, self.table, *batch)

    @contextmanager
    def _staging_table(self, connection: JavaObject, df: DataFrame) -> Iterator[str]:
        staging_table = f"rowtide_stage_{uuid.uuid4().hex[:12]}"
        # A task that is retried after committing stages its rows twice. A UUID that differs on
        # every attempt lets the final insert deduplicate them.
        tagged_df = df.withColumn(
            "_copy", expr("reflect('java.util.UUID', 'randomUUID')")
        )
        options = {
            **WRITE_OPTIONS,
            **self.options,
            "url": self.url,
            "dbtable": staging_table,
        }
        column_types = f"{ACTION} VARCHAR(8), _copy VARCHAR(36)"
        tagged_df.limit(0).write.save(
            format="jdbc", createTableColumnTypes=column_types, **options
        )
        try:
            tagged_df.write.save(format="jdbc", mode="append", **options)
            yield staging_table
        finally:
            _execute(connection, f"DROP TABLE {staging_table}")

    @staticmethod
    @contextmanager
    def _transaction(connection: JavaObject) -> Iterator[None]:
        connection.setAutoCommit(False)
        try:
            yield
            connection.commit()
        finally:
            connection.rollback()
            connection.setAutoCommit(True)


def cdc_merge_jdbc(
    changes: DataFrame,
    url: str,
    table: str,
    keys: Sequence[str],
    sequence_col: str,
    mode: Mode = Mode.MIRROR,
    batch: Batch | None = None,
    options: Mapping[str, str] | None = None,
) -> None:
    """Merge inserts, updates and deletes into an existing keyed table in one transaction."""
    target = JdbcTable(changes.sparkSession, url, table, keys, options)
    target.merge(changes_to_actions(changes, keys, sequence_col, mode), batch)
