"""Parquet tables with exactly-once streaming writes.

Plain Parquet has no ``MERGE``, and ``foreachBatch`` may replay a batch. Each write therefore
commits by renaming a staging folder to ``commit_no=<n>``, with metadata on the batches committed
so far. Like a streaming checkpoint, this requires atomic renames and a single writer.
"""

import json
import logging
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from typing import Any, NamedTuple, Protocol, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.types import StructType

from rowtide.operators.merge import SEQ, apply_actions, live_rows
from rowtide.operators.narrowing import prefilter_by_keys
from rowtide.session import get_core_count
from rowtide.sources.storage import Folder

log = logging.getLogger(__name__)

COMMIT_FILE = "_commit.json"
BUCKET_COLUMN = "_bucket"

CommitMetadata = Mapping[str, Any]


class Batch(NamedTuple):
    """Identifies a batch. Batch numbers increase monotonically per writer."""

    writer: str
    number: int


class AppendTarget(Protocol):
    """A table that supports appends, idempotent per batch."""

    def append(self, df: DataFrame, batch_id: Batch | None = None) -> None: ...


class MergeTarget(Protocol):
    """A keyed table that supports atomic merges, idempotent per batch."""

    keys: Sequence[str]
    # Whether the table stores each key's sequence value, which allows out-of-order batches.
    keeps_sequence: bool

    def includes(self, batch_id: Batch) -> bool: ...

    def merge(self, actions_df: DataFrame, batch_id: Batch | None = None) -> None: ...

    def read(self) -> DataFrame: ...


@dataclass(frozen=True)
class Commit:
    """Metadata for a table snapshot.

    The data consists of an optional Parquet dump (``seed``), plus either the commits from
    ``first`` onward or the folders in ``buckets``.
    """

    number: int = 0
    seed: str | None = None
    first: int = 1
    buckets: dict[str, str] = field(default_factory=dict)
    schema: dict[str, Any] | None = None
    batches: dict[str, int] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)
    # The class name and constructor arguments that ``open_table`` uses to reopen the table.
    kind: str = "Table"
    layout: dict[str, Any] = field(default_factory=dict)

    @property
    def columns(self) -> StructType:
        """The stored schema, which is empty before the first commit."""
        return StructType.fromJson(self.schema) if self.schema else StructType()

    def includes(self, batch_id: Batch | None) -> bool:
        """Return whether this batch, or a later one from the same writer, has been committed."""
        if batch_id is None or batch_id.writer not in self.batches:
            return False
        return self.batches[batch_id.writer] >= batch_id.number

    def retyped_by(self, df: DataFrame) -> dict[str, str]:
        """Map each stored column whose type differs in ``df`` to its new type."""
        stored_types = {
            column.name: column.dataType.simpleString() for column in self.columns
        }
        return {
            name: dtype
            for name, dtype in df.dtypes
            if stored_types.get(name, dtype) != dtype
        }

    def followed_by(
        self, schema: StructType, batch_id: Batch | None, notes: CommitMetadata | None
    ) -> Self:
        """Build the next commit, merging in any new columns or type changes from ``schema``."""
        columns = {column.name: column for column in [*self.columns, *schema]}
        return replace(
            self,
            number=self.number + 1,
            schema=StructType(list(columns.values())).jsonValue(),
            batches=self.batches
            | ({batch_id.writer: batch_id.number} if batch_id else {}),
            notes={**self.notes, **(notes or {})},
        )


def _part(number: int) -> str:
    return f"commit_no={number:09d}"


class _Committed:
    """A table stored as a folder of commits. ``schema`` applies until the first commit."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str | None = None,
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.partition_by = list(partition_by)
        self._schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._layout: dict[str, Any] = {"partition_by": self.partition_by}
        latest_dir = self.folder.last_match("commit_no=*")
        self._number = int(latest_dir.partition("=")[2]) if latest_dir else 0

    def latest(self) -> Commit:
        """Return the latest commit without listing earlier commits again."""
        while self.folder.exists(_part(self._number + 1)):
            self._number += 1
        if not self._number:
            return Commit()
        return Commit(
            **json.loads(self.folder.read_text(f"{_part(self._number)}/{COMMIT_FILE}"))
        )

    def includes(self, batch_id: Batch | None) -> bool:
        """Return whether this batch, or a later one from the same writer, has been committed."""
        return self.latest().includes(batch_id)

    def start_from(self, dump_path: str) -> Self:
        """Bootstrap a new table from a Parquet dump, which is read in place."""
        if not self.latest().number:
            schema = self._schema or self.spark.read.parquet(dump_path).schema
            seed_path = Folder(self.spark, dump_path).absolute_path()
            self._publish(
                Commit(number=1, seed=seed_path, first=2, schema=schema.jsonValue())
            )
        return self

    def note(self, notes: CommitMetadata) -> None:
        """Record ``notes`` in a metadata-only commit."""
        self._publish(self.latest().followed_by(StructType(), None, notes))

    def _publish(self, commit: Commit, staging_dir: str | None = None) -> None:
        staging_dir = staging_dir or f"_staging/{uuid.uuid4().hex}"
        full_commit = replace(commit, kind=type(self).__name__, layout=self._layout)
        self.folder.create_text(
            f"{staging_dir}/{COMMIT_FILE}", json.dumps(asdict(full_commit))
        )
        self.folder.publish(staging_dir, _part(commit.number))
        log.info("Made commit %d of %s", commit.number, self.folder.path)

    def _scan(
        self, commit: Commit, base_path: str, subdirs: Sequence[str]
    ) -> DataFrame:
        """Read the commit's seed data and the given subfolders of ``base_path``."""
        schema = commit.columns or self._schema
        if schema is None:
            raise FileNotFoundError(f"Nothing has been committed to {self.folder.path}")
        reader = self.spark.read.schema(schema).options(
            **({"basePath": base_path} if subdirs else {})
        )
        df = reader.parquet(*[f"{base_path}/{subdir}" for subdir in subdirs])
        df = df.selectExpr(*[f"`{name}`" for name in schema.names])
        if not commit.seed:
            return df
        seed_df = self.spark.read.schema(schema).parquet(commit.seed)
        return seed_df.unionByName(df) if subdirs else seed_df


class Table(_Committed):
    """A table that supports appends and full overwrites.

    Data is stored in each commit's folder, so the table can be read as a stream. Writes may add
    new columns.
    """

    def read(self, since: int = 0) -> DataFrame:
        """Read a snapshot of all rows, or only those added after commit ``since``."""
        commit = self.latest()
        commit_dirs = list(
            map(_part, range(max(commit.first, since + 1), commit.number + 1))
        )
        return self._scan(
            replace(commit, seed=None) if since else commit,
            self.folder.path,
            commit_dirs,
        )

    def append(
        self,
        df: DataFrame,
        batch_id: Batch | None = None,
        notes: CommitMetadata | None = None,
    ) -> None:
        """Atomically append rows and record ``notes``, unless the batch is already committed."""
        commit = self.latest()
        if commit.includes(batch_id):
            return
        if changed_types := commit.retyped_by(df):
            raise ValueError(f"{self.folder.path} has other types for {changed_types}")
        staging_dir = self._stage(df)
        reader = self.spark.read.schema(df.schema)
        if (
            commit.number
            and not notes
            and reader.parquet(f"{self.folder.path}/{staging_dir}").isEmpty()
        ):
            self.folder.discard(staging_dir)
        else:
            self._publish(commit.followed_by(df.schema, batch_id, notes), staging_dir)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the whole table with ``df``, which may be derived from the table itself."""
        commit = self.latest()
        base_commit = replace(commit, seed=None, first=commit.number + 1, schema=None)
        self._publish(base_commit.followed_by(df.schema, None, None), self._stage(df))

    def _stage(self, df: DataFrame) -> str:
        staging_dir = f"_staging/{uuid.uuid4().hex}"
        df.write.parquet(
            f"{self.folder.path}/{staging_dir}", partitionBy=self.partition_by
        )
        return staging_dir


class BucketedTable(_Committed):
    """A table in which each write atomically overwrites only the affected buckets.

    ``bucket`` is a column name or SQL expression. Data is written in place and never moved; a
    commit only maps each bucket to its folder. Old folders are retained for existing readers.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        bucket: str,
        schema: StructType | str | None = None,
        partition_by: Sequence[str] = (),
    ):
        super().__init__(spark, path, schema, partition_by)
        self.bucket = self._layout["bucket"] = self.latest().layout.get(
            "bucket", bucket
        )

    def read(self) -> DataFrame:
        """Read the current snapshot, which is unaffected by later commits."""
        commit = self.latest()
        return self._scan(
            commit, f"{self.folder.path}/data", list(commit.buckets.values())
        )

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite only the buckets present in ``df``."""
        self._write(df, self.latest())

    def retire(self, min_bucket: int) -> None:
        """Drop the buckets numbered below ``min_bucket`` from the table."""
        commit = self.latest()
        retained = {
            number: subdir
            for number, subdir in commit.buckets.items()
            if int(number) >= min_bucket
        }
        if len(retained) < len(commit.buckets):
            self._publish(replace(commit, number=commit.number + 1, buckets=retained))

    def replace(
        self,
        df: DataFrame,
        batch_id: Batch | None = None,
        notes: CommitMetadata | None = None,
    ) -> None:
        """Overwrite the whole table with ``df``, which may be derived from the table itself."""
        self._write(
            df,
            replace(self.latest(), seed=None, buckets={}, schema=None),
            batch_id,
            notes,
        )

    def _write(
        self,
        df: DataFrame,
        base_commit: Commit,
        batch_id: Batch | None = None,
        notes: CommitMetadata | None = None,
    ) -> None:
        if base_commit.includes(batch_id):
            return
        version = f"version={base_commit.number + 1}-{uuid.uuid4().hex}"
        bucket_col = self.bucket if self.bucket in df.columns else BUCKET_COLUMN
        writer = df.withColumn(bucket_col, expr(self.bucket)).write
        writer.partitionBy(bucket_col, *self.partition_by).parquet(
            f"{self.folder.path}/data/{version}"
        )
        bucket_dirs = [
            subdir.removeprefix("data/")
            for subdir in self.folder.matches(f"data/{version}/*=*")
        ]
        buckets = base_commit.buckets | {
            subdir.rpartition("=")[2]: subdir for subdir in bucket_dirs
        }
        self._publish(
            replace(base_commit, buckets=buckets).followed_by(
                df.schema, batch_id, notes
            )
        )


class KeyedTable(BucketedTable):
    """A table with one row per key that supports upserts, updates and deletes.

    A merge rewrites only the buckets containing its keys. Sequence values are stored for all keys,
    including deleted ones, so batches may be replayed or arrive out of order. ``bucket`` must be a
    non-null integer derived from the keys. It defaults to their hash, with one bucket per core. If
    changes are clustered, e.g. in recent ids, ``id div 1000000`` or similar rewrites far less data.
    """

    keeps_sequence = True

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        schema: StructType | str | None = None,
        partition_by: Sequence[str] = (),
        bucket: str | None = None,
    ):
        super().__init__(
            spark, path, bucket or hash_bucket(spark, keys), schema, partition_by
        )
        self.keys = self._layout["keys"] = list(keys)
        if (stored_keys := self.latest().layout.get("keys", self.keys)) != self.keys:
            raise ValueError(f"{path} has the keys {stored_keys}")

    def read(self, seq_as: str | None = None) -> DataFrame:
        """Read non-deleted rows, optionally with their latest sequence value as column ``seq_as``."""
        df = self.stored()
        if seq_as:
            df = df.withColumn(seq_as, col(SEQ) if SEQ in df.columns else lit(None))
        return live_rows(df)

    def stored(self) -> DataFrame:
        """Read all rows, including tombstones and metadata columns."""
        return super().read()

    def stored_for(self, df: DataFrame) -> DataFrame:
        """Read the ``stored`` rows needed for a join with ``df`` on the key columns it contains."""
        join_keys = [key for key in self.keys if key in df.columns]
        return prefilter_by_keys(self._buckets_of(df, self.latest()), df, join_keys)

    def read_for(self, df: DataFrame) -> DataFrame:
        """Read the non-deleted rows needed for a join with ``df``, using bucket pruning."""
        return live_rows(self.stored_for(df))

    def merge(
        self,
        actions_df: DataFrame,
        batch_id: Batch | None = None,
        notes: CommitMetadata | None = None,
    ) -> None:
        """Apply merge actions atomically, preserving columns absent from ``actions_df``.

        Actions may add new columns. If they change a column's type, all stored rows are cast.
        """
        commit = self.latest()
        if commit.includes(batch_id):
            return
        changed_types = commit.retyped_by(actions_df).items()
        casts = {
            name: col(f"`{name}`").cast(new_type) for name, new_type in changed_types
        }
        if not commit.number:
            target_df = (
                actions_df.limit(0) if self._schema is None else self.stored().limit(0)
            )
        elif casts:
            target_df = self.stored().withColumns(casts)
        else:
            target_df = self._buckets_of(actions_df, commit)
        merged_df = apply_actions(target_df, actions_df, self.keys)
        self._write(merged_df, replace(commit, seed=None), batch_id, notes)

    def _buckets_of(self, df: DataFrame, commit: Commit) -> DataFrame:
        """Read the seed data and the stored buckets that rows in ``df`` map to."""
        bucket_dirs = []
        if commit.buckets:
            bucket = expr(self.bucket).cast("string")
            buckets_df = (
                df.filter(bucket.isin(*commit.buckets)).select(bucket).distinct()
            )
            bucket_dirs = [commit.buckets[number] for (number,) in buckets_df.collect()]
        return self._scan(commit, f"{self.folder.path}/data", bucket_dirs)


def hash_bucket(spark: SparkSession, columns: Sequence[str]) -> str:
    """Return a ``bucket`` expression that distributes rows evenly by hashing ``columns``."""
    return f"pmod(hash({', '.join(f'`{name}`' for name in columns)}), {get_core_count(spark)})"


def open_table(spark: SparkSession, path: str) -> Table | BucketedTable:
    """Open an existing table using the class and layout recorded in its latest commit."""
    commit = Table(spark, path).latest()
    table_classes = {cls.__name__: cls for cls in (Table, BucketedTable, KeyedTable)}
    return table_classes[commit.kind](spark, path, **commit.layout)
