"""Shared storage for outputs and intermediate results that must survive executor loss."""

import tempfile
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from rowtide.session import is_local, preferring

JOB_FOLDER_SETTING = "spark.rowtide.jobFolder"
SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
ROWS_PER_FILE = 100_000


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every node can reach, named by ``spark.checkpoint.dir``.

    Only a session on one machine may leave it unset; that session gets a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="rowtide-"))
    return sc.getCheckpointDir()


def new_folder_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/rowtide/{label}-{uuid.uuid4().hex}"


def get_job_folder(spark: SparkSession, label: str) -> str:
    """Return the default path for one of a job's outputs or checkpoints.

    If ``JOB_FOLDER_SETTING`` is set, the path is stable across runs, so a streaming job can resume.
    """
    base_path = spark.conf.get(JOB_FOLDER_SETTING, None)
    return (
        f"{base_path.rstrip('/')}/{label}"
        if base_path
        else new_folder_path(spark, label)
    )


def new_run_folder_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in a job folder, for an output that each run writes in full."""
    return f"{get_job_folder(spark, label)}/run-{time.strftime('%Y%m%dT%H%M%S')}-{uuid.uuid4().hex[:8]}"


def get_output_and_checkpoint_paths(spark: SparkSession, label: str) -> tuple[str, str]:
    """Return the default output and checkpoint paths for a stream."""
    return get_job_folder(spark, label), get_job_folder(spark, "checkpoint")


def materialize(rows: DataFrame, at_most: int | None = None) -> DataFrame:
    """Write a DataFrame to Parquet in the shared folder and read it back.

    This truncates the lineage, gives downstream joins accurate size statistics and lets Spark clean
    up upstream shuffle files. Pass an upper bound on the row count as ``at_most`` to avoid writing
    many small files.
    """
    spark = rows.sparkSession
    folder = new_folder_path(spark, "step")
    output_df = rows if at_most is None else rows.coalesce(at_most // ROWS_PER_FILE + 1)
    with preferring(spark, SHUFFLE_CLEANUP_SETTINGS):
        output_df.write.parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse within the block and unpersist it on exit."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
