"""Spark session configuration and shared storage for intermediate job data."""

import logging
import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger(__name__)

SHARED_FOLDER_CONFIG_KEY = "spark.checkpoint.dir"

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Capturing the Python call site of every expression takes longer than building the expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A refresh generates more classes than the default codegen cache holds, and evicted ones must be recompiled.
    "spark.sql.codegen.cache.maxEntries": "1000",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with `DEFAULT_SETTINGS`, overridden by `settings`. Results do not depend on them."""
    builder = SparkSession.builder.appName("lendpulse").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. It must be configured unless running in local mode."""
    folder = (
        spark.conf.get(SHARED_FOLDER_CONFIG_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if spark.sparkContext.master.split("[")[0] != "local":
        raise RuntimeError(
            f"set {SHARED_FOLDER_CONFIG_KEY} to a folder that all executors share"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="lendpulse-"))
    log.warning(
        "%s is not set, so this local session gets a temporary checkpoint folder",
        SHARED_FOLDER_CONFIG_KEY,
    )
    return spark.sparkContext.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique scratch path in the shared folder."""
    return f"{get_shared_folder(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def resolve_output_folder(spark: SparkSession, output: str | None, prefix: str) -> str:
    """Return `output` if provided; otherwise generate, log and return a scratch path."""
    if output is None:
        output = new_scratch_path(spark, prefix)
        log.info("no output folder was given, so %s is used", output)
    return output


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` within the `with` block and unpersist on exit. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def materialize(
    rows: DataFrame, partition_by: str | None = None, **options: str
) -> DataFrame:
    """Write `rows` to the shared folder and read them back, to truncate lineage and survive executor loss.

    Unlike a checkpoint, Parquet supports column pruning and has accurate size statistics. A checkpoint keeps the
    planner's size estimate, which each further self-join squares until planning takes longer than execution.
    `options` are passed to the Parquet writer. The `partition_by` column, if any, comes last in the result.
    """
    path = new_scratch_path(rows.sparkSession, "intermediate")
    rows.write.options(**options).parquet(path, partitionBy=partition_by)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
