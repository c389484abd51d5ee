"""Helpers for reading corpus tables, locating tokenizer files and configuring the Spark session for corpus jobs."""

import os
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def corpus_job(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a job to use small Arrow batches unless its session (the first argument) already sets a batch size.

    A batch of 10,000 documents would be held several times over in the executor's off-heap memory. The setting is not
    restored after the call because the returned DataFrame is evaluated lazily.
    """

    @wraps(job)
    def wrapper(spark: SparkSession, *args, **kwargs) -> DataFrame:
        if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
            spark.conf.set(BATCH_BYTES_CONFIG_KEY, "2m")
        return job(spark, *args, **kwargs)

    return wrapper


def read_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read a Parquet table, such as `documents`, from the corpus in `folder`."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{table_name}.parquet")


def resolve_tokenizer_path(filename: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file on the submitting machine. Executors do not need the file."""
    folder = folder or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not folder:
        raise ValueError(
            f"name the folder that holds {filename}, or set {TOKENIZER_DIR_ENV_VAR}"
        )
    return os.path.join(folder, filename)
