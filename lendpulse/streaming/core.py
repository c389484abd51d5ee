"""Shared streaming utilities: input sources, job storage and exactly-once writes."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager, suppress
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import call_function, col, lit, pmod
from pyspark.sql.streaming import StreamingQuery

from lendpulse.errors import SourceFailure
from lendpulse.operators.rows import union_by_name
from lendpulse.session import cached, resolve_output_folder
from lendpulse.sources.files import Folder
from lendpulse.sources.keys import UpsertKey
from lendpulse.sources.named import load
from lendpulse.sources.schemas import schema_of
from lendpulse.sources.tables import FILES_PER_TASK, Table

APPENDS_PER_COMPACTION = 64

_LAST_BATCH_KEY = "last batch"

# Partition layout for tables bucketed by ID. Changing these values requires rebuilding existing tables.
_IDS_PER_RANGE = 1 << 22
_NUM_BUCKETS = 1024


def read_relation_stream(
    spark: SparkSession, folder: str, relation: str, bytes_per_batch: int = 64 << 30
) -> DataFrame:
    """Stream a relation's Parquet files with its declared schema, splitting any backlog into size-limited batches.

    Existing files are validated first because a missing column would otherwise be read as nulls.
    """
    with suppress(SourceFailure):
        load(spark, folder, relation)
    reader = spark.readStream.schema(schema_of(relation)).option(
        "maxBytesPerTrigger", bytes_per_batch
    )
    # The braces turn the path into a glob, which can match either a single file or a directory.
    return reader.parquet(f"{folder}/{{{relation}.parquet}}")


def with_bucket(rows: DataFrame, id_column: str) -> DataFrame:
    """Add a `bucket` column based on ID ranges. Any IDs work, but sequential IDs touch few buckets per batch."""
    bucket = pmod(
        call_function("div", col(id_column), lit(_IDS_PER_RANGE)), _NUM_BUCKETS
    )
    return rows.withColumn("bucket", bucket)


def unseen(rows: DataFrame, table: Table, *keys: str) -> DataFrame:
    """Deduplicate `rows` by key and drop keys already in `table`. Both need `bucket`, the table's partition column.

    The table itself serves as the deduplication state. Only its keys in the batch's buckets are read.
    """
    new_df = rows.dropDuplicates([*keys])
    if table.exists():
        new_df = new_df.join(table.read_partitions_of(rows), [*keys], "left_anti")
    return new_df.hint("rebalance", "bucket") if _spans_many_buckets(rows) else new_df


def _spans_many_buckets(rows: DataFrame) -> bool:
    return rows.select("bucket").distinct().count() > FILES_PER_TASK


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch with idempotent table writes.

    Spark replays an interrupted batch on restart. Each table commits the batch ID along with its rows, so
    tables that already committed the batch skip the replay. Write to each table at most once per batch.
    """

    rows: DataFrame
    number: int

    @contextmanager
    def first_deliveries(self, seen_table: Table, *keys: str) -> Iterator[DataFrame]:
        """Yield the batch's `unseen` rows, then append them to `seen_table` when the block completes.

        That table holds the deduplication state, so it is written last to ensure a replay finds the same new rows.
        """
        with cached(unseen(self.rows, seen_table, *keys)) as new_df:
            yield new_df
            self.append(seen_table, new_df)

    def append(self, table: Table, rows: DataFrame) -> None:
        """Append `rows` to the table, compacting it periodically."""
        if self._is_due(table):
            table.append(rows, {_LAST_BATCH_KEY: self.number})
            table.compact(APPENDS_PER_COMPACTION)

    def upsert(self, table: Table, rows: DataFrame) -> None:
        """Upsert `rows` into a keyed table partitioned by bucket.

        Rows are appended to the table's log, so cost scales with batch size rather than the number of affected
        buckets. A bucket is rewritten only when its log is long enough to need compaction.
        """
        if self._is_due(table):
            table.append(
                rows, {_LAST_BATCH_KEY: self.number}, regroup=_spans_many_buckets(rows)
            )
            table.compact(APPENDS_PER_COMPACTION)

    def merge(
        self,
        table: Table,
        rows: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> None:
        """Rewrite the table partitions affected by `rows`; see `Table.merge`."""
        if self._is_due(table):
            table.merge(rows, merge_fn, {_LAST_BATCH_KEY: self.number})

    def fold(
        self, table: Table, rows: DataFrame, reduce_fn: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Merge by applying `reduce_fn` to the union of existing and new rows."""
        self.merge(
            table,
            rows,
            lambda existing_df, new_df: reduce_fn(union_by_name([existing_df, new_df])),
        )

    def _is_due(self, table: Table) -> bool:
        last_batch_id = table.progress().get(_LAST_BATCH_KEY, -1)
        if last_batch_id > self.number:
            raise RuntimeError(
                f"a table holds batch {last_batch_id}, but its checkpoint is at batch {self.number}"
            )
        return last_batch_id < self.number


@dataclass(frozen=True)
class Job:
    """A streaming job whose checkpoint and tables share a folder and must be kept together.

    If `every` is a trigger interval such as `1 minute`, the job keeps running. If unset, it stops once caught up.
    """

    spark: SparkSession
    folder: str
    every: str | None = None

    @classmethod
    def at(cls, spark: SparkSession, output: str | None, purpose: str) -> "Job":
        """Create a job with an `availableNow` trigger that writes to `output` or a scratch folder."""
        return cls(spark, resolve_output_folder(spark, output, purpose))

    def table(
        self, name: str, partition_by: str | None = None, key: UpsertKey | None = None
    ) -> Table:
        """Return the named table in the job's folder."""
        return Table(self.spark, f"{self.folder}/{name}", partition_by, key=key)

    def start(
        self, stream: DataFrame, process_batch: Callable[[MicroBatch], None]
    ) -> StreamingQuery:
        """Start a query that calls `process_batch` with the new or updated rows of each micro-batch."""

        def on_batch(batch_df: DataFrame, batch_id: int) -> None:
            with cached(batch_df):
                # Stateful operators commit their state only when the batch is computed, so materialize
                # the entire batch even if every table skips it.
                batch_df.count()
                process_batch(MicroBatch(batch_df, batch_id))

        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        writer = stream.writeStream.outputMode("update").option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        )
        return writer.foreachBatch(on_batch).trigger(**trigger).start()

    def finish(self, query: StreamingQuery) -> None:
        """Wait for `query` to terminate, then compact each keyed table's log into its base data."""
        query.awaitTermination()
        for name in Folder(self.spark, self.folder).names_in(""):
            self.table(name).fold_log()
