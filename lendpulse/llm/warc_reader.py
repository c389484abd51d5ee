"""Read WARC files in parallel by byte range, verifying every record boundary.

A task cannot distinguish a real record from one embedded in an archived page, so it only reports candidates, each
with the offset where the next record would start. The real records form a chain of offsets from the start of the
file, which is resolved by pointer jumping: first within each range, then across ranges.
"""

from collections.abc import Iterator
from functools import partial
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    arrays_zip,
    coalesce,
    col,
    explode,
    inline,
    least,
    lit,
    sequence,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from lendpulse.llm.batches import Batches
from lendpulse.llm.warc_format import candidates, parse_record
from lendpulse.operators.rows import union_by_name
from lendpulse.session import materialize

RANGE_BYTES = 16 << 20

_BATCH_BYTES = 1 << 20
_OFFSETS_TYPE = pa.list_(pa.int64())
_CANDIDATE_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "start": pa.int64(),
        "offsets": _OFFSETS_TYPE,
        "successors": _OFFSETS_TYPE,
        "exits": _OFFSETS_TYPE,
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "fields": pa.map_(pa.string(), pa.string()),
        "http_header": pa.binary(),
        "payload": pa.binary(),
    }
)


class CorruptArchiveError(ValueError):
    """Raised when the record chain breaks before the end of a file."""


def read_warc(
    spark: SparkSession, path: str, range_bytes: int = RANGE_BYTES, strict: bool = True
) -> DataFrame:
    """Read a WARC file or folder into `(path, offset, fields, http_header, payload)` rows, one per record.

    Files must be uncompressed or have one gzip member per record, on a filesystem with PyArrow range reads: local,
    HDFS, S3 or GCS. `fields` maps lowercase header names to values. Empty files and folders yield no records.

    Raise `CorruptArchiveError` if a record chain breaks, e.g. on a truncated file or an incorrect Content-Length. If
    `strict` is False, return that file's records up to the break instead, since later ones cannot be verified.
    """
    listing = spark.read.format("binaryFile").load(path)
    files = listing.select("path", col("length").alias("size")).where(col("size") > 0)
    total_size, max_size = files.agg(
        zeroifnull(F.sum("size")), zeroifnull(F.max("size"))
    ).first()
    n_partitions = max(total_size // range_bytes, spark.sparkContext.defaultParallelism)
    starts = files.withColumn(
        "start", explode(sequence(lit(0), col("size") - 1, lit(range_bytes)))
    )
    ranges = starts.withColumn("end", least(col("start") + range_bytes, "size"))
    scanned_ranges = materialize(
        ranges.repartition(n_partitions).mapInArrow(
            _scan, from_arrow_schema(_CANDIDATE_SCHEMA)
        )
    )

    entries = _find_range_entry_points(
        scanned_ranges, passes=(max(max_size - 1, 0) // range_bytes).bit_length()
    )
    if strict:
        ends = (
            union_by_name([files, entries])
            .groupBy("path")
            .agg(F.max("size").alias("size"), F.max("exit").alias("exit"))
        )
        if corrupt := ends.where(zeroifnull("exit") != col("size")).first():
            raise CorruptArchiveError(
                f"{corrupt.path} has no whole record at byte {corrupt.exit or 0} of {corrupt.size}"
            )
    chains = scanned_ranges.drop("exits").join(entries, ["path", "start"])
    return chains.repartition(n_partitions).mapInArrow(
        partial(_load, strict), from_arrow_schema(_RECORD_SCHEMA)
    )


def _find_range_entry_points(scanned_ranges: DataFrame, passes: int) -> DataFrame:
    """Return `(path, start, offset, exit)`: where the real record chain enters and exits each range it visits.

    The only possible entry points are the start of the file and the candidates' exits. In each pass, reached entries
    mark their targets as reached, and every entry jumps to its target's target, doubling the distance covered.
    """
    join_keys = ["path", "offset"]
    nodes = scanned_ranges.select(
        "path", "start", inline(arrays_zip("offsets", "exits")).alias("offset", "exit")
    )
    entry_offsets = scanned_ranges.select(
        "path", explode(array_union("exits", lit([0]))).alias("offset")
    ).distinct()
    entries = nodes.join(entry_offsets, join_keys, "left_semi")
    entries = materialize(
        entries.withColumns({"target": col("exit"), "reached": col("offset") == 0})
    )
    for _ in range(passes):
        marked = entries.where("reached").select(
            "path", col("target").alias("offset"), lit(True).alias("marked")
        )
        next_hops = entries.select(
            "path", col("offset").alias("target"), col("target").alias("onward")
        )
        joined = entries.join(marked.distinct(), join_keys, "left").join(
            next_hops, ["path", "target"], "left"
        )
        # If the target is not an entry point, the chain has ended and the entry points to itself from then on.
        target = coalesce("onward", "offset")
        reached = coalesce("marked", "reached")
        entries = materialize(
            joined.select(
                *join_keys,
                "start",
                "exit",
                target.alias("target"),
                reached.alias("reached"),
            )
        )
    return entries.where("reached").select("path", "start", "offset", "exit")


def _trace_offset_chains(
    offsets: np.ndarray, successors: np.ndarray, entry: int = -1
) -> tuple[np.ndarray, np.ndarray]:
    """Return the offset where each candidate's chain exits the range, and a mask of those reachable from `entry`."""
    target = np.searchsorted(offsets, successors).clip(max=len(offsets) - 1)
    target = np.where(offsets[target] == successors, target, np.arange(len(offsets)))
    reached = offsets == entry
    for _ in range(len(offsets).bit_length()):
        reached[target[reached]] = True
        target = target[target]
    return successors[target], reached


def _open_file(path: str) -> pa.NativeFile:
    """Open a Hadoop-style path with PyArrow."""
    scheme, _, location = path.partition(":")
    filesystem, file_path = FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(location, safe='/:@')}"
    )
    return filesystem.open_input_file(file_path)


def _rows(batches: Batches) -> Iterator[dict]:
    return (
        batch.slice(index, 1).to_pylist()[0]
        for batch in batches
        for index in range(batch.num_rows)
    )


def _scan(ranges: Batches) -> Batches:
    for byte_range in _rows(ranges):
        with _open_file(byte_range["path"]) as file:
            spans = np.array(
                [*candidates(file, byte_range["start"], byte_range["end"])], np.int64
            ).reshape(-1, 2)
        offsets, successors = spans[spans[:, 1] <= byte_range["size"]].T
        row = byte_range | {
            "offsets": offsets,
            "successors": successors,
            "exits": _trace_offset_chains(offsets, successors)[0],
        }
        yield pa.RecordBatch.from_pylist([row], _CANDIDATE_SCHEMA)


def _load(strict: bool, chains: Batches) -> Batches:
    for chain in _rows(chains):
        spans = np.array([chain["offsets"], chain["successors"]])
        spans = spans[:, _trace_offset_chains(*spans, chain["offset"])[1]].T
        with _open_file(chain["path"]) as file:
            for batch in np.split(
                spans, np.flatnonzero(np.diff(spans[:, 0] // _BATCH_BYTES)) + 1
            ):
                yield pa.RecordBatch.from_pylist(
                    [*_iter_records(file, chain["path"], batch.tolist(), strict)],
                    _RECORD_SCHEMA,
                )


def _iter_records(
    file: pa.NativeFile, path: str, spans: list[list[int]], strict: bool
) -> Iterator[dict]:
    base_offset = spans[0][0]
    data = file.read_at(spans[-1][1] - base_offset, base_offset)
    for offset, next_offset in spans:
        try:
            record = parse_record(
                data[offset - base_offset : next_offset - base_offset]
            )
        except ValueError as error:
            if strict:
                raise CorruptArchiveError(
                    f"{path} has a malformed record at byte {offset}"
                ) from error
            continue
        if record:
            yield dict(zip(_RECORD_SCHEMA.names, (path, offset, *record), strict=True))
