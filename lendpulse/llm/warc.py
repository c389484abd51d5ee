"""Archive web pages as WARC files with payload deduplication."""

from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    count,
    lit,
    lpad,
    md5,
    replace,
    substring,
    translate,
    when,
)

from lendpulse.llm.batches import Batches, slice_batches, sanitize_text
from lendpulse.llm.corpus import corpus_job, read_table
from lendpulse.llm.warc_format import RECORD_END, compress_gzip_member
from lendpulse.llm.warc_reader import read_warc
from lendpulse.operators.joins import lookup_join
from lendpulse.session import materialize, resolve_output_folder
from lendpulse.sources.files import Folder

# The base-32 digits produced by `conv`, and the corresponding RFC 4648 alphabet.
_CONV_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"

# Each rename is a round trip to storage, and a large crawl has hundreds of thousands of files.
_MAX_CONCURRENT_RENAMES = 32


def sha1_to_base32(sha1: Column | str) -> Column:
    """Convert a hexadecimal SHA-1 to the base32 encoding used for WARC digests."""
    groups = (
        lpad(conv(substring(sha1, start, 10), 16, 32), 8, "0")
        for start in (1, 11, 21, 31)
    )
    return translate(concat(*groups), _CONV_DIGITS, _BASE32_DIGITS)


def write_warc(
    pages: DataFrame,
    path: str,
    captured_at: datetime,
    revisit_from_bytes: int = 0,
    compress: bool = True,
) -> None:
    """Write one record per `(page_id, url, html)` row into the new folder `path`, one file per task.

    The payload is the UTF-8 encoded html, or empty if null. Among identical payloads of at least `revisit_from_bytes`,
    the largest `page_id` gets the response record, and the others get revisit records that refer to it.

    Duplicate rows produce duplicate records. A null id sorts lowest and is omitted from the header, a null url becomes
    `about:blank`, and line breaks in a url are percent-encoded. Empty input produces a folder with no records,
    and extra columns are ignored.
    """
    payload = sanitize_text("html").cast("binary")
    captures = pages.select(
        col("page_id").cast("long"), "url", payload.alias("payload")
    )
    captures = captures.withColumn("sha1", F.sha1("payload"))
    duplicates = (
        captures.filter(F.length("payload") >= revisit_from_bytes)
        .groupBy("sha1")
        .agg(F.max("page_id").alias("original"), count("*").alias("copies"))
        .filter(col("copies") > 1)
    )
    records = lookup_join(captures, materialize(duplicates.drop("copies")), ["sha1"])
    records = records.select(_build_record(captured_at).alias("record"))

    # Spark's text writer passes bytes through and commits each task once. `lineSep` supplies each record's final bytes.
    lines, line_sep = (
        (records.mapInArrow(_compress_records, "record binary"), "\0")
        if compress
        else (records, "\r\n\r\n")
    )
    lines.select(col("record").cast("string")).write.text(
        path, compression="none", lineSep=line_sep
    )
    folder = Folder(pages.sparkSession, path)
    part_names = [name for name in folder.names_in("") if name.startswith("part-")]
    final_names = [
        name.removesuffix(".txt") + (".warc.gz" if compress else ".warc")
        for name in part_names
    ]
    with ThreadPoolExecutor(_MAX_CONCURRENT_RENAMES) as pool:
        list(pool.map(folder.publish, part_names, final_names))


def _record_id(page_id_col: str) -> Column:
    """Derive a UUID from the page id and payload digest, so a revisit can reference its response without a lookup."""
    digest = md5(concat_ws(":", page_id_col, "sha1"))
    groups = (
        substring(digest, start, length)
        for start, length in ((1, 8), (9, 4), (14, 3), (18, 3), (21, 12))
    )
    parts = (
        concat(lit(prefix), group)
        for prefix, group in zip(("", "", "8", "8", ""), groups, strict=True)
    )
    return concat(lit("<urn:uuid:"), concat_ws("-", *parts), lit(">"))


def _build_header(first_line: str, fields: dict[str, Column | str]) -> Column:
    """Build a header, including its trailing blank line. Null fields are omitted."""
    lines = (
        concat(lit(f"{name}: "), lit(value).cast("string"))
        for name, value in fields.items()
    )
    return concat_ws("\r\n", lit(first_line), *lines, lit("\r\n")).cast("binary")


def _build_record(captured_at: datetime) -> Column:
    """Build the WARC record for a capture, without the trailing blank lines."""
    is_revisit = col("original").isNotNull() & ~col("original").eqNullSafe(
        col("page_id")
    )
    http_fields = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": F.length("payload"),
    }
    http_header = _build_header("HTTP/1.1 200 OK", http_fields)
    body = when(is_revisit, lit(b"")).otherwise(col("payload"))
    url = replace(replace("url", lit("\r"), lit("%0D")), lit("\n"), lit("%0A"))
    fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id("page_id"),
        "WARC-Date": f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}",
        "WARC-Target-URI": coalesce(url, lit("about:blank")),
        "WARC-Payload-Digest": concat(lit("sha1:"), sha1_to_base32("sha1")),
        "WARC-Profile": when(
            is_revisit,
            "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        ),
        "WARC-Refers-To": when(is_revisit, _record_id("original")),
        "Page-ID": col("page_id"),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": F.length(http_header) + F.length(body),
    }
    return concat(_build_header("WARC/1.1", fields), http_header, body)


def _compress_records(batches: Batches) -> Batches:
    for batch in slice_batches(batches, "record"):
        members = [
            compress_gzip_member(record + RECORD_END).removesuffix(b"\0")
            for record in batch["record"].to_pylist()
        ]
        yield pa.record_batch({"record": pa.array(members, pa.binary())})


def extract_archived_pages(records: DataFrame, **payload_cols: Column) -> DataFrame:
    """Return `(page_id, url, record_type, refers_to)` for each response and revisit record from `read_warc`.

    `payload_cols` adds columns computed from a response's `payload`. A revisit inherits them from its response, whose
    page id it holds in `refers_to`. They are null if that response is missing from `records`.
    """
    fields = col("fields")
    response_id = when(
        fields["warc-type"] == "response", fields["warc-record-id"]
    ).otherwise(fields["warc-refers-to"])
    is_response = col("record_type") == "response"
    captures = materialize(
        records.filter(fields["warc-type"].isin("response", "revisit")).select(
            fields["page-id"].try_cast("long").alias("page_id"),
            fields["warc-target-uri"].alias("url"),
            fields["warc-type"].alias("record_type"),
            response_id.alias("holder"),
            *(column.alias(name) for name, column in payload_cols.items()),
        )
    )
    responses = captures.filter(is_response)
    originals = responses.select(
        "holder", col("page_id").alias("refers_to"), *payload_cols
    ).dropDuplicates(["holder"])
    revisits = lookup_join(
        captures.filter(~is_response).drop(*payload_cols), originals, ["holder"]
    )
    return responses.unionByName(revisits, allowMissingColumns=True).drop("holder")


@corpus_job
def run_warc_round_trip(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Archive all pages, read the archives back, and return each page's metadata as read."""
    archive_path = resolve_output_folder(spark, output, "warc")
    write_warc(read_table(spark, folder, "pages"), archive_path, datetime.now(UTC))
    size = F.length("payload").cast("long")
    digest = sha1_to_base32(F.sha1("payload"))
    pages = extract_archived_pages(
        read_warc(spark, archive_path), payload_bytes=size, payload_digest=digest
    )
    return pages.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
