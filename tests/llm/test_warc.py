import base64
import gzip
import hashlib
import io
import random
import re
from datetime import UTC, datetime

import duckdb
import pytest
from pyspark.sql.functions import col

from lendpulse.definitions import definition
from lendpulse.llm.warc import extract_archived_pages, run_warc_round_trip, write_warc
from lendpulse.llm.warc_format import candidates
from lendpulse.llm.warc_reader import CorruptArchiveError, read_warc
from tests.llm.texts import EDGE_CASE_TEXTS, with_conflicting_columns
from tests.support import make_df, rows_of, sorted_rows

PAGES_SCHEMA = "page_id bigint, url string, html string"
NOON = datetime(2022, 3, 3, 12, tzinfo=UTC)


def record(block: bytes, length: int | None = None) -> bytes:
    header = f"WARC/1.0\r\nWARC-Type: resource\r\nNote: one\r\n two\r\ncontent-length: {length or len(block)}\r\n\r\n"
    return header.encode() + block + b"\r\n\r\n"


def make_payloads_with_embedded_records():
    """Return synthetic payloads that contain embedded WARC records.

    Covers consecutive records, a record that ends with its enclosing record, and one that extends past it.
    """
    embedded = record(b"inner") * 20
    compressed = gzip.compress(record(b"inner"), 0) * 5
    return [
        b"first",
        embedded,
        b"",
        record(b"tail")[:-4],
        record(b"x", 400),
        compressed,
        b"WARC/1.0\r\n" * 50,
        b"last",
    ]


@pytest.mark.parametrize("range_bytes", [61, 1 << 20])
def test_embedded_records_are_treated_as_payload(spark, tmp_path, range_bytes):
    blocks = make_payloads_with_embedded_records()
    folder = tmp_path / "a b%20"
    folder.mkdir()
    (folder / "plain.warc").write_bytes(b"".join(map(record, blocks)))
    (folder / "packed.warc.gz").write_bytes(
        b"".join(gzip.compress(record(block), 0) for block in blocks)
    )
    (folder / "empty.warc").touch()
    records = (
        read_warc(spark, str(folder), range_bytes).orderBy("path", "offset").collect()
    )
    assert [row.payload for row in records] == blocks * 2
    assert {row.fields["note"] for row in records} == {"one two"}


def test_truncated_file_raises_if_strict_and_is_partially_read_otherwise(
    spark, tmp_path
):
    # The file is deliberately truncated inside a payload that contains complete embedded records.
    (tmp_path / "cut.warc").write_bytes(
        record(b"whole") + record(record(b"inner") * 3)[:-30]
    )
    with pytest.raises(CorruptArchiveError, match=f"at byte {len(record(b'whole'))} "):
        read_warc(spark, str(tmp_path))
    assert [
        row.payload
        for row in read_warc(spark, str(tmp_path), 100, strict=False).collect()
    ] == [b"whole"]


def read_payloads_sequentially(data):
    file = io.BytesIO(data)
    while file.readline().startswith(b"WARC/"):
        header = b"".join(iter(file.readline, b"\r\n"))
        payload = file.read(int(re.search(rb"content-length: (\d+)", header)[1]))
        if file.read(4) != b"\r\n\r\n":
            return
        yield payload


@pytest.mark.parametrize("range_bytes", [700, 1 << 20])
def test_read_matches_sequential_reader_on_invalid_content_length(
    spark, tmp_path, range_bytes
):
    rng, expected = random.Random(0), {}
    for file_index, length_error in enumerate([0, -3, 2, 10**6] * 2):
        records = [
            record(block)
            for block in rng.choices(make_payloads_with_embedded_records(), k=12)
        ]
        # Insert one record whose Content-Length is deliberately off by `length_error`.
        records.insert(rng.randint(1, 11), record(b"y" * 900, 900 + length_error))
        encoded_records = map(gzip.compress, records) if file_index < 4 else records
        (tmp_path / f"{file_index}.warc").write_bytes(b"".join(encoded_records))
        expected[f"{file_index}.warc"] = list(
            read_payloads_sequentially(b"".join(records))
        )
    rows = (
        read_warc(spark, str(tmp_path), range_bytes, strict=False)
        .orderBy("offset")
        .collect()
    )
    assert {
        name: [row.payload for row in rows if row.path.endswith(name)]
        for name in expected
    } == expected
    assert [len(payloads) == 13 for payloads in expected.values()] == [
        True,
        False,
        False,
        False,
    ] * 2
    with pytest.raises(CorruptArchiveError):
        read_warc(spark, f"{tmp_path}/1.warc")


@pytest.mark.parametrize("compress", [True, False])
def test_pages_round_trip(spark, tmp_path, compress):
    htmls = [
        *EDGE_CASE_TEXTS[2:],
        record(b"quoted").decode() * 3,
        "\r\n\r\n",
        "long " * 3_500_000,
    ]
    rows = [(n, f"https://example.com/{n}", html) for n, html in enumerate(htmls)]
    rows += [
        (50, None, None),
        (51, "a\r\nb", ""),
        (60, "u", "copy"),
        (60, "u", "copy"),
        (None, "u", "copy"),
    ]
    write_warc(
        with_conflicting_columns(make_df(spark, PAGES_SCHEMA, rows)).repartition(2),
        f"{tmp_path}/w",
        NOON,
        0,
        compress,
    )
    pages_df = extract_archived_pages(
        read_warc(spark, f"{tmp_path}/w"), html=col("payload").cast("string")
    )
    assert rows_of(
        pages_df.select("page_id", "url", "html", "record_type", "refers_to")
    ) == sorted_rows(
        [
            *((*row, "response", None) for row in rows[: len(htmls)]),
            (50, "about:blank", "", "revisit", 51),
            (51, "a%0D%0Ab", "", "response", None),
            *[(60, "u", "copy", "response", None)] * 2,
            (None, "u", "copy", "revisit", 60),
        ]
    )


def test_writes_standard_gzip_and_keeps_small_duplicates_as_responses(spark, tmp_path):
    rows = [(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abc"), (4, "u", "abc")]
    write_warc(
        make_df(spark, PAGES_SCHEMA, rows), f"{tmp_path}/w", NOON, revisit_from_bytes=3
    )
    written = b"".join(
        gzip.decompress(path.read_bytes())
        for path in (tmp_path / "w").glob("part-*.warc.gz")
    )
    assert (
        written.count(b"WARC-Type: response"),
        written.count(b"WARC-Type: revisit"),
    ) == (3, 1)
    assert (
        written.count(b"WARC-Date: 2022-03-03T12:00:00Z") == 4
        and written.count(b"\r\n\r\nabc\r\n\r\n") == 1
    )
    assert (
        written.count(b"sha1:" + base64.b32encode(hashlib.sha1(b"abc").digest())) == 2
    )


@pytest.mark.parametrize("size", [0, 3000])
def test_round_trip_report_matches_sql_with_one_third_duplicate_pages(
    spark, tmp_path, size
):
    rows = [
        (
            n,
            "u",
            "<p>parked</p>" if n % 3 == 0 else f"<p>é{n % 1700}</p>" if n % 7 else None,
        )
        for n in range(size)
    ]
    make_df(spark, PAGES_SCHEMA, rows).repartition(3).write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    connection = duckdb.connect()
    connection.execute(
        f"CREATE VIEW pages AS FROM '{tmp_path}/pages.parquet/*.parquet'"
    )
    expected = connection.sql(definition("archived_page_digests")).fetchall()
    assert rows_of(run_warc_round_trip(spark, str(tmp_path))) == sorted_rows(expected)


def make_uncompressed_record(payload, note=b""):
    return b"WARC/1.1\r\nNote: %b\r\nContent-Length: %d\r\n\r\n%b\r\n\r\n" % (
        note,
        len(payload),
        payload,
    )


def test_range_inside_large_payload_has_bounded_read_ahead():
    file = io.BytesIO(
        make_uncompressed_record(b"WARC/1.1\r\n<p>no header</p>" * 100_000)
    )
    assert list(candidates(file, 1000, 2000)) == []
    assert file.tell() < 20_000


def test_candidates_are_independent_of_range_boundaries():
    outer_record = make_uncompressed_record(
        make_uncompressed_record(b"quoted"), note=b"ends in WARC/1.0\r\n\tand is folded"
    )
    data = (
        make_uncompressed_record(b"")
        + outer_record
        + make_uncompressed_record(b"last", note=b"long " * 5000)
    )
    file = io.BytesIO(data)
    all_candidates = list(candidates(file, 0, len(data)))
    assert len(all_candidates) == 5
    for split_offset in range(1, 400):
        assert [
            *candidates(file, 0, split_offset),
            *candidates(file, split_offset, len(data)),
        ] == all_candidates
