"""Tests for dashboard publishing: the JSON document, its metric series, and state after a failure."""

import json
from datetime import date

import pytest

from lendpulse.dashboard.archive import scan, diff_series_versions
from lendpulse.dashboard.backfill import backfill
from lendpulse.dashboard.store_export import export_stores
from lendpulse.sources.named import Sources, load
from lendpulse.sources.tables import Table
from tests.support import AS_OF, make_df, make_records, rows_of, write_input_tables


def series(*points):
    return {
        "labels": [label for label, _ in points],
        "datasets": [value for _, value in points],
    }


OLD_SERIES = series(("old", 1), ("older", None), (None, 3))
EXISTING_DASHBOARD = {
    "screen2": {
        "production": OLD_SERIES,
        "productivity": OLD_SERIES,
        "targets": OLD_SERIES,
    }
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return write_input_tables(
        tmp_path_factory.mktemp("tables"),
        agent_stats=[("zoë", "2022-03-01", '{"logged": 900, "occupation": 450}')],
        borrowers=make_records("client_id created_at", (1, "2022-03-02")),
        loans=make_records(
            "loan_id store_name originated_at",
            (1, " North", "2022-03-01"),
            (2, "Idle", None),
        ),
    )


def test_backfill_overwrites_only_requested_dates(
    spark, folder, empty_folder, tmp_path
):
    history = Table(spark, str(tmp_path))
    backfill(
        Sources.in_folder(spark, folder), history, date(2022, 3, 1), date(2022, 3, 4)
    )
    backfill(Sources.in_folder(spark, empty_folder), history, AS_OF, AS_OF)
    new_customers_df = history.read().filter("metric = 'newcustomers'").orderBy("as_of")
    assert (
        history.read().count(),
        [row.value for row in new_customers_df.collect()],
    ) == (24, [0, 1, 0, 1])


def test_scan_quarantines_malformed_versions(spark, tmp_path):
    # Synthetic document versions; all but the first two are malformed.
    bodies = [
        json.dumps({"s": {"m": OLD_SERIES}}),
        "{}",
        '{"s": {',
        "[]",
        None,
        '{"s": {}},null] junk',
    ]
    quarantine_table = Table(spark, str(tmp_path))
    points_df = scan(
        make_df(
            spark, "dashboard_docs", make_records("doc_id body", *enumerate(bodies))
        ),
        quarantine_table,
    )
    assert rows_of(points_df.select("doc_id", "ord")) == [(0, 1), (0, 2), (0, 3)]
    assert rows_of(quarantine_table.read().select("doc_id")) == [(2,), (3,), (4,), (5,)]


def test_scan_uses_last_value_for_duplicate_json_keys(spark, tmp_path):
    label = json.dumps('{"quoted": "\\' * 5000)
    body = (
        '{"note": {"x": 1, "x": 2}, "gone": {"m": {}}, "gone": 5, "s": {"old": {}}, "s": {"m": {"labels": ["old"]},'
        f' "m": {{"datasets": [1], "labels": [{label}, {{"y": 1, "y": 2}}], "datasets": [2.5, "3"]}}}}}}'
    )
    points_df = scan(
        make_df(spark, "dashboard_docs", [(1, None, body)]), Table(spark, str(tmp_path))
    )
    assert rows_of(points_df) == [
        (1, "s", "m", 1, json.loads(label), 2.5),
        (1, "s", "m", 2, None, None),
    ]


def test_diff_compares_values_and_skips_malformed_versions(spark):
    first = {
        "s": {
            "same": series(("é", 0)),
            "new value": OLD_SERIES,
            "emptied": OLD_SERIES,
            "lost": series(),
            "idle": series(),
        }
    }
    second = {
        "s": {
            "idle": {},
            "emptied": {},
            "new value": series(("old", 1)),
            "same": series(("é", -0.0)),
            "m": OLD_SERIES,
        }
    }
    # The middle version is deliberately truncated.
    versions = [(9, "2022-03-01", json.dumps(first)), (5, "2022-03-02", "{")]
    versions.append((1, "2022-03-03", json.dumps(second, ensure_ascii=False, indent=1)))
    assert rows_of(
        diff_series_versions(make_df(spark, "dashboard_docs", versions))
    ) == [
        (1, 9, "s", "emptied", 3, 0, "blanked"),
        (1, 9, "s", "idle", 0, 0, "unchanged"),
        (1, 9, "s", "lost", 0, None, "removed"),
        (1, 9, "s", "m", None, 3, "added"),
        (1, 9, "s", "new value", 3, 1, "changed"),
        (1, 9, "s", "same", 1, 1, "unchanged"),
    ]


def test_export_writes_one_single_line_file_per_store(spark, folder, tmp_path):
    export_stores(load(spark, folder, "loans"), AS_OF, str(tmp_path))
    files = sorted(
        (part.parent.name, json.loads(part.read_text()))
        for part in tmp_path.glob("documents/*/*/part-*")
    )
    no_loans = {"number_of_loans_outstanding": series()}
    assert files == [
        ("name=Idle", {"screen2": {"production": series()}, "screen4": no_loans}),
        (
            "name=North",
            {"screen2": {"production": series(("March 1", 1))}, "screen4": no_loans},
        ),
    ]
