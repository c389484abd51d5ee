"""Tests that short-period reports prune their scans of landed tables, as measured by executed-plan metrics."""

import pytest
from pyspark.sql.functions import col

from lendpulse.cli import discover_reports
from lendpulse.jobs.extract import extract
from lendpulse.jobs.restatement import load_increment
from lendpulse.sources.named import Sources, load
from lendpulse.sources.schemas import LENDING
from lendpulse.sources.tables import Table
from tests.support import at


@pytest.fixture(scope="module")
def landed(spark, large_folder, tmp_path_factory):
    """Land the sample with small Parquet pages so its tiny files span multiple pages, as production files do."""
    output_path = str(tmp_path_factory.mktemp("landed"))
    spark.conf.set("parquet.page.row.count.limit", "200")
    extract(
        Sources.in_folder(spark, large_folder),
        output_path,
        wanted={LENDING: ["loans", "loan_history", "payments"]},
    )
    spark.conf.unset("parquet.page.row.count.limit")
    return output_path


@pytest.fixture(autouse=True)
def fixed_plans(spark):
    """Disable adaptive query execution, which would hide scan nodes inside query stages."""
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield
    spark.conf.set("spark.sql.adaptive.enabled", "true")


def count_scanned_rows(df):
    df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = (leaves.apply(index) for index in range(leaves.size()))
    return sum(
        scan.metrics().apply("numOutputRows").value()
        for scan in scans
        if "parquet" in scan.nodeName()
    )


@pytest.mark.parametrize(
    ("name", "relation", "share"),
    [
        ("daily_originations", "loans", 0.1),
        ("outstanding_loans", "loans", 0.1),
        ("past_due_loans", "loans", 0.4),
        ("charged_off_percent", "loans", 0.4),
        ("principal_entering_collection", "loan_history", 0.2),
        ("monthly_payments_vs_returns", "payments", 0.6),
    ],
)
def test_period_report_scans_small_fraction_of_table(
    spark, landed, large_folder, name, relation, share
):
    report = discover_reports()[name]
    assert (
        0
        < count_scanned_rows(report(spark, landed))
        < share * load(spark, landed, relation).count()
    )
    assert sorted(report(spark, landed).collect()) == sorted(
        report(spark, large_folder).collect()
    )


def test_incremental_load_scans_small_fraction_of_history(
    spark, landed, tmp_path, monkeypatch
):
    history_df = load(spark, landed, "loan_history")
    daily_table = Table(spark, str(tmp_path))
    scanned_row_counts = []
    load_increment(history_df, daily_table, at("2022-03-04"))
    monkeypatch.setattr(
        daily_table,
        "overwrite",
        lambda df, progress: scanned_row_counts.append(count_scanned_rows(df)),
    )
    load_increment(history_df, daily_table)
    assert (
        history_df.filter(col("recorded_at") >= "2022-03-04").count() / 2
        < scanned_row_counts[0]
        < 0.3 * history_df.count()
    )
