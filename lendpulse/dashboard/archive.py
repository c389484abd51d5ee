"""Read and compare saved versions of the dashboard document."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    lit,
    sha2,
    size,
    struct,
    to_json,
    transform,
    when,
)

from lendpulse.dashboard import documents
from lendpulse.operators.series import unpack
from lendpulse.operators.timeline import Timeline, apply_over_timeline, running_max
from lendpulse.session import materialize, resolve_output_folder
from lendpulse.sources.named import load
from lendpulse.sources.tables import Table


def scan(saved_docs: DataFrame, quarantine: Table) -> DataFrame:
    """Return the chart points of every saved version and record unparseable versions in `quarantine`."""
    quarantine.overwrite(documents.unreadable(saved_docs))
    return unpack(documents.series_in(saved_docs, by=["doc_id"]), mark_empty=True)


def diff_series_versions(saved_docs: DataFrame) -> DataFrame:
    """Diff each series across consecutive parseable versions to detect runs that dropped or skipped series.

    `change` is `added`, `removed`, `blanked`, `unchanged` or `changed`. Points are compared by value, so JSON
    formatting is ignored. Only a digest of each series is shuffled.
    """

    def pair_with_previous(df: DataFrame, timeline: Timeline) -> DataFrame:
        paired = timeline.before(df, previous=running_max(struct("saved_at", "doc_id")))
        return paired.select(
            "doc_id", col("previous.doc_id").alias("previous_doc_id")
        ).dropna()

    # All versions share a constant partition key; the timeline splits them into time slices.
    versions = materialize(
        documents.readable(saved_docs).select(
            "doc_id", "saved_at", lit(0).alias("history")
        )
    )
    version_pairs = apply_over_timeline(
        versions, ["history"], ["saved_at", "doc_id"], pair_with_previous
    )
    exploded_pairs = version_pairs.withColumn(
        "holder", explode(array("previous_doc_id", "doc_id"))
    )

    # Adding zero normalizes -0.0 to 0.0 before hashing.
    series_json = to_json(
        struct(
            "labels", transform("datasets", lambda value: value + 0.0).alias("datasets")
        )
    )
    series = documents.series_in(saved_docs, by=["doc_id"]).select(
        col("doc_id").alias("holder"),
        "screen",
        "metric",
        size("labels").alias("points"),
        sha2(series_json, 256).alias("digest"),
    )
    points_before = col("points_before")
    points_after = col("points_after")
    change_type = (
        when(points_before.isNull(), "added")
        .when(points_after.isNull(), "removed")
        .when((points_before > 0) & (points_after == 0), "blanked")
        .when(col("is_same"), "unchanged")
        .otherwise("changed")
    )
    return (
        series.join(exploded_pairs, "holder")
        .groupBy("doc_id", "previous_doc_id", "screen", "metric")
        .agg(
            F.max(when(col("holder") != col("doc_id"), col("points"))).alias(
                "points_before"
            ),
            F.max(when(col("holder") == col("doc_id"), col("points"))).alias(
                "points_after"
            ),
            (F.min("digest") == F.max("digest")).alias("is_same"),
        )
        .withColumn("change", change_type)
        .drop("is_same")
    )


def run_dashboard_change_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Compare every saved dashboard version with the one before it, series by series."""
    return diff_series_versions(load(spark, folder, "dashboard_docs"))


def run_dashboard_scan(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Return the points of all saved dashboard versions, and store a table of the unreadable ones."""
    quarantine = Table(
        spark, resolve_output_folder(spark, output, "unreadable-documents")
    )
    return scan(load(spark, folder, "dashboard_docs"), quarantine)
