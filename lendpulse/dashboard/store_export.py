"""Export a small dashboard document per store, using only that store's loans."""

import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, count, lit, trim

from lendpulse.dashboard import documents
from lendpulse.dashboard.screens import PORTFOLIO_SCREEN, PRODUCTION_SCREEN
from lendpulse.functions.text import safe_folder_name
from lendpulse.operators.rows import union_by_name
from lendpulse.operators.series import pack
from lendpulse.plans.portfolio import (
    originations_per_day,
    outstanding_per_day,
    production_chart_order,
)
from lendpulse.session import resolve_output_folder
from lendpulse.sources.named import load
from lendpulse.sources.tables import Table
from lendpulse.vocabulary import REPORTING_DATE, DEFAULT_VOCABULARY, Vocabulary


def _filter_named_stores(loans: DataFrame) -> DataFrame:
    return loans.withColumn("store", trim("store_name")).filter(col("store") != "")


def build_store_series(
    loans: DataFrame, as_of: date, terms: Vocabulary = DEFAULT_VOCABULARY
) -> DataFrame:
    """Build packed origination and outstanding-loan series per store. Inactive stores get empty series."""
    loans = _filter_named_stores(loans)
    stores = loans.select("store").distinct()
    originations = originations_per_day(loans, as_of, by=["store"])
    outstanding = outstanding_per_day(
        loans, "effective_at", count("*"), as_of, terms=terms, by=["store"]
    )
    series_by_slot = {
        (PRODUCTION_SCREEN, "production"): pack(
            originations, ["store"], production_chart_order()
        ),
        (PORTFOLIO_SCREEN, "number_of_loans_outstanding"): pack(
            outstanding, ["store"], ["day"]
        ),
    }
    return union_by_name(
        stores.join(packed, "store", "left").select(
            "store",
            lit(screen).alias("screen"),
            lit(metric).alias("metric"),
            *(coalesce(name, array()).alias(name) for name in ("labels", "datasets")),
        )
        for (screen, metric), packed in series_by_slot.items()
    )


def export_stores(
    loans: DataFrame, as_of: date, output: str, terms: Vocabulary = DEFAULT_VOCABULARY
) -> None:
    """Write one single-line JSON file per store in parallel, then overwrite the `index` table.

    The index maps each store to its folder under `output`. Every export writes to a new path, so readers that
    use the index never see a partial export.
    """
    export_path = f"documents/{uuid.uuid4().hex}"
    store_docs = documents.to_documents(
        build_store_series(loans, as_of, terms), by=["store"]
    )
    store_docs.select(
        "body", safe_folder_name("store").alias("name")
    ).write.partitionBy("name").text(f"{output}/{export_path}")
    index = (
        _filter_named_stores(loans)
        .select("store")
        .distinct()
        .withColumn("name", safe_folder_name("store"))
    )
    Table(loans.sparkSession, f"{output}/index").overwrite(
        index, progress={"export": export_path}
    )


def read_store_export(spark: SparkSession, output: str) -> DataFrame:
    """Read the packed series from the latest export's documents."""
    index = Table(spark, f"{output}/index")
    stores = index.read()
    if stores.isEmpty():
        store_docs = stores.withColumn("body", lit("{}"))
    else:
        raw_docs = spark.read.schema("body string, name string").text(
            f"{output}/{index.progress()['export']}"
        )
        store_docs = raw_docs.join(stores, "name")
    series = documents.series_in(store_docs, by=["store"])
    return series.withColumn("datasets", col("datasets").cast("array<bigint>"))


def run_store_dashboard_export(
    spark: SparkSession,
    folder: str,
    as_of: date = REPORTING_DATE,
    output: str | None = None,
) -> DataFrame:
    """Export one dashboard document per store, and return the series read back from them."""
    output = resolve_output_folder(spark, output, "store-dashboards")
    export_stores(load(spark, folder, "loans"), as_of, output)
    return read_store_export(spark, output)
