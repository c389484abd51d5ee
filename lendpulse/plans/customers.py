"""Customer reports: sign-ups, loans by store, cohort retention and identity resolution."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    element_at,
    explode,
    lit,
    lower,
    map_from_arrays,
    min_by,
    posexplode,
    regexp_replace,
    size,
    struct,
    trim,
)

from lendpulse.functions.numbers import money_total, sum_or_zero
from lendpulse.functions.times import month_of, months_apart, trailing_days
from lendpulse.operators.calendars import (
    aggregate_onto_grid,
    build_grid,
    aggregate_by_month,
)
from lendpulse.operators.graphs import connected_components
from lendpulse.operators.joins import lookup_join, join_aggregated_details
from lendpulse.operators.rows import top_n_per_key, within
from lendpulse.plans.figures import Metric, Figures, hit_count
from lendpulse.sources.named import load
from lendpulse.vocabulary import REPORTING_DATE, DEFAULT_VOCABULARY, Vocabulary

NEW_CUSTOMERS_LABEL = "New customers count"


def sign_up_metric(borrowers: DataFrame) -> Figures:
    """Build the sign-up count metric, including customers who never took out a loan."""
    return Metric("newcustomers", NEW_CUSTOMERS_LABEL, hit_count).over(
        borrowers, "created_at", lit(True)
    )


def new_customers(borrowers: DataFrame, as_of: date, days: int = 90) -> DataFrame:
    """Return `sign_up_metric` for the period as a single-point series."""
    return sign_up_metric(borrowers).on(as_of, days).drop("metric")


def monthly_new_customers(
    borrowers: DataFrame, as_of: date, months: int = 3
) -> DataFrame:
    """Count sign-ups in each of the last `months` full months."""
    return aggregate_by_month(
        borrowers, "created_at", as_of, months, customers=count("created_at")
    )


def _count_new_customer_loans(
    loans: DataFrame, borrowers: DataFrame, as_of: date, days: int
) -> DataFrame:
    """Return `(client_id, store, loans)` for customers who signed up in the period."""

    def count_by_store(df: DataFrame, group_cols: list[str]) -> DataFrame:
        return df.groupBy(*group_cols, "store").agg(count("*").alias("loans"))

    recent_sign_ups = within(
        borrowers, "created_at", trailing_days(as_of, days)
    ).select("client_id")
    return join_aggregated_details(recent_sign_ups, loans, "client_id", count_by_store)


def new_customer_store_loans(
    loans: DataFrame,
    borrowers: DataFrame,
    as_of: date,
    days: int = 90,
    terms: Vocabulary = DEFAULT_VOCABULARY,
) -> DataFrame:
    """Return new customers' loan counts as one single-point series per dashboard store.

    Despite its label, this counts loans of any status and date. Use `new_customers_by_store` to count customers.
    Store names are matched exactly, including leading spaces.
    """
    store_names = [name for _, name in terms.stores]
    metric_by_store = map_from_arrays(
        lit(store_names), lit([f"newcustomers_{code}" for code, _ in terms.stores])
    )
    store_loans = loans.withColumn("store", col("store_name")).filter(
        col("store").isin(store_names)
    )
    loan_counts = _count_new_customer_loans(store_loans, borrowers, as_of, days)
    return aggregate_onto_grid(
        build_grid(loans.sparkSession, store=store_names),
        loan_counts,
        value=sum_or_zero("loans"),
    ).select(
        element_at(metric_by_store, col("store")).alias("metric"),
        lit(1).alias("ord"),
        lit(NEW_CUSTOMERS_LABEL).alias("label"),
        "value",
    )


def new_customers_by_store(
    loans: DataFrame, borrowers: DataFrame, as_of: date, days: int = 90
) -> DataFrame:
    """Count the new customers who applied at each store and their loans. Store names are trimmed."""
    loan_counts = _count_new_customer_loans(
        loans.withColumn("store", trim("store_name")), borrowers, as_of, days
    )
    return loan_counts.groupBy("store").agg(
        count("*").alias("customers"), F.sum("loans").alias("loans")
    )


def customer_cohort_activity(borrowers: DataFrame, loans: DataFrame) -> DataFrame:
    """Aggregate customers and originated loans by monthly sign-up cohort, from the sign-up month onward."""
    cohorts = borrowers.select(
        "client_id", month_of("created_at").alias("cohort")
    ).dropna(subset=["cohort"])
    cohort_sizes = cohorts.groupBy("cohort").agg(count("*").alias("cohort_size"))
    return (
        loans.dropna(subset=["originated_at"])
        .groupBy("client_id", month_of("originated_at").alias("month"))
        .agg(count("*").alias("loans"), F.sum("amount").alias("amount"))
        .join(cohorts, "client_id")
        .filter(col("month") >= col("cohort"))
        .groupBy(
            "cohort", months_apart(col("cohort"), col("month")).alias("months_since")
        )
        .agg(
            count("*").alias("customers"),
            F.sum("loans").alias("loans"),
            money_total("amount").alias("amount"),
        )
        .join(cohort_sizes, "cohort")
        .select("cohort", "months_since", "cohort_size", "customers", "loans", "amount")
    )


def find_shared_contact_links(
    borrowers: DataFrame, max_clients_per_contact: int = 20
) -> DataFrame:
    """Return edges `(a, b)` from the lowest `client_id` sharing a phone or email to each other client sharing it.

    Phones are normalized to digits, and emails are trimmed and lowercased. A value shared by more than
    `max_clients_per_contact` clients is treated as a data-entry placeholder and produces no edges. One client
    over the limit is enough to detect this, so the rest are dropped before aggregation.
    """
    contacts = borrowers.select(
        "client_id",
        posexplode(
            array(regexp_replace("phone", "[^0-9]", ""), lower(trim("email")))
        ).alias("kind", "contact"),
    ).filter(col("contact") != "")
    return (
        top_n_per_key(
            contacts,
            ["kind", "contact"],
            "client_id",
            max_clients_per_contact + 1,
            rank="holder",
        )
        .groupBy("kind", "contact")
        .agg(collect_list("client_id").alias("holders"))
        .filter(size("holders").between(2, max_clients_per_contact))
        .select(array_min("holders").alias("a"), explode("holders").alias("b"))
        .filter(col("a") != col("b"))
    )


def borrower_identity_groups(
    borrowers: DataFrame, max_clients_per_contact: int = 20
) -> DataFrame:
    """Map each customer record to the same person's earliest record and total record count.

    Records belong to the same person if they are in the same connected component of `find_shared_contact_links`.
    """
    components = connected_components(
        find_shared_contact_links(borrowers, max_clients_per_contact)
    )
    components = components.withColumnRenamed("node", "client_id")
    sign_up_order = struct(col("created_at").isNull(), "created_at", "client_id")
    groups = (
        components.join(borrowers, "client_id")
        .groupBy("component")
        .agg(
            min_by("client_id", sign_up_order).alias("first_client_id"),
            count("*").alias("group_size"),
        )
    )
    return borrowers.join(
        lookup_join(components, groups, ["component"]), "client_id", "left"
    ).select(
        "client_id",
        coalesce("first_client_id", "client_id").alias("first_client_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
    )


def monthly_first_time_customers(
    borrowers: DataFrame, as_of: date, months: int = 3
) -> DataFrame:
    """Count sign-ups in each of the last `months` full months, split into first-time and existing customers."""
    resolved_borrowers = borrower_identity_groups(borrowers).join(
        borrowers, "client_id"
    )
    is_first = col("client_id") == col("first_client_id")
    count_exprs = {
        "sign_ups": count("client_id"),
        "first_time": count_if(is_first),
        "known": count_if(~is_first),
    }
    return aggregate_by_month(
        resolved_borrowers, "created_at", as_of, months, **count_exprs
    )


def run_new_customers(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Count customers who signed up in the last 90 days."""
    return new_customers(load(spark, data_dir, "borrowers"), as_of)


def run_monthly_new_customers(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Count sign-ups in each of the last three full months."""
    return monthly_new_customers(load(spark, data_dir, "borrowers"), as_of)


def run_new_customer_store_loans(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Count loans at the purchased-lead and organic stores for customers who signed up in the last 90 days."""
    return new_customer_store_loans(
        load(spark, data_dir, "loans"), load(spark, data_dir, "borrowers"), as_of
    )


def run_new_customers_by_store(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Count customers who signed up in the last 90 days, once per store where they applied."""
    return new_customers_by_store(
        load(spark, data_dir, "loans"), load(spark, data_dir, "borrowers"), as_of
    )


def run_customer_cohort_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report repeat borrowing by sign-up month and months since sign-up."""
    return customer_cohort_activity(
        load(spark, data_dir, "borrowers"), load(spark, data_dir, "loans")
    )


def run_borrower_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve customer records into identities using shared phones and emails."""
    return borrower_identity_groups(load(spark, data_dir, "borrowers"))


def run_monthly_first_time_customers(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Count first-time customers among the sign-ups in each of the last three full months."""
    return monthly_first_time_customers(load(spark, data_dir, "borrowers"), as_of)
