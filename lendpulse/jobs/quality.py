"""Check the dashboard's inputs for data quality issues that silently distort its metrics."""

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    lit,
    struct,
    to_json,
    when,
    xxhash64,
)

from lendpulse.functions.json_values import LOSSLESS_JSON_OPTIONS
from lendpulse.functions.numbers import sum_or_zero
from lendpulse.functions.text import is_blank
from lendpulse.operators.joins import is_small, lookup_join
from lendpulse.operators.rows import union_by_name
from lendpulse.session import materialize, resolve_output_folder
from lendpulse.sources.named import Sources
from lendpulse.sources.schemas import EVENT_TIME_COLUMNS, KPI_RELATIONS, schema_of
from lendpulse.sources.tables import Table

# Relations without a unique key, where redelivery creates duplicates.
_RELATIONS_ALLOWING_DUPLICATES = ("calls", "agent_stats", "loan_history", "payments")

# The parent relation and join key for each child relation.
_FOREIGN_KEYS = {
    "loans": ("borrowers", "client_id"),
    "loan_history": ("loans", "loan_id"),
    "payments": ("loans", "loan_id"),
}


def _build_rules(relation: str) -> dict[str, Column]:
    """Build a relation's rules as expressions that count the violations among the `copies` of a distinct row."""
    copies, rules = col("copies"), {}
    if relation in EVENT_TIME_COLUMNS:
        rules["missing_time"] = when(col(EVENT_TIME_COLUMNS[relation]).isNull(), copies)
    if relation in _RELATIONS_ALLOWING_DUPLICATES:
        rules["repeated_row"] = copies - 1
    if relation in _FOREIGN_KEYS:
        rules["unknown_parent"] = when(col("is_orphan"), copies)
    if "status" in schema_of(relation).names:
        rules["blank_status"] = when(is_blank("status"), copies)
    return rules


def _flag_matching_keys(df: DataFrame, keys_df: DataFrame, flag_col: str) -> DataFrame:
    """Add `flag_col` to flag rows whose key is in `keys_df`, a usually small, single column of distinct values."""
    (join_key,) = keys_df.columns
    keys_df = materialize(keys_df).withColumn(flag_col, lit(True))
    flagged_df = (
        df.join(broadcast(keys_df), join_key, "left")
        if is_small(keys_df)
        else lookup_join(materialize(df), keys_df, [join_key])
    )
    return flagged_df.withColumn(flag_col, col(flag_col).isNotNull())


def find_rule_violations(tables: Mapping[str, DataFrame], relation: str) -> DataFrame:
    """Return `(relation, rule, failed_rows, row)` for each distinct row and violated rule, with the row as JSON.

    Orphans are detected from the foreign key alone, and potential duplicates from a row hash. Only candidate rows
    are then compared on all columns.
    """
    columns = schema_of(relation).names
    hashed_df = df = tables[relation].select(
        *columns, xxhash64(*columns).alias("row_hash"), lit(1).alias("copies")
    )
    candidate_filters = [
        failure_count > 0 for failure_count in _build_rules(relation).values()
    ]
    flag_columns = []
    if relation in _RELATIONS_ALLOWING_DUPLICATES:
        df = _flag_matching_keys(
            df,
            hashed_df.groupBy("row_hash").count().filter("count > 1").drop("count"),
            "may_repeat",
        )
        candidate_filters.append(col("may_repeat"))
    if relation in _FOREIGN_KEYS:
        parent, join_key = _FOREIGN_KEYS[relation]
        df = _flag_matching_keys(
            df,
            hashed_df.select(join_key)
            .distinct()
            .join(tables[parent], join_key, "left_anti"),
            "is_orphan",
        )
        df = df.withColumn("is_orphan", col("is_orphan") | col(join_key).isNull())
        flag_columns = ["is_orphan"]
    df = (
        df.filter(reduce(or_, candidate_filters))
        .groupBy(*columns, *flag_columns)
        .agg(count("*").alias("copies"))
    )
    failure_counts = [
        failure_count.alias(rule)
        for rule, failure_count in _build_rules(relation).items()
    ]
    row_json = to_json(struct(*columns), LOSSLESS_JSON_OPTIONS)
    return (
        df.unpivot(columns, failure_counts, "rule", "failed_rows")
        .filter(col("failed_rows") > 0)
        .select(
            lit(relation).alias("relation"),
            "rule",
            "failed_rows",
            row_json.alias("row"),
        )
    )


def check_sources(sources: Sources, quarantine: Table) -> DataFrame:
    """Overwrite `quarantine` with all rule violations, and return failure counts per relation and rule."""
    tables = {
        name: sources[source].read(name)
        for source, names in KPI_RELATIONS.items()
        for name in names
    }
    quarantine.overwrite(
        union_by_name(find_rule_violations(tables, relation) for relation in tables)
    )
    row_count_dfs = (
        df.agg(
            lit(relation).alias("relation"), count("*").alias("total_rows")
        ).withColumn("rule", explode(lit([*_build_rules(relation)])))
        for relation, df in tables.items()
    )
    return (
        union_by_name([quarantine.read(), *row_count_dfs])
        .groupBy("relation", "rule")
        .agg(
            sum_or_zero("failed_rows").alias("failed_rows"),
            F.max("total_rows").alias("total_rows"),
        )
    )


def run_source_quality_report(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Quarantine invalid rows from the six dashboard relations, and return failure counts per rule."""
    quarantine = Table(
        spark,
        resolve_output_folder(spark, output, "quarantine"),
        partition_by="relation",
    )
    return check_sources(Sources.in_folder(spark, folder), quarantine)
