"""Segment agents into working styles by clustering on productivity and mean talk time."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, get, lit

from lendpulse.plans.agents import (
    get_logged_in_intervals,
    productivity,
    time_total_aggregates,
)
from lendpulse.session import materialize
from lendpulse.sources.named import load
from lendpulse.vocabulary import DEFAULT_VOCABULARY, Vocabulary


def compute_agent_metrics(
    agent_stats: DataFrame,
    calls: DataFrame,
    vocabulary: Vocabulary = DEFAULT_VOCABULARY,
) -> DataFrame:
    """Return `(agent, productivity, mean_talk_seconds)` across all dates, for agents with both metrics."""
    time_totals = (
        get_logged_in_intervals(agent_stats, vocabulary)
        .groupBy("agent")
        .agg(*time_total_aggregates())
    )
    talk_times = (
        calls.filter(col("talk_seconds") > 0)
        .groupBy(col("peer_account").alias("agent"))
        .agg(avg("talk_seconds").alias("mean_talk_seconds"))
    )
    return time_totals.join(talk_times, "agent").select(
        "agent", productivity().alias("productivity"), "mean_talk_seconds"
    )


def segment_agents(
    metrics: DataFrame, n_segments: int = 4, n_init: int = 4
) -> DataFrame:
    """Add a `segment` column to the output of `compute_agent_metrics`, numbered by ascending productivity.

    Both metrics are scaled to unit variance. K-means can converge to a poor local optimum, so the lowest-cost model
    of `n_init` runs is used. If all agents have identical metrics, they form a single segment.
    """
    metrics = materialize(metrics)
    feature_cols = ["productivity", "mean_talk_seconds"]
    if metrics.select(*feature_cols).distinct().count() < 2:
        return metrics.withColumn("segment", lit(0))
    points = VectorAssembler(inputCols=feature_cols, outputCol="point").transform(
        metrics
    )
    scaled = (
        StandardScaler(inputCol="point", outputCol="features", withMean=True)
        .fit(points)
        .transform(points)
    )
    models = [KMeans(k=n_segments, seed=seed).fit(scaled) for seed in range(n_init)]
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    centers = [tuple(center) for center in best_model.clusterCenters()]
    segment_ids = lit([sorted(centers).index(center) for center in centers])
    return best_model.transform(scaled).select(
        *metrics.columns, get(segment_ids, "prediction").alias("segment")
    )


def run_agent_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster agents into four segments by productivity and call length."""
    return segment_agents(
        compute_agent_metrics(
            load(spark, folder, "agent_stats"), load(spark, folder, "calls")
        )
    )
