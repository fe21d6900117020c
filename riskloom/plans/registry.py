"""Registry jobs over ``model_runs``, ``stage_events`` and ``promotion_requests``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators import registry
from riskloom.session import scratch_path
from riskloom.sources import read_table
from riskloom.sources.tables import path_exists


def _tables(spark: SparkSession, root: str, store: str | None = None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Requests, stage events and runs of ``root``; the events go on in the folder ``store``."""
    events = read_table(spark, root, "stage_events")
    if store is not None and path_exists(spark, f"{store}/stage_events"):
        events = events.unionByName(spark.read.parquet(f"{store}/stage_events"), allowMissingColumns=True)
    return (
        read_table(spark, root, "promotion_requests"),
        events,
        read_table(spark, root, "model_runs"),
    )


def current_stage(spark: SparkSession, root: str) -> DataFrame:
    """Current stage of every registered model version."""
    return registry.current_stage(read_table(spark, root, "stage_events"))


def current_champion(spark: SparkSession, root: str) -> DataFrame:
    """The production version of every model name with its run's metrics."""
    _, events, runs = _tables(spark, root)
    return registry.current_champion(events, runs)


def find_challenger(spark: SparkSession, root: str) -> DataFrame:
    """The newest unpromoted version trained on the requested year, per promotion request."""
    return registry.find_challenger(*_tables(spark, root))


def compare_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Challenger and champion metrics side by side, per promotion request."""
    return registry.compare_metrics(*_tables(spark, root))


def promotion_gate(spark: SparkSession, root: str) -> DataFrame:
    """Whether each request's challenger should replace the champion, and why."""
    return registry.promotion_gate(*_tables(spark, root))


def leaderboard(spark: SparkSession, root: str) -> DataFrame:
    """Families of each experiment and year ranked by test macro F1."""
    return registry.leaderboard(read_table(spark, root, "model_runs"))


def best_model(spark: SparkSession, root: str) -> DataFrame:
    """The best run of each experiment and survey year."""
    return registry.best_model(read_table(spark, root, "model_runs"))
