"""Scoring jobs: validate logged requests and score them with the production model.

The registry is a folder holding ``model_runs`` and ``stage_events``
Parquet datasets (as written by the training job); the production model of
a name is resolved from it when the job starts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom import preset
from riskloom.operators import scoring
from riskloom.session import scratch_path
from riskloom.plans.validation import score_requests as logged_requests


def read_registry(spark: SparkSession, registry_dir: str) -> tuple[DataFrame, DataFrame]:
    """``(model_runs, stage_events)`` of a registry folder."""
    return spark.read.parquet(f"{registry_dir}/model_runs"), spark.read.parquet(f"{registry_dir}/stage_events")


def score_requests(
    spark: SparkSession,
    requests: DataFrame,
    registry_dir: str,
    model_name: str,
    out_dir: str | None = None,
    scored_at: dt.datetime | None = None,
) -> tuple[DataFrame, DataFrame, scoring.ServingModel]:
    """Quarantine rejected requests and score the accepted ones; returns (predictions, accepted, model).

    Fails with :class:`~riskloom.operators.scoring.NoProductionModel` when
    the name has no model in Production. Predictions, quarantined requests and
    the decision on every request are written under ``out_dir``.
    """
    out_dir = out_dir or scratch_path(spark, "scoring")
    runs, events = read_registry(spark, registry_dir)
    serving = scoring.resolve_production_model(spark, events, runs, model_name)
    when = scored_at or dt.datetime.now(dt.timezone.utc)
    scoring.decided_requests(requests).dropDuplicates(["request_id"]).write.parquet(f"{out_dir}/decisions")
    decided = spark.read.parquet(f"{out_dir}/decisions")
    scoring.rejected_requests(decided).write.parquet(f"{out_dir}/quarantine")
    preds = scoring.score_records(scoring.accepted_records(decided), serving, when)
    preds.write.parquet(f"{out_dir}/predictions")
    written = spark.read.parquet(f"{out_dir}/predictions")
    accepted = decided.where("accepted").select(
        "request_id", F.col("n_records").alias("total"), F.lit(serving.version).alias("model_version"),
        F.lit(preset.USAGE_NOTICE).alias("notice"), F.lit(when).cast("timestamp").alias("scored_at"),
    )
    return written, accepted, serving


def score_request_batches(spark: SparkSession, root: str, registry_dir: str, model_name: str) -> DataFrame:
    """Predictions of every record of every accepted logged request of ``root``."""
    preds, _, _ = score_requests(spark, logged_requests(spark, root), registry_dir, model_name)
    return preds


def batch_response_envelope(spark: SparkSession, root: str, registry_dir: str, model_name: str) -> DataFrame:
    """One response per accepted logged request: count, version, ordered results, notice, time."""
    preds, accepted, _ = score_requests(spark, logged_requests(spark, root), registry_dir, model_name)
    return scoring.batch_envelope(preds, accepted)
