"""Streaming jobs run over a folder of tables: start, run to the end of the input, read the result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom import preset
from riskloom.session import scratch_path, ship_package
from riskloom.streaming import jobs


def _table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def _baseline(spark: SparkSession, root: str, base_year: int) -> tuple[float, float]:
    rows = (
        spark.read.parquet(_table_path(root, "baselines"))
        .where(F.col("survey_year") == base_year)
        .select("bmi_mean", "share2")
        .collect()
    )
    if not rows:
        raise ValueError(f"no baseline for survey year {base_year}")
    return float(rows[0]["bmi_mean"]), float(rows[0]["share2"])


def prediction_drift_stream(spark: SparkSession, root: str, base_year: int = preset.DRIFT_BASE_YEAR,
                            out_dir: str | None = None) -> DataFrame:
    """Daily drift of served predictions, computed as a checkpointed stream over the log.

    Days are final once their five days for late rows are over; a row later than that corrects its
    day. Once the input is exhausted, the days still open are reported too. Run again with the same
    ``out_dir``, the stream goes on with the files it has not seen.
    """
    run = jobs.StreamRun(out_dir or scratch_path(spark, "prediction-drift-stream"))
    base = _baseline(spark, root, base_year)
    log_path = _table_path(root, "prediction_log")
    jobs.start_prediction_drift(spark, log_path, *base, run).awaitTermination()
    days = jobs.prediction_drift_days(spark, run, *base)
    return jobs.daily_prediction_drift(spark.read.parquet(log_path), *base) if days is None else days


def validation_rejects_by_hour(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Hourly accepted and rejected requests by reason, kept up to date by a checkpointed stream."""
    ship_package(spark)
    run = jobs.StreamRun(out_dir or scratch_path(spark, "validation-stream"))
    query = jobs.start_hourly_validation(spark, _table_path(root, "score_requests"), run)
    query.awaitTermination()
    return jobs.latest_per_key(spark, run.sink, ["window_start"])


def _scored(spark: SparkSession, root: str, registry_dir: str, model_name: str, out_dir: str | None) -> jobs.StreamRun:
    ship_package(spark)
    run = jobs.StreamRun(out_dir or scratch_path(spark, "scoring-stream"))
    jobs.start_request_scoring(spark, _table_path(root, "score_requests"), registry_dir, model_name, run).awaitTermination()
    return run


def score_request_stream(spark: SparkSession, root: str, registry_dir: str, model_name: str,
                         out_dir: str | None = None) -> DataFrame:
    """Predictions of the scoring-request stream, each micro-batch with the then-current production model."""
    run = _scored(spark, root, registry_dir, model_name, out_dir)
    return jobs.read_batches(spark, run.sink).drop("batch_id", *preset.FEATURES)


def prediction_log_from_scores(spark: SparkSession, root: str, registry_dir: str, model_name: str,
                               out_dir: str | None = None) -> DataFrame:
    """The log of every prediction that the scoring-request stream served, with its validated inputs.

    The log is stored under ``out_dir``; run again with the same folder, the stream goes on and adds to it.
    """
    run = _scored(spark, root, registry_dir, model_name, out_dir)
    return jobs.read_batches(spark, f"{run.out_dir}/log").drop("batch_id")
