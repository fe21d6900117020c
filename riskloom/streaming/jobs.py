"""Structured Streaming jobs over the prediction log and scoring requests.

Each stream keeps its progress in a checkpoint folder, so a restarted query resumes
without loss or double counting, and writes each micro-batch once into its own
folder. Streams of requests drop repeated keys with ``dropDuplicatesWithinWatermark``,
whose state is bounded by the watermark; the drift stream keeps its rows by day instead,
so that a day can be corrected at any time.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskloom import preset
from riskloom.functions import round_half_even, safe_ratio
from riskloom.operators import scoring
from riskloom.operators.validation import parse_requests, request_decisions

PREDICTION_LATENESS = dt.timedelta(days=5, hours=1)  # rows are expected in the log within five days of scoring
REQUEST_LATENESS = "4 days"  # requests arrive at most three days late


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.getFileStatus(hpath).isFile())


def read_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A table's Parquet files as a stream, in stored order, with the table's schema.

    A table stored as a single file is streamed from its folder, filtered to
    that file's name.
    """
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_file(spark, path):
        folder, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def _drift_columns(n: Column, bmi_avg: Column, n2: Column, base_bmi: float, base_share2: float,
                   bmi_threshold: float, share_threshold: float) -> list[Column]:
    share2 = safe_ratio(n2, n)
    rel = F.abs(bmi_avg - F.lit(base_bmi)) / F.lit(base_bmi)
    change = F.abs(share2 - F.lit(base_share2))
    return [
        n.cast("bigint").alias("n_predictions"),
        round_half_even(bmi_avg, 4).alias("bmi_mean"),
        round_half_even(F.lit(100.0) * F.abs(bmi_avg - F.lit(base_bmi)) / F.lit(base_bmi), 2).alias("bmi_change_pct"),
        F.coalesce(rel > F.lit(bmi_threshold), F.lit(False)).alias("bmi_alert"),
        round_half_even(share2, 4).alias("share2"),
        round_half_even(change, 4).alias("share2_change"),
        F.coalesce(change > F.lit(share_threshold), F.lit(False)).alias("share2_alert"),
    ]


def daily_prediction_drift(log: DataFrame, base_bmi: float, base_share2: float,
                           bmi_threshold: float = preset.BMI_DRIFT_THRESHOLD,
                           share_threshold: float = preset.SHARE2_DRIFT_THRESHOLD) -> DataFrame:
    """Per UTC day of ``scored_at`` and model version: drift of served predictions; a repeated ``prediction_id`` counts once."""
    agg = log.dropDuplicates(["prediction_id"]).groupBy(F.window("scored_at", "1 day").alias("w"), "model_version").agg(
        F.count(F.lit(1)).alias("n"), F.avg("bmi").alias("bmi_avg"),
        F.count_if(F.col("predicted_class") == 2).alias("n2"),
    )
    return agg.select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "model_version",
        *_drift_columns(F.col("n"), F.col("bmi_avg"), F.col("n2"), base_bmi, base_share2,
                        bmi_threshold, share_threshold),
    )


@dataclass
class StreamRun:
    """Where a stream keeps its output and checkpoint."""

    out_dir: str

    @property
    def checkpoint(self) -> str:
        return f"{self.out_dir}/checkpoint"

    @property
    def sink(self) -> str:
        return f"{self.out_dir}/output"


def start_prediction_drift(spark: SparkSession, log_path: str, base_bmi: float, base_share2: float,
                           run: StreamRun, available_now: bool = True,
                           max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the daily drift stream.

    Each micro-batch keeps the few columns it needs of its rows, by day of scoring. A day is
    written to ``run.sink`` once ``PREDICTION_LATENESS`` has passed after it, and again whenever
    a later row reaches it, so no row is ever too late. Only the days at hand are read again.
    :func:`prediction_drift_days` gives the latest result of every day.
    """

    def process(batch: DataFrame, batch_id: int) -> None:
        day = F.floor(F.unix_seconds("scored_at") / 86400).cast("int").alias("day")
        rows = batch.select("prediction_id", "scored_at", "model_version", "bmi", "predicted_class", day)
        write_batch(rows, f"{run.out_dir}/rows", batch_id, ["day"])
        written = read_batches(spark, f"{run.out_dir}/rows")
        if written is None:  # nothing but empty batches yet
            return
        latest = written.where(F.col("batch_id") == batch_id).groupBy("day").agg(F.max("scored_at").alias("latest"))
        write_batch(latest, f"{run.out_dir}/days", batch_id)
        days = _closed_days(spark, run, batch_id)
        if days:
            known = written.where(F.col("day").isin(days) & (F.col("batch_id") <= batch_id))
            write_batch(daily_prediction_drift(known, base_bmi, base_share2), run.sink, batch_id)

    writer = read_stream(spark, log_path, max_files_per_trigger).writeStream.foreachBatch(process)
    writer = writer.option("checkpointLocation", run.checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _closed_days(spark: SparkSession, run: StreamRun, batch_id: int) -> list[int]:
    """Days that this micro-batch closes, and those closed before that it has rows of."""
    found = read_batches(spark, f"{run.out_dir}/days").where(F.col("batch_id") <= batch_id)
    seen = [(r["batch_id"], r["day"], r["latest"].timestamp()) for r in found.collect()]
    before = max((at for batch, _, at in seen if batch < batch_id), default=float("-inf"))
    now = max((at for *_, at in seen), default=float("-inf"))
    touched = {day for batch, day, _ in seen if batch == batch_id}
    closes = lambda day: (day + 1) * 86400 + PREDICTION_LATENESS.total_seconds()
    return sorted({day for _, day, _ in seen if closes(day) <= now and (closes(day) > before or day in touched)})


def prediction_drift_days(spark: SparkSession, run: StreamRun, base_bmi: float, base_share2: float) -> DataFrame | None:
    """Latest result of every day the stream has seen, the days still open included; null before its first row."""
    rows = read_batches(spark, f"{run.out_dir}/rows")
    if rows is None:
        return None
    key = ["window_start", "model_version"]
    if read_batches(spark, run.sink) is None:
        return daily_prediction_drift(rows, base_bmi, base_share2)
    closed = latest_per_key(spark, run.sink, key)
    last = closed.agg(F.max(F.unix_seconds("window_start"))).first()[0] // 86400
    # Days close in order, so the open ones follow the last closed one; earlier days without a result were late.
    opened = daily_prediction_drift(rows.where(F.col("day") > last), base_bmi, base_share2)
    return closed.select(opened.columns).unionByName(opened)


def hourly_validation(requests: DataFrame, lateness: str = REQUEST_LATENESS) -> DataFrame:
    """Per UTC hour of ``received_at``: requests, accepted ones by count and records, rejections by reason."""
    # Repeats are found among the decisions, so request bodies are never shuffled.
    decided = request_decisions(parse_requests(requests)).select(
        "request_id", "received_at", "accepted", "reason", "n_records"
    )
    unique = decided.withWatermark("received_at", lateness).dropDuplicatesWithinWatermark(["request_id"]) \
        if requests.isStreaming else decided.dropDuplicates(["request_id"])
    agg = unique.groupBy(F.window("received_at", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.count_if("accepted").alias("n_accepted"),
        F.count_if(F.col("reason") == "malformed").alias("n_malformed"),
        F.count_if(F.col("reason") == "too_many").alias("n_too_many"),
        F.count_if(F.col("reason") == "invalid_record").alias("n_invalid_record"),
        F.coalesce(F.sum(F.when(F.col("accepted"), F.col("n_records"))), F.lit(0)).cast("bigint").alias("n_records_accepted"),
    )
    return agg.select(F.col("w.start").alias("window_start"), "n_requests", "n_accepted", "n_malformed",
                      "n_too_many", "n_invalid_record", "n_records_accepted")


def _complete(spark: SparkSession, pattern: str) -> list[str]:
    """Folders matching ``pattern`` whose write finished."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{pattern}/_SUCCESS")
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    return [f.getPath().getParent().toString() for f in found or []]


def write_batch(df: DataFrame, path: str, batch_id: int, partition_by: Sequence[str] = ()) -> None:
    """Write this micro-batch once, into a new folder for each attempt.

    A batch replayed after a restart writes nothing if an attempt finished. One that
    stopped half-way stays where it is, and :func:`read_batches` leaves it out, so
    each batch's rows count exactly once and nothing is deleted.
    """
    folder = f"{path}/batch_id={batch_id}"
    if not _complete(df.sparkSession, f"{folder}/attempt=*"):
        df.write.partitionBy(*partition_by).parquet(f"{folder}/attempt={uuid.uuid4().hex}")


def read_batches(spark: SparkSession, path: str) -> DataFrame | None:
    """Rows of all finished micro-batches under ``path``, with their ``batch_id``; null if there is none."""
    folders = _complete(spark, f"{path}/batch_id=*/attempt=*")
    if not folders:
        return None
    return spark.read.option("basePath", path).parquet(*folders).drop("attempt")


def start_hourly_validation(spark: SparkSession, requests_path: str, run: StreamRun, available_now: bool = True,
                            max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the hourly validation stream in update mode; every micro-batch's updated hours are kept."""
    stream = hourly_validation(read_stream(spark, requests_path, max_files_per_trigger))
    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(lambda df, batch_id: write_batch(df, run.sink, batch_id))
        .option("checkpointLocation", run.checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def latest_per_key(spark: SparkSession, sink: str, key: list[str]) -> DataFrame:
    """Current value of every key in an update-mode sink: its row from the latest micro-batch."""
    rows = read_batches(spark, sink)
    cols = [c for c in rows.columns if c != "batch_id"]
    latest = rows.groupBy(*key).agg(F.max_by(F.struct(*[c for c in cols if c not in key]), "batch_id").alias("v"))
    return latest.select(*key, "v.*")


def start_request_scoring(spark: SparkSession, requests_path: str, registry_dir: str, model_name: str,
                          run: StreamRun, available_now: bool = True,
                          max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Score requests as they arrive, with the model in Production when each micro-batch starts.

    Re-delivered requests are dropped within the watermark; every micro-batch
    writes its predictions and quarantined requests once (see :func:`write_batch`).
    The prediction log is made from the predictions as written, so both agree after any restart.
    """
    from riskloom.plans.scoring import read_registry

    def process(batch: DataFrame, batch_id: int) -> None:
        runs, events = read_registry(spark, registry_dir)
        serving = scoring.resolve_production_model(spark, events, runs, model_name)
        batch = batch.persist()
        now = dt.datetime.now(dt.timezone.utc)
        write_batch(scoring.rejected_requests(batch), f"{run.out_dir}/quarantine", batch_id)
        preds = scoring.score_records(scoring.accepted_records(batch), serving, now, inputs=True)
        write_batch(preds, run.sink, batch_id)
        batch.unpersist()
        written = read_batches(spark, run.sink).where(F.col("batch_id") == batch_id).drop("batch_id")
        write_batch(scoring.prediction_log(written, dt.datetime.now(dt.timezone.utc)), f"{run.out_dir}/log", batch_id)

    source = read_stream(spark, requests_path, max_files_per_trigger)
    decided = scoring.decided_requests(source)
    unique = decided.withWatermark("received_at", REQUEST_LATENESS).dropDuplicatesWithinWatermark(["request_id"])
    writer = unique.writeStream.foreachBatch(process).option("checkpointLocation", run.checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()
