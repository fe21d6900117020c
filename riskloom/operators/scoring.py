"""Scoring of validated requests with a saved model, and the per-request envelope.

Parsing, validation, feature typing, model inference and formatting are one
narrow stage per request; records never leave the executor that parsed
their request, and the envelope regroups them by ``request_id`` only.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom import preset
from riskloom.functions import round_half_even
from riskloom.operators import registry
from riskloom.operators.validation import (
    parse_requests,
    request_decisions,
    typed_values,
)


class NoProductionModel(RuntimeError):
    """Raised when a model name has no version in Production."""


@dataclass
class ServingModel:
    """A loaded production model and the version string served with its predictions."""

    model: PipelineModel
    version: str
    run_id: str


def resolve_production_model(spark: SparkSession, events: DataFrame, runs: DataFrame, model_name: str) -> ServingModel:
    """Load the Production model of ``model_name`` from the registry tables.

    Registry read errors propagate; only a name without a Production version
    raises :class:`NoProductionModel`.
    """
    champ = registry.current_champion(events.where(F.col("model_name") == model_name), runs)
    rows = champ.join(runs.select("run_id", "model_path"), "run_id", "left").select(
        "version", "run_id", "family", "model_path"
    ).collect()
    if not rows or rows[0]["model_path"] is None:
        raise NoProductionModel(f"no model in Production for {model_name!r}")
    row = rows[0]
    model = PipelineModel.read().session(spark).load(row["model_path"])
    return ServingModel(model=model, version=f"v{row['version']}_{row['family']}", run_id=row["run_id"])


def label_text(code: Column) -> Column:
    """Text of a risk class code."""
    pairs = []
    for k, text in preset.LABEL_TEXTS.items():
        pairs += [F.lit(k), F.lit(text)]
    return F.try_element_at(F.create_map(*pairs), code)


def decided_requests(requests: DataFrame) -> DataFrame:
    """Requests with their decision and, if accepted, the ``values`` of their records.

    Bodies are parsed here once; what follows needs only these narrow rows.
    """
    decided = request_decisions(parse_requests(requests))
    return decided.withColumn("values", F.when(F.col("accepted"), F.col("values"))).drop("records")


def accepted_records(decided: DataFrame) -> DataFrame:
    """Typed records of accepted requests: ``request_id``, ``position``, ``total`` and the features."""
    records = decided.where("accepted").select(
        "request_id", F.col("n_records").alias("total"), F.posexplode("values").alias("position", "v")
    )
    return records.select(
        "request_id", F.col("position").cast("int").alias("position"), "total", *typed_values(F.col("v"))
    ).drop("valid", "errors")


def score_records(
    records: DataFrame, serving: ServingModel, scored_at: _dt.datetime | None = None, inputs: bool = False
) -> DataFrame:
    """Predictions of typed records in the served response format, with the ``inputs`` they were made from if asked."""
    scored = serving.model.transform(records)
    when = F.current_timestamp() if scored_at is None else F.lit(scored_at).cast("timestamp")
    return scored.select(
        "request_id",
        "position",
        F.col("total").cast("int").alias("total"),
        F.col("prediction").cast("int").alias("prediction"),
        label_text(F.col("prediction")).alias("label_text"),
        round_half_even(F.col("p0"), 4).alias("p_none"),
        round_half_even(F.col("p1"), 4).alias("p_mild"),
        round_half_even(F.col("p2"), 4).alias("p_high"),
        F.lit(serving.version).alias("model_version"),
        F.lit(preset.USAGE_NOTICE).alias("notice"),
        when.alias("scored_at"),
        *(preset.FEATURES if inputs else []),
    )


def prediction_log(scored: DataFrame, logged_at: _dt.datetime) -> DataFrame:
    """Log rows of served predictions, from the result of :func:`score_records` with its inputs.

    ``prediction_id`` is a 64-bit hash of the request and the record's position in it, so a replay gives the same ids.
    """
    codes = [f for f, kind in ((x[1], x[2]) for x in preset.SCORING_FIELDS) if kind == "integer"]
    return scored.select(
        "request_id",
        "position",
        F.xxhash64("request_id", "position").alias("prediction_id"),
        "model_version",
        "scored_at",
        F.lit(logged_at).cast("timestamp").alias("logged_at"),
        *[F.col(f).cast("int" if f in codes else "double").alias(f) for f in preset.FEATURES],
        F.col("prediction").alias("predicted_class"),
        F.struct(F.col("p_none").alias("none"), F.col("p_mild").alias("mild"), F.col("p_high").alias("high")).alias("probabilities"),
    )


def rejected_requests(decided: DataFrame) -> DataFrame:
    """Rejected requests with their reason, for quarantine."""
    return decided.where(~F.col("accepted")).drop("values")


def batch_envelope(predictions: DataFrame, accepted: DataFrame | None = None) -> DataFrame:
    """One response per accepted request with its results ordered by position.

    ``accepted`` (request_id, total, model_version, notice, scored_at) lets
    empty batches, which have no prediction rows, still get an envelope.
    """
    result = F.struct("position", "prediction", "label_text", "p_none", "p_mild", "p_high")
    grouped = predictions.groupBy("request_id").agg(
        F.max("total").alias("total"),
        F.max("model_version").alias("model_version"),
        F.max("notice").alias("notice"),
        F.max("scored_at").alias("scored_at"),
        F.sort_array(F.collect_list(result)).alias("results"),
    )
    if accepted is not None:
        empty = accepted.join(grouped.select("request_id"), "request_id", "left_anti").select(
            "request_id", F.col("total").cast("int"), "model_version", "notice", "scored_at",
            F.array().cast(grouped.schema["results"].dataType).alias("results"),
        )
        grouped = grouped.unionByName(empty)
    return grouped.select("request_id", F.col("total").cast("int").alias("total"), "model_version", "notice",
                          "scored_at", "results")
