"""Model registry rules as queries over the ``model_runs`` and ``stage_events`` tables.

Stage changes are append-only events; the current stage of a version is the
stage of its latest event. Every rule runs for all model names at once:
lookups are aggregations to one row per key followed by equi-joins, never
pairs of rows within a name.
"""

from __future__ import annotations

import datetime as _dt

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom import preset
from riskloom.functions import round_half_even
from riskloom.session import checkpoint_root, ship_package

METRICS = ["accuracy", "f1_macro", "f1_weighted", "auc_macro", "f1_class0", "f1_class1", "f1_class2"]
GATE_METRICS = ["f1_macro", "f1_class1", "auc_macro", "accuracy"]


def current_stage(events: DataFrame) -> DataFrame:
    """Current stage of every (model_name, version); exact repeats of events count once."""
    return events.groupBy("model_name", "version").agg(
        F.min_by("run_id", "event_seq").alias("run_id"),
        F.max_by("stage", "event_seq").alias("stage"),
        F.max_by("event_ts", "event_seq").alias("since"),
        F.min("event_ts").alias("registered_at"),
    )


def current_champion(events: DataFrame, runs: DataFrame) -> DataFrame:
    """Highest Production version of every name, with its run's year, family, features and metrics."""
    prod = current_stage(events).where(F.col("stage") == preset.STAGE_PRODUCTION)
    champ = prod.groupBy("model_name").agg(
        F.max("version").alias("version"), F.max_by("run_id", "version").alias("run_id")
    )
    run_cols = runs.select("run_id", "survey_year", "family", "features", *METRICS)
    return champ.join(run_cols, "run_id", "left").select(
        "model_name", "version", "run_id", "survey_year", "family", "features", *METRICS
    )


def find_challenger(requests: DataFrame, events: DataFrame, runs: DataFrame) -> DataFrame:
    """Newest None or Staging version of each request's model trained on the requested year."""
    open_versions = current_stage(events).where(
        F.col("stage").isin(preset.STAGE_NONE, preset.STAGE_STAGING)
    )
    run_cols = runs.select("run_id", "survey_year", *GATE_METRICS)
    candidates = open_versions.join(run_cols, "run_id")
    best = candidates.groupBy("model_name", "survey_year").agg(
        F.max_by(F.struct("version", "run_id", *GATE_METRICS), "version").alias("c")
    )
    joined = requests.join(best, ["model_name", "survey_year"], "left")
    return joined.select(
        "request_id",
        "model_name",
        "survey_year",
        F.col("c.version").alias("version"),
        F.col("c.run_id").alias("run_id"),
        *[F.col(f"c.{m}").alias(m) for m in GATE_METRICS],
    )


def compare_metrics(requests: DataFrame, events: DataFrame, runs: DataFrame) -> DataFrame:
    """Challenger and champion values of the four gate metrics for each request with a challenger."""
    challengers = find_challenger(requests, events, runs).where(F.col("version").isNotNull())
    champ = current_champion(events, runs).select(
        "model_name", F.lit(True).alias("has_champion"), *[F.col(m).alias(f"prod_{m}") for m in GATE_METRICS]
    )
    joined = challengers.join(champ, "model_name", "left")
    entries = F.array(
        *[
            F.struct(
                F.lit(m).alias("metric"),
                F.lit(i + 1).alias("metric_no"),
                F.coalesce(F.col(m), F.lit(0.0)).alias("new_value"),
                F.when(F.col("has_champion"), F.coalesce(F.col(f"prod_{m}"), F.lit(0.0))).alias("prod_value"),
            )
            for i, m in enumerate(GATE_METRICS)
        ]
    )
    long = joined.select("request_id", F.inline(entries))
    diff = F.col("new_value") - F.col("prod_value")
    return long.select(
        "request_id",
        "metric",
        F.col("metric_no").cast("int").alias("metric_no"),
        "new_value",
        "prod_value",
        diff.alias("diff"),
        F.when(diff.isNotNull(), F.when(diff > 0, F.lit("up")).otherwise(F.lit("down"))).alias("direction"),
    )


def gate_reason(f1: Column, champion_f1: Column, has_champion: Column, has_challenger: Column,
                floor: float = preset.F1_FLOOR, tolerance: float = preset.F1_TOLERANCE) -> Column:
    """Reason of the promotion rule that applies first."""
    return (
        F.when(~has_challenger, F.lit("no candidate"))
        .when(f1 < F.lit(floor), F.lit("below floor"))
        .when(~has_champion, F.lit("first version"))
        .when(f1 < champion_f1 - F.lit(tolerance), F.lit("regression"))
        .when(f1 >= champion_f1, F.lit("improved"))
        .otherwise(F.lit("tolerated"))
    )


def promotion_gate(requests: DataFrame, events: DataFrame, runs: DataFrame,
                   floor: float = preset.F1_FLOOR, tolerance: float = preset.F1_TOLERANCE) -> DataFrame:
    """Whether each request's challenger should replace the champion, and why; no request applied."""
    challengers = find_challenger(requests, events, runs)
    champ = current_champion(events, runs).select(
        "model_name", F.col("version").alias("champion_version"), F.col("f1_macro").alias("champ_f1_raw")
    )
    joined = challengers.join(requests.select("request_id", "force"), "request_id").join(champ, "model_name", "left")
    has_challenger = F.col("version").isNotNull()
    has_champion = F.col("champion_version").isNotNull()
    f1 = F.when(has_challenger, F.coalesce(F.col("f1_macro"), F.lit(0.0)))
    champ_f1 = F.when(has_champion, F.coalesce(F.col("champ_f1_raw"), F.lit(0.0)))
    reason = gate_reason(F.coalesce(f1, F.lit(0.0)), F.coalesce(champ_f1, F.lit(0.0)), has_champion, has_challenger,
                         floor, tolerance)
    passes = reason.isin("first version", "improved", "tolerated")
    promoted = has_challenger & (passes | F.col("force"))
    return joined.select(
        "request_id",
        "model_name",
        "survey_year",
        F.col("version").alias("challenger_version"),
        "champion_version",
        f1.alias("f1"),
        champ_f1.alias("champion_f1"),
        reason.alias("reason"),
        promoted.alias("promoted"),
    )


_DECISION_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("model_name", T.StringType()),
        T.StructField("survey_year", T.IntegerType()),
        T.StructField("challenger_version", T.IntegerType()),
        T.StructField("champion_version", T.IntegerType()),
        T.StructField("f1", T.DoubleType()),
        T.StructField("champion_f1", T.DoubleType()),
        T.StructField("reason", T.StringType()),
        T.StructField("promoted", T.BooleanType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("ev_champion_run", T.StringType()),
        T.StructField("ev_challenger_run", T.StringType()),
    ]
)


def _gate_python(f1: float, champion_f1: float | None, floor: float, tolerance: float) -> str:
    if f1 < floor:
        return "below floor"
    if champion_f1 is None:
        return "first version"
    if f1 < champion_f1 - tolerance:
        return "regression"
    if f1 >= champion_f1:
        return "improved"
    return "tolerated"


def _fold_requests(floor: float, tolerance: float):
    """Per-name fold: apply the name's requests in order against its versions' stages."""

    def fold(requests: pd.DataFrame, versions: pd.DataFrame) -> pd.DataFrame:
        stage = {int(v): s for v, s in zip(versions["version"], versions["stage"])}
        run_of = {int(v): r for v, r in zip(versions["version"], versions["run_id"])}
        year_of = {int(v): y for v, y in zip(versions["version"], versions["run_year"])}
        f1_of = {int(v): f for v, f in zip(versions["version"], versions["f1_macro"])}
        out = []
        reqs = requests.sort_values(["requested_at", "request_id"], kind="mergesort")
        for req in reqs.itertuples(index=False):
            prod = [v for v, s in stage.items() if s == preset.STAGE_PRODUCTION]
            champion = max(prod) if prod else None
            open_v = [
                v
                for v, s in stage.items()
                if s in (preset.STAGE_NONE, preset.STAGE_STAGING)
                and year_of.get(v) is not None
                and not pd.isna(year_of.get(v))
                and int(year_of[v]) == int(req.survey_year)
            ]
            challenger = max(open_v) if open_v else None
            champ_f1 = None
            if champion is not None:
                raw = f1_of.get(champion)
                champ_f1 = 0.0 if raw is None or pd.isna(raw) else float(raw)
            if challenger is None:
                f1, reason, promoted = None, "no candidate", False
            else:
                raw = f1_of.get(challenger)
                f1 = 0.0 if raw is None or pd.isna(raw) else float(raw)
                reason = _gate_python(f1, champ_f1, floor, tolerance)
                promoted = reason in ("first version", "improved", "tolerated") or bool(req.force)
            ev_champ = ev_chal = None
            if promoted:
                if champion is not None:
                    stage[champion] = preset.STAGE_ARCHIVED
                    ev_champ = run_of[champion]
                stage[challenger] = preset.STAGE_PRODUCTION
                ev_chal = run_of[challenger]
            out.append(
                {
                    "request_id": req.request_id,
                    "model_name": req.model_name,
                    "survey_year": req.survey_year,
                    "challenger_version": challenger,
                    "champion_version": champion,
                    "f1": f1,
                    "champion_f1": champ_f1,
                    "reason": reason,
                    "promoted": promoted,
                    "requested_at": req.requested_at,
                    "ev_champion_run": ev_champ,
                    "ev_challenger_run": ev_chal,
                }
            )
        frame = pd.DataFrame(out, columns=[f.name for f in _DECISION_SCHEMA.fields])
        for c in ("challenger_version", "champion_version", "survey_year"):
            frame[c] = frame[c].astype("Int64")
        return frame

    return fold


def family_order(family: Column) -> Column:
    """Position of a family in training order; other names sort after."""
    expr = None
    for i, name in enumerate(preset.FAMILIES):
        expr = F.when(family == name, F.lit(i)) if expr is None else expr.when(family == name, F.lit(i))
    return expr.otherwise(F.lit(len(preset.FAMILIES)))


def _ranked_runs(runs: DataFrame) -> DataFrame:
    return runs.where((F.col("status") == "FINISHED") & F.col("f1_macro").isNotNull()).withColumn(
        "_f1r", round_half_even(F.col("f1_macro"), 4)
    ).withColumn("_fam", family_order(F.col("family")))


def leaderboard(runs: DataFrame) -> DataFrame:
    """Runs of each experiment and year ranked by rounded test macro F1, best marked."""
    ranked = _ranked_runs(runs)
    w = Window.partitionBy("experiment", "survey_year").orderBy(
        F.desc("_f1r"), "_fam", "family", "start_time", "run_id"
    )
    out = ranked.withColumn("rank", F.row_number().over(w).cast("int"))
    return out.select(
        "experiment", "survey_year", "run_id", "family", "f1_macro", "rank", (F.col("rank") == 1).alias("is_best")
    )


def best_model(runs: DataFrame) -> DataFrame:
    """The first run of each experiment and year in leaderboard order (one aggregation)."""
    ranked = _ranked_runs(runs)
    key = F.struct(-F.col("_f1r"), "_fam", "family", "start_time", "run_id")
    best = ranked.groupBy("experiment", "survey_year").agg(
        F.min_by(F.struct("run_id", "family", "f1_macro"), key).alias("b")
    )
    return best.select("experiment", "survey_year", "b.run_id", "b.family", "b.f1_macro")


def retirement_check(
    events: DataFrame,
    runs: DataFrame,
    latest_bmi_alert: Column | bool,
    fall_pct: float = preset.RETIRE_F1_FALL_PCT,
) -> DataFrame:
    """Champions to retire: macro F1 fell more than ``fall_pct`` percent, or BMI drift.

    The previous version is the one whose latest Production event is the last
    before the champion's latest Production event.
    """
    champ = current_champion(events, runs).select(
        "model_name", F.col("version").alias("champion_version"), F.col("f1_macro").alias("_f1")
    )
    prod_seq = (
        events.where(F.col("stage") == preset.STAGE_PRODUCTION)
        .groupBy("model_name", "version")
        .agg(F.max("event_seq").alias("prod_seq"))
    )
    first_run = current_stage(events).select("model_name", "version", "run_id")
    champ_seq = champ.join(
        prod_seq.select("model_name", F.col("version").alias("champion_version"), F.col("prod_seq").alias("champ_seq")),
        ["model_name", "champion_version"],
    )
    prev = (
        prod_seq.join(champ_seq.select("model_name", "champion_version", "champ_seq"), "model_name")
        .where((F.col("version") != F.col("champion_version")) & (F.col("prod_seq") < F.col("champ_seq")))
        .groupBy("model_name")
        .agg(F.max_by("version", "prod_seq").alias("previous_version"))
    )
    prev_f1 = (
        prev.join(first_run.withColumnRenamed("version", "previous_version"), ["model_name", "previous_version"])
        .join(runs.select("run_id", F.col("f1_macro").alias("_pf1")), "run_id", "left")
        .select("model_name", "_pf1")
    )
    out = champ.join(prev, "model_name", "left").join(prev_f1, "model_name", "left")
    f1 = F.coalesce(F.col("_f1"), F.lit(0.0))
    pf1 = F.when(F.col("previous_version").isNotNull(), F.coalesce(F.col("_pf1"), F.lit(0.0)))
    fall = F.when(pf1 != 0, F.lit(100.0) * (pf1 - f1) / pf1)
    drift = latest_bmi_alert if isinstance(latest_bmi_alert, Column) else F.lit(bool(latest_bmi_alert))
    return out.select(
        "model_name",
        F.col("champion_version").cast("int"),
        F.col("previous_version").cast("int"),
        f1.alias("f1"),
        pf1.alias("prev_f1"),
        fall.alias("f1_fall_pct"),
        drift.alias("drift_alert"),
        (F.coalesce(fall > F.lit(float(fall_pct)), F.lit(False)) | drift).alias("retire"),
    )
