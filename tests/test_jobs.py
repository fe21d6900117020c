"""Job-level tests: streams against batch, model round trips, scoring, odd input."""

from __future__ import annotations

import datetime as dt
import functools
import os
import tempfile

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import Window
from pyspark.sql import functions as F

from riskloom import preset
from riskloom.models import families
from riskloom.models.data import latest_year, prepare_year
from riskloom.operators import scoring
from riskloom.plans import  streams, survey, training
from riskloom.session import ship_package
from riskloom.streaming import jobs
from tests.support import assert_same_rows


# Means are sums of doubles in task order; rounded to 4 places they may differ by one unit.
ROUNDED = 1.01e-4


def split_into_files(spark, path, order, n_files):
    """Copy a table into ``n_files`` Parquet files of consecutive rows in ``order`` (one per micro-batch)."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    df = spark.read.parquet(path).orderBy(order)
    rows = df.count()
    ranked = df.withColumn("_i", F.row_number().over(Window.orderBy(order)))
    size = -(-rows // n_files)
    parts = []
    for i in range(n_files):
        part = os.path.join(folder, f"part-{i:03d}")
        ranked.where((F.col("_i") > i * size) & (F.col("_i") <= (i + 1) * size)).drop("_i").coalesce(1) \
            .write.parquet(part)
        parts.append(part)
    return parts


def feed(parts, upto, folder):
    """Make the first ``upto`` parts visible in ``folder`` (hard links keep the source untouched)."""
    os.makedirs(folder, exist_ok=True)
    for i, part in enumerate(parts[:upto]):
        for name in os.listdir(part):
            if name.endswith(".parquet"):
                target = os.path.join(folder, f"{i:03d}-{name}")
                if not os.path.exists(target):
                    os.link(os.path.join(part, name), target)


def test_prediction_drift_stream_equals_batch(spark, sf001):
    got = streams.prediction_drift_stream(spark, sf001)
    base = spark.read.parquet(f"{sf001}/baselines.parquet").where("survey_year = 2024").collect()[0]
    want = jobs.daily_prediction_drift(spark.read.parquet(f"{sf001}/prediction_log.parquet"), base["bmi_mean"], base["share2"])
    assert_same_rows(got.select(*want.columns).collect(), want.collect(), want.columns, tol=ROUNDED)


def test_prediction_drift_stream_resumes_and_counts_very_late_rows(spark, sf001):
    log = f"{sf001}/prediction_log.parquet"
    parts = split_into_files(spark, log, "logged_at", 4)
    src = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/log"
    run = jobs.StreamRun(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    base = spark.read.parquet(f"{sf001}/baselines.parquet").where("survey_year = 2024").select("bmi_mean", "share2").first()

    def go_on():
        jobs.start_prediction_drift(spark, src, *base, run, max_files_per_trigger=1).awaitTermination()
        return jobs.prediction_drift_days(spark, run, *base)

    feed(parts, 2, src)
    go_on()
    closed = jobs.latest_per_key(spark, run.sink, ["window_start", "model_version"])
    first = closed.orderBy("window_start").first()
    feed(parts, 4, src)
    whole = spark.read.parquet(log)
    want = jobs.daily_prediction_drift(whole, *base)
    assert_same_rows(go_on().select(want.columns).collect(), want.collect(), want.columns, tol=ROUNDED)

    # Made up for the test: a prediction of the first day that reaches the log long after it closed, twice.
    same_day = (F.col("scored_at") >= F.lit(first["window_start"])) & (F.col("model_version") == first["model_version"])
    late = whole.where(same_day).orderBy("scored_at").limit(1).withColumn("prediction_id", F.lit(-1).cast("bigint"))
    late.union(late).coalesce(1).write.parquet(f"{src}-late")
    feed([*parts, f"{src}-late"], 5, src)
    want = jobs.daily_prediction_drift(whole.union(late), *base)
    got = go_on()
    assert_same_rows(got.select(want.columns).collect(), want.collect(), want.columns, tol=ROUNDED)
    again = got.where((F.col("window_start") == F.lit(first["window_start"])) & (F.col("model_version") == first["model_version"]))
    assert again.first()["n_predictions"] == first["n_predictions"] + 1


@pytest.fixture(scope="module")
def year_data(spark, sf001):
    ship_package(spark)
    features = survey.clean_features(spark, sf001)
    data = prepare_year(features, latest_year(features))
    yield data
    data.release()


def test_model_invariants_and_round_trip(spark, year_data):
    from pyspark.ml import PipelineModel

    test = year_data.part("test")
    models = {
        "DecisionTree": families.fit_tree(year_data, 4),
        "RandomForest": families.fit_forest(year_data, 20, 6),
        "GradientBoosting": families.boosted_trees(year_data, 10, [0.1])[0],
        "NaiveBayes": families.fit_naive_bayes(year_data),
    }
    for name, model in models.items():
        scored = families.predict(model, test)
        sums = scored.select(F.max(F.abs(F.col("p0") + F.col("p1") + F.col("p2") - 1)).alias("m")).collect()[0]["m"]
        assert sums < 1e-6, name
        assert families.macro_f1(scored) > 0.5, name
        path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/model"
        model.write().overwrite().save(path)
        again = families.predict(PipelineModel.load(path), test)
        joined = scored.alias("a").join(again.alias("b"), "row_id")
        diff = joined.select(F.max(F.greatest(*[F.abs(F.col(f"a.p{k}") - F.col(f"b.p{k}")) for k in range(3)]))).collect()[0][0]
        assert diff <= 1e-12, name
        assert joined.where(F.col("a.prediction") != F.col("b.prediction")).count() == 0, name


def test_split_sizes_and_train_statistics(year_data):
    counts = {r["split"]: r["count"] for r in year_data.rows.groupBy("split").count().collect()}
    assert sum(counts.values()) == year_data.n_rows
    assert counts["train"] > counts["validation"] > 0 and counts["test"] > 0
    assert set(year_data.weights) <= set(preset.CLASSES)


def test_odd_audit_laws(spark):
    from tests.conftest import data_dir

    root = data_dir("odd")
    audit = survey.survey_row_audit(spark, root).collect()
    for a in audit:
        assert a["eligible"] == a["quarantined"] + a["incomplete"] + a["duplicates"] + a["kept"]
    kept = {a["survey_year"]: a["kept"] for a in audit if a["survey_year"] is not None}
    clean = {r["survey_year"]: r["count"] for r in survey.clean_features(spark, root).groupBy("survey_year").count().collect()}
    assert {y: n for y, n in kept.items() if n} == clean


def test_csv_survey_round_trip(spark, sf001):
    from riskloom.operators import survey as survey_ops
    from riskloom.sources import read_csv_survey

    raw = spark.read.parquet(f"{sf001}/survey_responses.parquet")
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    years = [r["y"] for r in survey_ops.parse_raw_survey(raw).select(F.col("survey_year").alias("y")).distinct().collect()
             if r["y"] is not None][:2]
    for y in years:
        part = survey_ops.parse_raw_survey(raw).where(F.col("survey_year") == y).select("record_id").join(raw, "record_id")
        part.select(*preset.RAW_MEASURES).coalesce(1).write.option("header", True).csv(f"{folder}/hhs_women_{y}")
    files = []
    for y in years:
        d = f"{folder}/hhs_women_{y}"
        name = next(n for n in os.listdir(d) if n.endswith(".csv"))
        target = f"{folder}/hhs_women_{y}.csv"
        os.link(os.path.join(d, name), target)
        files.append(target)
    from_csv = survey_ops.clean_feature_table(read_csv_survey(spark, files)).drop("row_id")
    from_parquet = survey_ops.clean_feature_table(raw).where(F.col("survey_year").isin(years)).drop("row_id")
    assert from_csv.exceptAll(from_parquet).count() == 0 and from_parquet.exceptAll(from_csv).count() == 0


def test_rewriting_one_year_keeps_the_others(spark, sf001):
    from riskloom.plans.survey import raw_survey, run_preprocess

    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    raw = raw_survey(spark, sf001)
    first = run_preprocess(raw, out).features
    counts = {r["survey_year"]: r["count"] for r in first.groupBy("survey_year").count().collect()}
    year = max(counts)
    only = raw.where(F.lower(F.col("source_file")).endswith(f"_{year}.csv"))
    again = run_preprocess(only, out).features
    after = {r["survey_year"]: r["count"] for r in again.groupBy("survey_year").count().collect()}
    assert set(after) == set(counts)
    assert all(after[y] == counts[y] for y in counts if y != year)
    assert 0 < after[year] <= counts[year]


def test_null_cell_count_is_zero(spark, sf001):
    rows = survey.null_cell_count(spark, sf001).collect()
    assert rows and all(r["null_cells"] == 0 for r in rows)


def test_saved_models_predict_like_trained_ones(spark, sf0001, monkeypatch):
    names, written = ["MLP", "NaiveBayes"], []
    train, write = training.train_all, PipelineModel.write
    monkeypatch.setattr(training, "train_all", lambda *a: train(*a, names=names))
    monkeypatch.setattr(PipelineModel, "write", lambda model: written.append(model) or write(model))
    rows = training.model_roundtrip_check(spark, sf0001).collect()
    n = len({r.row_id for r in rows})
    assert n and sorted({(r.family, r.row_id) for r in rows}) == sorted((r.family, r.row_id) for r in rows)
    assert {f: sum(r.family == f for r in rows) for f in names} == dict.fromkeys(names, n)
    assert all(r.prediction_trained == r.prediction_reloaded == r.prediction_scored and r.max_prob_gap <= 1e-9 for r in rows)
    assert len(written) == len(names), "the registered models are the ones to reload"
