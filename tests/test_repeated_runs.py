"""Jobs that run again in the same store, and edge cases of single rows and files."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.ml.classification import DecisionTreeClassificationModel
from pyspark.sql import functions as F

from riskloom import preset
from riskloom.models import families
from riskloom.models.data import latest_year, prepare_year
from riskloom.operators import profile
from riskloom.plans import streams, survey
from riskloom.session import scratch_path
from riskloom.sources.tables import read_csv_survey
from riskloom.streaming import jobs


def test_quarantine_keeps_files_of_earlier_runs(spark, sf0001):
    raw = survey.raw_survey(spark, sf0001)
    # Files whose names carry no year: all their eligible rows go into quarantine.
    yearless = lambda name: raw.union(raw.withColumn("source_file", F.lit(name)))
    first, second = yearless("first_rev.csv"), yearless("second_rev.csv")
    out = scratch_path(spark, "test-quarantine")
    sizes = []
    for part in (first, second, second):
        survey.run_preprocess(part, out)
        sizes.append(dict(map(tuple, survey.quarantined_rows(spark, out).groupBy("source_file").count().collect())))
    assert sizes[0]["first_rev.csv"] == sizes[1]["first_rev.csv"] == sizes[1]["second_rev.csv"] > 0
    assert sizes[1] == sizes[2]


def test_times_do_not_depend_on_the_local_zone(spark, sf0001, monkeypatch):
    import time

    def result():
        rows = streams.prediction_drift_stream(spark, sf0001).select("window_start", "model_version", "n_predictions")
        return sorted(map(str, rows.selectExpr("string(window_start)", "model_version", "n_predictions").collect()))

    here = result()
    monkeypatch.setenv("TZ", "America/La_Paz")
    time.tzset()
    try:
        assert result() == here
        moment = dt.datetime(2024, 5, 1, 12, tzinfo=dt.timezone.utc)
        assert spark.range(1).select(F.lit(moment).cast("timestamp").cast("string")).first()[0] == "2024-05-01 12:00:00"
    finally:
        monkeypatch.undo()
        time.tzset()


def test_class_percentage_at_a_tie(spark):
    rows = spark.createDataFrame([(2020, 0 if i < 23 else 1) for i in range(80)], "survey_year int, label int")
    assert {r.label: r.pct for r in profile.class_distribution(rows).collect()} == {0: 28.8, 1: 71.2, 2: 0.0}


def test_csv_files_with_different_column_orders(spark):
    out = scratch_path(spark, "test-csv")
    columns = ["imc_m", "hs05_0096", "hs05_0097"]
    for name, order in (("a", columns), ("b", columns[::-1])):
        spark.createDataFrame([("25", "160", "80")], columns).select(order).write.option("header", True).csv(f"{out}/{name}")
    rows = read_csv_survey(spark, [f"{out}/a", f"{out}/b"]).select(columns).collect()
    assert [tuple(r) for r in rows] == [("25", "160", "80")] * 2


def test_half_written_batch_is_left_out_and_written_anew(spark):
    out = scratch_path(spark, "test-batches")
    batch = spark.range(10)
    # What an attempt that stopped before its end leaves: some rows and no marker.
    batch.where("id < 4").write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(
        f"{out}/batch_id=0/attempt=stopped"
    )
    for _ in range(2):
        jobs.write_batch(batch, out, 0)
    jobs.write_batch(batch, out, 1)
    assert spark.read.parquet(out).count() == 24
    assert {tuple(r) for r in jobs.read_batches(spark, out).groupBy("batch_id").count().collect()} == {(0, 10), (1, 10)}


def test_tree_splits_hold_enough_rows_and_fits_repeat(spark, sf001):
    features = survey.clean_features(spark, sf001).checkpoint()
    year = latest_year(features)
    trees = []
    for rows in (features, features.repartition(5)):
        data = prepare_year(rows, year)
        model = families.fit_tree(data, 8)
        path = scratch_path(spark, "test-tree")
        tree = next(s for s in model.stages if isinstance(s, DecisionTreeClassificationModel))
        tree.write().save(path)
        nodes = spark.read.parquet(f"{path}/data")
        splits = nodes.where("leftChild >= 0")
        assert splits.count() > 3
        assert splits.agg(F.min("rawCount")).first()[0] >= preset.TREE_MIN_SPLIT
        trees.append(tree.toDebugString.split("\n", 1)[1])
        data.release()
    assert trees[0] == trees[1]
