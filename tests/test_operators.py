"""Boundary and rule tests of the operators on small rows built here."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from riskloom import preset
from riskloom.functions import survey_year_from_path
from riskloom.operators import metrics, prepare, registry, survey

RAW_COLS = ["record_id", "source_file", *preset.RAW_MEASURES]


def raw_rows(spark, rows):
    """Raw survey rows: (record_id, source_file, imc, weight, height, waist, anemia, area, altitude, pregnant, stratum)."""
    return spark.createDataFrame(rows, ", ".join(f"{c} {'bigint' if c == 'record_id' else 'string'}" for c in RAW_COLS))


def base_row(i, **cells):
    row = {"imc_m": "25.0", "hs05_0095": "60.0", "hs05_0096": "155.0", "hs05_0097": "85", "tip_anemia_m": None,
           "area": "1", "altitud": "1000", "hs06_0121": None, "estrato": "301"}
    row.update(cells)
    return (i, "hhs_women_2020.csv", *[row[c] for c in preset.RAW_MEASURES])


def derived(spark, **cells):
    out = survey.derive_features(raw_rows(spark, [base_row(1, **cells)])).collect()
    return out[0] if out else None


@pytest.mark.parametrize("waist,label", [("-1", None), ("80", 0), ("80.1", 1), ("88", 1), ("88.1", 2),
                                         ("999", 2), ("999.9", None), (None, None)])
def test_label_bins(spark, waist, label):
    assert derived(spark, hs05_0097=waist)["label"] == label


@pytest.mark.parametrize("alt,zone", [("-1", None), ("0", 1), ("500", 1), ("501", 2), ("2500", 2), ("2501", 3),
                                      ("9999", 3), (None, None)])
def test_zone_bins(spark, alt, zone):
    assert derived(spark, altitud=alt)["zone"] == zone


def test_flags_and_rounding(spark):
    assert derived(spark, altitud="2499")["high_altitude"] == 0
    assert derived(spark, altitud="2500")["high_altitude"] == 1
    for cell, expect in [(None, 0), ("1", 0), ("2", 1), ("4", 1)]:
        assert derived(spark, tip_anemia_m=cell)["anemia"] == expect
    for cell, expect in [(None, 0), ("1", 1), ("2", 0)]:
        assert derived(spark, area=cell)["urban"] == expect
        assert derived(spark, hs06_0121=cell)["pregnant"] == expect
    for cell, expect in [("100", 1), ("199", 1), ("904", 9), (None, None)]:
        assert derived(spark, estrato=cell)["region"] == expect
    assert derived(spark, hs05_0095="62.25")["weight_kg"] == 62.2
    assert derived(spark, hs05_0095="62.75")["weight_kg"] == 62.8
    assert derived(spark, imc_m=None) is None


def test_cell_parsing(spark):
    # Stray texts and missing tokens as they come in the delivered files (made up here).
    cells = [" 29.1", "NA", "N/A", "NaN", "nan", "NULL", "", "   ", "?", "--", "kg", "n.a.", "62,5", "1e2", "-3.5"]
    rows = [base_row(i, imc_m=c) for i, c in enumerate(cells)]
    out = {r["record_id"]: r for r in survey.parse_raw_survey(raw_rows(spark, rows)).collect()}
    values = [out[i]["imc_m"] for i in range(len(cells))]
    assert values == [29.1] + [None] * 12 + [100.0, -3.5]
    bad = [out[i]["bad_cells"] for i in range(len(cells))]
    assert bad == [0] * 8 + [1] * 5 + [0, 0]


@pytest.mark.parametrize("name,year", [("hhs_women_2019.csv", 2019), ("landing/2019/HHS_WOMEN_2019.CSV", 2019),
                                       ("hhs_women_2019_rev.csv", None), ("a/b.c/x_2021", 2021),
                                       ("survey_20190.csv", None), ("2018.csv", 2018)])
def test_year_from_file_name(spark, name, year):
    row = spark.createDataFrame([(name,)], "f string").select(survey_year_from_path(F.col("f")).alias("y")).collect()
    assert row[0]["y"] == year


def test_quarantine_incomplete_and_dedup(spark):
    rows = [
        base_row(10), base_row(10), base_row(11),  # an exact repeat and an equal record
        base_row(12, estrato=None), base_row(13, altitud="99999", hs05_0097="999.9"),
        base_row(14, hs05_0095=None), base_row(15, imc_m=None),
        (16, "hhs_women_rev.csv", *base_row(16)[2:]),
    ]
    raw = raw_rows(spark, rows)
    q = {r["record_id"]: r["reasons"] for r in survey.quarantine_rows(raw).collect()}
    assert q == {12: ["region"], 13: ["zone", "label"], 16: ["year"]}
    clean = survey.clean_feature_table(raw).collect()
    assert [r["row_id"] for r in clean] == [10]
    audit = {r["survey_year"]: r for r in survey.survey_row_audit(raw).collect()}
    a = audit[2020]
    assert (a["rows_read"], a["eligible"], a["quarantined"], a["incomplete"], a["duplicates"], a["kept"]) == (7, 6, 2, 1, 2, 1)
    assert audit[None]["kept"] == 0
    groups = survey.duplicate_feature_groups(raw).collect()
    assert [(g["row_id"], g["n_rows"], g["n_records"], g["record_ids"]) for g in groups] == [(10, 3, 2, [10, 11])]


METRIC_ROWS = [
    (0, 0.7, 0.2, 0.1, 0), (0, 0.6, 0.3, 0.1, 0), (0, 0.4, 0.4, 0.2, 0), (0, 0.3, 0.5, 0.2, 1),
    (1, 0.2, 0.5, 0.3, 1), (1, 0.2, 0.3, 0.5, 2), (2, 0.1, 0.2, 0.7, 2), (2, 0.1, 0.4, 0.5, 2),
]


@pytest.fixture
def scored(spark):
    rows = [("r1", i, lab, [p0, p1, p2], pred) for i, (lab, p0, p1, p2, pred) in enumerate(METRIC_ROWS)]
    return spark.createDataFrame(rows, "run_id string, row_id bigint, label int, probability array<double>, prediction int")


def test_metrics_case(scored):
    report = metrics.metrics_report(scored).collect()[0]
    assert report["accuracy"] == 0.75
    assert (report["f1_class0"], report["f1_class1"], report["f1_class2"]) == (0.8571, 0.5, 0.8)
    assert report["f1_macro"] == 0.719
    assert report["f1_weighted"] == 0.7536
    assert report["auc_macro"] == 0.875
    auc = metrics.auc_ovr(scored).collect()[0]
    assert auc["auc_class0"] == 1.0
    assert math.isclose(auc["auc_class1"], 2 / 3)
    assert math.isclose(auc["auc_class2"], 23 / 24)
    approx = metrics.approx_auc_ovr(scored).collect()[0]
    for k in range(3):
        assert abs(approx[f"auc_class{k}"] - auc[f"auc_class{k}"]) <= 0.005


def test_auc_needs_both_classes(spark):
    rows = [("r", 0, [0.9, 0.05, 0.05], 0), ("r", 0, [0.8, 0.1, 0.1], 0), ("r", 2, [0.1, 0.1, 0.8], 2)]
    df = spark.createDataFrame(rows, "run_id string, label int, probability array<double>, prediction int")
    auc = metrics.auc_ovr(df).collect()[0]
    assert auc["auc_class1"] is None and auc["auc_macro"] is None
    f1 = {r["class"]: r for r in metrics.f1_from_confusion(metrics.confusion_matrix(df)).collect()}
    assert set(f1) == {0, 2}


def test_auc_exact_against_pairs(spark):
    import random

    rnd = random.Random(7)
    rows = []
    for i in range(300):
        p = [round(rnd.random(), 2) for _ in range(3)]
        rows.append(("r", rnd.randrange(3), p, 0))
    df = spark.createDataFrame(rows, "run_id string, label int, probability array<double>, prediction int")
    got = metrics.auc_ovr(df, buckets=8).collect()[0]
    for k in range(3):
        pos = [r[2][k] for r in rows if r[1] == k]
        neg = [r[2][k] for r in rows if r[1] != k]
        u = sum(1.0 if a > b else 0.5 if a == b else 0.0 for a in pos for b in neg)
        assert math.isclose(got[f"auc_class{k}"], u / (len(pos) * len(neg)), rel_tol=1e-12)


def registry_tables(spark, champion_f1, challenger_f1, force=False):
    events = [(1, "m_X", 1, "run_new", "None", dt.datetime(2024, 1, 1))]
    runs = [("run_new", 2024, challenger_f1)]
    if champion_f1 != "none":
        events += [(2, "m_X", 2, "run_old", "None", dt.datetime(2024, 1, 2)),
                   (3, "m_X", 2, "run_old", "Production", dt.datetime(2024, 1, 3))]
        runs.append(("run_old", 2023, champion_f1))
    ev = spark.createDataFrame(events, "event_seq bigint, model_name string, version int, run_id string, stage string, event_ts timestamp")
    rn = spark.createDataFrame(runs, "run_id string, survey_year int, f1_macro double").select(
        "*", *[F.lit(None).cast("double").alias(m) for m in registry.METRICS if m != "f1_macro"],
        F.lit("F").alias("family"), F.array().cast("array<string>").alias("features"))
    rq = spark.createDataFrame([(1, "m_X", 2024, force, dt.datetime(2025, 1, 1))],
                               "request_id bigint, model_name string, survey_year int, force boolean, requested_at timestamp")
    return rq, ev, rn


VALID = {"IMC": 28.5, "Peso": 65.0, "Talla": 155.0, "Anemia": 0, "AreaUrbana": 1, "AltitudAlta": 1,
         "Embarazada": 0, "Departamento": 2, "ZonaGeografica": 3}
LOW_RISK = {"IMC": 20.0, "Peso": 50.0, "Talla": 158.0, "Anemia": 0, "AreaUrbana": 1, "AltitudAlta": 0,
            "Embarazada": 0, "Departamento": 7, "ZonaGeografica": 1}


def requests_frame(spark, bodies):
    import json

    rows = []
    for i, (endpoint, body) in enumerate(bodies):
        text = body if isinstance(body, str) else json.dumps(body)
        rows.append((i, 1, endpoint, dt.datetime(2025, 1, 1), text))
    return spark.createDataFrame(rows, "request_id bigint, client_id bigint, endpoint string, received_at timestamp, payload string")


def test_split_is_exact_and_partition_independent(spark):
    rows = [(i * 7 + 3, 2020 + i % 2, i % 3) for i in range(1000)]
    df = spark.createDataFrame(rows, "row_id bigint, survey_year int, label int")
    a = prepare.stratified_split(df).select("row_id", "split")
    b = prepare.stratified_split(df.repartition(13)).select("row_id", "split")
    assert sorted(a.collect()) == sorted(b.collect())
    counts = a.join(df, "row_id").groupBy("survey_year", "label", "split").count().collect()
    by = {}
    for r in counts:
        by.setdefault((r["survey_year"], r["label"]), {})[r["split"]] = r["count"]
    for (year, label), c in by.items():
        n = sum(c.values())
        h = math.ceil(3 * n / 10)
        assert (c["train"], c["validation"], c["test"]) == (n - h, h // 2, h - h // 2)


def test_class_weights_case(spark):
    df = spark.createDataFrame([(2020, k) for k in [0, 0, 0, 0, 1, 1, 2, 2]], "survey_year int, label int")
    w = {r["label"]: round(r["weight"], 4) for r in prepare.class_weights(df).collect()}
    assert w == {0: 0.6667, 1: 1.3333, 2: 1.3333}


def test_approx_auc_falls_back_to_exact_when_scores_crowd(spark):
    # Scores made up for the test: all inside one histogram bin, so the histogram alone would count every pair half.
    rows = [("crowded", i % 2, [0.5 + i * 1e-7, 0.5 - i * 1e-7, 0.0], 0) for i in range(40)]
    rows += [("spread", i % 3, [((i * 37) % 100) / 100.0, ((i * 53) % 100) / 100.0, ((i * 71) % 100) / 100.0], 0)
             for i in range(90)]
    df = spark.createDataFrame(rows, "run_id string, label int, probability array<double>, prediction int")
    exact = {r["run_id"]: r for r in metrics.auc_ovr(df).collect()}
    approx = {r["run_id"]: r for r in metrics.approx_auc_ovr(df).collect()}
    assert set(approx) == {"crowded", "spread"}
    for run in approx:
        for k in range(3):
            a, e = approx[run][f"auc_class{k}"], exact[run][f"auc_class{k}"]
            assert (a is None) == (e is None)
            if e is not None:
                assert abs(a - e) <= 0.005
