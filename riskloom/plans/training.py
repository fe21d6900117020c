"""Training jobs: tune, fit and test each family on one survey year; train all and register.

Every job reads the raw survey table, builds the clean feature table with
Spark, and trains on one survey year (default: the latest one present).
Only statistics, model parameters and trial scores reach the driver.
"""

from __future__ import annotations

import datetime as dt
import functools
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom import preset
from riskloom.models import families, search
from riskloom.models.data import YearData, latest_year, prepare_year
from riskloom.models.mlp import train_mlp
from riskloom.operators import metrics, registry
from riskloom.operators.validation import validate_score_records
from riskloom.plans.survey import clean_features
from riskloom.session import scratch_path, ship_package
from riskloom.sources.tables import path_exists

PREDICTION_COLUMNS = ["row_id", "survey_year", "label", "p0", "p1", "p2", "prediction"]


def year_data(
    spark: SparkSession, root: str, year: int | None = None, seed: int = preset.SPLIT_SEED, features: DataFrame | None = None
) -> YearData:
    """Split training data of ``year`` (default the latest).

    ``features`` is a stored feature table; without it, one is built from the raw survey
    table of ``root`` and written once, as training reads it several times.
    """
    ship_package(spark)
    if features is None:
        features = clean_features(spark, root).checkpoint(eager=True)
    return prepare_year(features, latest_year(features) if year is None else year, seed)


def _test_predictions(model: PipelineModel, data: YearData) -> DataFrame:
    out = families.predict(model, data.part("test")).select(*PREDICTION_COLUMNS).checkpoint(eager=True)
    return out


def _trials_frame(spark: SparkSession, year: int, trials: list[dict], schema: str) -> DataFrame:
    names = [c.split()[0] for c in schema.split(",")]
    rows = [tuple([year] + [t[n] for n in names[1:]]) for t in trials]
    return spark.createDataFrame(rows, schema)


_TREE_TRIALS = "survey_year int, trial_no int, max_depth int, val_f1_macro double, chosen boolean"
_FOREST_TRIALS = "survey_year int, trial_no int, stage int, n_trees int, max_depth int, val_f1_macro double, chosen boolean"
_BOOST_TRIALS = "survey_year int, trial_no int, learning_rate double, val_f1_macro double, chosen boolean"
_NB_TRIALS = "survey_year int, trial_no int, var_smoothing double, val_f1_macro double, chosen boolean"


def tune_decision_tree(spark: SparkSession, root: str, year: int | None = None) -> DataFrame:
    """Depth search of the decision tree by validation macro F1."""
    data = year_data(spark, root, year)
    trials = search.tune_tree(data)
    data.release()
    return _trials_frame(spark, data.year, trials, _TREE_TRIALS)


def fit_decision_tree(spark: SparkSession, root: str, year: int | None = None) -> DataFrame:
    """Tuned decision tree on scaled features; predictions of the year's test rows."""
    data = year_data(spark, root, year)
    out = _test_predictions(_fit_tree(data)[0], data)
    data.release()
    return out


def tune_random_forest(spark: SparkSession, root: str, year: int | None = None) -> DataFrame:
    """Two-stage size and depth search of the random forest."""
    data = year_data(spark, root, year)
    trials = search.tune_forest(data)
    data.release()
    return _trials_frame(spark, data.year, trials, _FOREST_TRIALS)


def fit_random_forest(spark: SparkSession, root: str, year: int | None = None) -> DataFrame:
    """Tuned random forest on raw features; predictions of the year's test rows."""
    data = year_data(spark, root, year)
    n, d = search.forest_settings(search.tune_forest(data))
    out = _test_predictions(families.fit_forest(data, n, d), data)
    data.release()
    return out


def tune_gradient_boosting(spark: SparkSession, root: str, year: int | None = None) -> DataFrame:
    """Learning-rate search of the boosted family."""
    data = year_data(spark, root, year)
    trials = search.tune_boosting(data)
    data.release()
    return _trials_frame(spark, data.year, trials, _BOOST_TRIALS)


def fit_gradient_boosting(spark: SparkSession, root: str, year: int | None = None) -> DataFrame:
    """Tuned three-class boosting on raw features; predictions of the year's test rows."""
    data = year_data(spark, root, year)
    out = _test_predictions(_fit_boosting(data)[0], data)
    data.release()
    return out


def train_mlp_early_stopping(spark: SparkSession, root: str, year: int | None = None) -> DataFrame:
    """Epoch log of the network family: train and validation loss, best epoch marked."""
    data = year_data(spark, root, year)
    _, log, best = train_mlp(data)
    data.release()
    rows = [(data.year, e.epoch, e.train_loss, e.val_loss, e.epoch == best) for e in log]
    return spark.createDataFrame(rows, "survey_year int, epoch int, train_loss double, val_loss double, best boolean")


def tune_naive_bayes_year(spark: SparkSession, root: str, year: int | None = None) -> DataFrame:
    """Smoothing search of Gaussian naive Bayes on one survey year."""
    data = year_data(spark, root, year)
    trials = search.tune_naive_bayes(data)
    data.release()
    return _trials_frame(spark, data.year, trials, _NB_TRIALS)


# Each trainer takes the params that an earlier run logged, or searches for the best ones.


def _fit_tree(data: YearData, params: dict[str, str] | None = None):
    # A search cuts the tree of its largest depth, and so does the final model.
    grown = None if params else families.fit_tree(data, max(preset.TREE_DEPTHS), min_split=0)
    depth = int(params["max_depth"]) if params else search.chosen(search.tune_tree(data, grown=grown))["max_depth"]
    return families.fit_tree(data, depth, grown=grown), {
        "max_depth": str(depth), "min_samples_leaf": str(preset.TREE_MIN_LEAF),
        "min_samples_split": str(preset.TREE_MIN_SPLIT), "class_weight": "balanced"}


def _fit_forest(data: YearData, params: dict[str, str] | None = None):
    n, d = (int(params["n_estimators"]), int(params["max_depth"])) if params else search.forest_settings(search.tune_forest(data))
    return families.fit_forest(data, n, d), {
        "n_estimators": str(n), "max_depth": str(d), "min_samples_leaf": str(preset.FOREST_MIN_LEAF),
        "max_features": "sqrt", "class_weight": "balanced"}


def _fit_boosting(data: YearData, params: dict[str, str] | None = None):
    # A search has the first rounds of its best trial already.
    trial = {"learning_rate": float(params["learning_rate"]), "model": None} if params else search.chosen(search.tune_boosting(data))
    rate = trial["learning_rate"]
    return families.boosted_trees(data, preset.BOOST_ROUNDS, [rate], start=trial["model"])[0], {
        "n_estimators": str(preset.BOOST_ROUNDS), "learning_rate": str(rate), "max_depth": str(preset.BOOST_DEPTH),
        "subsample": str(preset.BOOST_SUBSAMPLE)}


def _fit_mlp(data: YearData, params: dict[str, str] | None = None):
    model, log, best = train_mlp(data)
    return model, {"hidden_layers": ",".join(str(h) for h in preset.MLP_HIDDEN), "epochs_run": str(len(log)),
                   "best_epoch": str(best), "class_weight": "balanced"}


def _fit_bayes(data: YearData, params: dict[str, str] | None = None):
    vs = float(params["var_smoothing"]) if params else search.chosen(search.tune_naive_bayes(data))["var_smoothing"]
    return families.fit_naive_bayes(data, vs), {"var_smoothing": repr(vs)}


FAMILY_TRAINERS = {
    "DecisionTree": _fit_tree,
    "RandomForest": _fit_forest,
    "GradientBoosting": _fit_boosting,
    "MLP": _fit_mlp,
    "NaiveBayes": _fit_bayes,
}


@dataclass
class TrainedFamily:
    """A tuned and fitted model, saved at ``path``, with its predictions of the year's test rows."""

    family: str
    run_id: str
    path: str
    model: PipelineModel
    params: dict[str, str]
    scored: DataFrame


def train_families(data: YearData, out_dir: str, names=preset.FAMILIES) -> list[TrainedFamily]:
    """Tune, fit, save and test the named families at the same time; returns them in training order.

    Each model is saved under ``models/<run_id>`` of ``out_dir``.
    """
    wanted = [f for f in preset.FAMILIES if f in names]

    def train(family: str) -> TrainedFamily:
        model, params = FAMILY_TRAINERS[family](data)
        run_id = uuid.uuid4().hex
        path = f"{out_dir}/models/{run_id}"
        with ThreadPoolExecutor(max_workers=1) as aside:
            saved = aside.submit(lambda: model.write().save(path))
            scored = _test_predictions(model, data)
            saved.result()
        return TrainedFamily(family, run_id, path, model, params, scored)

    with ThreadPoolExecutor(max_workers=len(wanted)) as pool:
        return list(pool.map(train, wanted))


_RUN_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("run_name", T.StringType()),
    T.StructField("experiment", T.StringType()),
    T.StructField("family", T.StringType()),
    T.StructField("survey_year", T.IntegerType()),
    T.StructField("dataset", T.StringType()),
    T.StructField("model_path", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("start_time", T.TimestampType()),
    T.StructField("features", T.ArrayType(T.StringType())),
    T.StructField("params", T.MapType(T.StringType(), T.StringType())),
])


def train_all(
    spark: SparkSession,
    root: str,
    year: int | None = None,
    out_dir: str | None = None,
    experiment: str = "riskloom",
    dataset: str | None = None,
    names=preset.FAMILIES,
    features: DataFrame | None = None,
) -> tuple[DataFrame, dict[str, PipelineModel], YearData, str]:
    """Train, test, log, save and register all five families for one survey year.

    Writes ``model_runs`` (one run per family with params, metrics, features,
    year, family and dataset), each model under ``models/<run_id>`` with its
    scaling, and ``stage_events`` (each model registered as the next version
    of ``<experiment>_<family>``, stage None) under ``out_dir``. Returns the
    ranked metrics, the models, the year's data and ``out_dir``.
    """
    out_dir = out_dir or scratch_path(spark, "training")
    data = year_data(spark, root, year, features=features)
    fitted = train_families(data, out_dir, names)
    result = register_years(spark, root, {data.year: fitted}, out_dir, experiment, dataset)
    return result, {t.family: t.model for t in fitted}, data, out_dir


def register_years(
    spark: SparkSession, root: str, trained: dict[int, list[TrainedFamily]], out_dir: str, experiment: str, dataset: str | None = None
) -> DataFrame:
    """Log and register the trained models of some survey years; returns their ranked metrics, see :func:`train_all`.

    A name's versions are numbered in the order of ``trained``.
    """
    now = dt.datetime.now(dt.timezone.utc)
    fitted = [(year, i, t) for i, (year, found) in enumerate(trained.items()) for t in found]
    # Versions are numbered by time, so the years' runs start one microsecond apart.
    runs = spark.createDataFrame(
        [(t.run_id, f"{t.family}_{year}", experiment, t.family, year, dataset or f"{root}#survey_year={year}",
          t.path, "FINISHED", now + dt.timedelta(microseconds=i), list(preset.FEATURES), t.params) for year, i, t in fitted],
        _RUN_SCHEMA,
    )
    scored = [t.scored.withColumns({"family": F.lit(t.family), "run_id": F.lit(t.run_id)}) for _, _, t in fitted]
    test = functools.reduce(DataFrame.unionByName, scored).withColumn("probability", F.array("p0", "p1", "p2"))
    # Many models have a few stored parts each; a task for each part would take longer to start than to run.
    test = test.coalesce(spark.sparkContext.defaultParallelism)
    report = metrics.metrics_report(test, by=["survey_year", "family", "run_id"]).checkpoint(eager=True)
    runs_logged = runs.join(report.drop("survey_year", "family", "n_rows"), "run_id")
    runs_logged.write.mode("append").parquet(f"{out_dir}/model_runs")
    events_path = f"{out_dir}/stage_events"
    if path_exists(spark, events_path):
        events = spark.read.parquet(events_path)
    else:
        events = spark.createDataFrame([], "event_seq bigint, model_name string, version int, run_id string, "
                                           "stage string, event_ts timestamp")
    new_events = registry.register_new_versions(spark.read.parquet(f"{out_dir}/model_runs"), events)
    new_events.withColumn("event_ts", F.lit(now)).write.mode("append").parquet(events_path)
    fam_no = registry.family_order(F.col("family"))
    ranked = report.withColumn(
        "rank", F.row_number().over(Window.partitionBy("survey_year").orderBy(F.desc("f1_macro"), fam_no)).cast("int")
    ).withColumn("is_best", F.col("rank") == 1)
    return ranked.select(
        "family", F.col("survey_year").cast("int"), "run_id", "accuracy", "f1_macro",
        "f1_weighted", "auc_macro", "f1_class0", "f1_class1", "f1_class2", "rank", "is_best",
    )


def train_all_families(spark: SparkSession, root: str, year: int | None = None) -> DataFrame:
    """Ranked test metrics of all five families trained on one survey year (runs logged and registered)."""
    result, _, data, _ = train_all(spark, root, year)
    out = result.checkpoint(eager=True)
    data.release()
    return out


def records_payload(rows: DataFrame) -> DataFrame:
    """Feature rows as single-record scoring request bodies."""
    record = F.struct(
        F.col("bmi").alias("IMC"), F.col("weight_kg").alias("Peso"), F.col("height_cm").alias("Talla"),
        F.col("anemia").alias("Anemia"), F.col("urban").alias("AreaUrbana"),
        F.col("high_altitude").alias("AltitudAlta"), F.col("pregnant").alias("Embarazada"),
        F.col("region").alias("Departamento"), F.col("zone").alias("ZonaGeografica"),
    )
    return rows.select(
        F.col("row_id").alias("request_id"), F.lit(0).cast("bigint").alias("client_id"),
        F.lit("/predict").alias("endpoint"), F.current_timestamp().alias("received_at"),
        F.to_json(record).alias("payload"),
    )


def model_roundtrip_check(spark: SparkSession, root: str, year: int | None = None) -> DataFrame:
    """Trained, reloaded and scoring-path predictions of every family on the year's test rows.

    Each saved model is loaded back, with its scaling, in a new session, and
    the test rows are also sent through request validation as JSON records.
    """
    _, models, data, out_dir = train_all(spark, root, year)
    test = data.part("test")
    served = validate_score_records(records_payload(test)).select(
        F.col("request_id").alias("row_id"), F.struct(*preset.FEATURES).alias("served")
    )
    # The models score the same stored rows, so their predictions need no join.
    rows = test.select("row_id", F.struct(*preset.FEATURES).alias("surveyed")).join(served, "row_id").checkpoint()
    paths = {r["family"]: r["model_path"] for r in spark.read.parquet(f"{out_dir}/model_runs").select("family", "model_path").collect()}
    other = spark.newSession()
    outputs = ["p0", "p1", "p2", "prediction"]

    def compared(family: str) -> DataFrame:
        found = rows
        reloaded = PipelineModel.read().session(other).load(paths[family])
        for name, model, inputs in (("a", models[family], "surveyed"), ("b", reloaded, "surveyed"), ("c", models[family], "served")):
            kept = found.columns
            scored = families.predict(model, found.select("*", f"{inputs}.*"), kept)
            found = scored.select(*kept, F.struct(*outputs).alias(name))
        gaps = [F.abs(F.col(f"{x}.p{k}") - F.col(f"{y}.p{k}")) for k in range(3) for x, y in (("a", "b"), ("a", "c"), ("b", "c"))]
        return found.select(
            F.lit(family).alias("family"), "row_id",
            F.col("a.prediction").alias("prediction_trained"),
            F.col("b.prediction").alias("prediction_reloaded"),
            F.col("c.prediction").alias("prediction_scored"),
            F.greatest(*gaps).alias("max_prob_gap"),
        ).checkpoint()

    with ThreadPoolExecutor(max_workers=len(models)) as pool:
        out = functools.reduce(DataFrame.unionByName, pool.map(compared, models))
    data.release()
    return out
