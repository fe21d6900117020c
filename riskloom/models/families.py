"""The five model families as MLlib (or aggregation-backed) pipelines.

Every fitted model is a ``PipelineModel`` from the nine raw features to
``p0``, ``p1``, ``p2`` and ``prediction``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    DecisionTreeClassifier,
)
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom import preset
from riskloom.models import boosting, cuts, forest
from riskloom.models.data import YearData
from riskloom.models.stages import ClassProbabilities, GaussianNBScorer, argmax_stage, scaling_stage
from riskloom.operators import bayes, metrics
from riskloom.session import scratch_path

VECTOR = "features_vec"

#: Default number of candidate split points per feature, plus one.
MAX_BINS = 64


def input_stages(data: YearData, scaled: bool) -> list[Transformer]:
    """Scaling (when used) and vector assembly of the nine features."""
    stages: list[Transformer] = []
    if scaled:
        stages.append(scaling_stage(data.means, data.scales))
    cols = [f"z_{f}" if scaled else f for f in preset.FEATURES]
    stages.append(VectorAssembler(inputCols=cols, outputCol=VECTOR))
    return stages


def apply(stages: Sequence[Transformer], df: DataFrame) -> DataFrame:
    for s in stages:
        df = s.transform(df)
    return df


def finish(stages: Sequence[Transformer]) -> PipelineModel:
    return PipelineModel(list(stages) + [argmax_stage()])


def _ml_cols(tag: str = "") -> dict:
    return dict(probabilityCol=f"prob_vec{tag}", rawPredictionCol=f"raw_vec{tag}", predictionCol=f"ml_pred{tag}")


def trimmed(model: DecisionTreeClassificationModel, max_depth: int, min_split: int, spark: SparkSession) -> DecisionTreeClassificationModel:
    """The tree cut off at ``max_depth``, with every split of fewer than ``min_split`` train rows made a leaf.

    The cut gives the tree that a fit of this depth gives: MLlib also merges sibling leaves that predict the same class.
    It bounds only the rows of a leaf, but a saved tree holds each node's row count.
    The tree is saved, such nodes lose their children, and the result is loaded.
    """
    path = scratch_path(spark, "tree")
    model.write().save(f"{path}/fitted")
    nodes = spark.read.parquet(f"{path}/fitted/data")
    small = F.col("rawCount") < min_split
    if max_depth < model.depth:
        small = small | F.col("id").isin(_leaves_of_cut(nodes, max_depth))
    for child in ("leftChild", "rightChild"):
        nodes = nodes.withColumn(child, F.when(small, F.lit(-1)).otherwise(F.col(child)))
    nodes.write.parquet(f"{path}/folded/data")
    spark.read.text(f"{path}/fitted/metadata").coalesce(1).write.text(f"{path}/folded/metadata")
    return DecisionTreeClassificationModel.load(f"{path}/folded")


def _leaves_of_cut(nodes: DataFrame, max_depth: int) -> list[int]:
    """Nodes without children in a saved tree cut off at ``max_depth``. The tree's depth bounds their number, not the rows."""
    saved = {r["id"]: r for r in nodes.select("id", "leftChild", "rightChild", "prediction").collect()}
    found = []

    def leaf(at: int, depth: int) -> bool:
        node = saved[at]
        children = [node["leftChild"], node["rightChild"]]
        if depth < max_depth and children[0] >= 0:
            ends = [leaf(c, depth + 1) for c in children]
            if not all(ends) or len({saved[c]["prediction"] for c in children}) > 1:
                return False
        found.append(at)
        return True

    leaf(0, 0)
    return found


def fit_tree(data: YearData, max_depth: int, min_leaf: int = preset.TREE_MIN_LEAF,
             min_split: int = preset.TREE_MIN_SPLIT, seed: int = preset.SPLIT_SEED,
             max_bins: int = MAX_BINS, grown: PipelineModel | None = None) -> PipelineModel:
    """Gini tree on scaled features with balanced class weights; nodes under ``min_split`` rows don't split.

    ``grown`` is a tree of the same settings and at least this depth, without a split minimum, which is cut off instead of a new fit.
    """
    prefix = input_stages(data, scaled=True)
    est = DecisionTreeClassifier(
        featuresCol=VECTOR, labelCol="label", weightCol="weight", impurity="gini", maxDepth=max_depth,
        minInstancesPerNode=min_leaf, maxBins=max_bins, seed=seed, **_ml_cols(),
    )
    model = est.fit(apply(prefix, data.part("train"))) if grown is None else _fitted(grown)
    if min_split or grown is not None:
        model = trimmed(model, max_depth, min_split, data.rows.sparkSession)
    return finish(prefix + [model, ClassProbabilities(inputCols=["prob_vec"])])


def fit_forest(data: YearData, n_trees: int, max_depth: int, min_leaf: int = preset.FOREST_MIN_LEAF,
               seed: int = preset.SPLIT_SEED, max_bins: int = MAX_BINS) -> PipelineModel:
    """Bootstrap forest on raw features, sqrt(features) per split, balanced class weights."""
    grown, edges = forest.grow_on(
        data.part("train"), preset.FEATURES, data.weights, n_trees, max_depth, min_leaf, seed, len(preset.CLASSES), max_bins
    )
    return finish([forest.ForestTrees.of(preset.FEATURES, grown, edges, max_depth, len(preset.CLASSES))])


def tree_scores(data: YearData, depths: Sequence[int], grown: PipelineModel | None = None) -> dict[int, float]:
    """Validation macro F1 of the tree of each depth, without a split minimum; ``grown`` is the deepest one, if it is there."""
    model = grown or fit_tree(data, max(depths), min_split=0)
    nodes = cuts.Nodes.of(data.rows.sparkSession, [_fitted(model)])
    rows = apply(input_stages(data, scaled=True)[:1], data.part("validation"))
    return dict(zip(depths, cuts.macro_f1(nodes, rows, [f"z_{f}" for f in preset.FEATURES], [(1, d) for d in depths])))


def forest_scores(data: YearData, sizes: Sequence[int], depths: Sequence[int], seed: int = preset.SPLIT_SEED) -> dict[tuple[int, int], float]:
    """Validation macro F1 of the forest of each size and depth, without a leaf minimum, all from the largest forest."""
    grown, edges = forest.grow_on(
        data.part("train"), preset.FEATURES, data.weights, max(sizes), max(depths), 1, seed, len(preset.CLASSES), MAX_BINS
    )
    return forest.macro_f1(grown, edges, data.part("validation"), preset.FEATURES, sizes, depths, len(preset.CLASSES))


def _fitted(model: PipelineModel):
    """The trees' own stage, which follows the vector assembly."""
    return next(after for before, after in zip(model.stages, model.stages[1:]) if isinstance(before, VectorAssembler))


def boosted_trees(data: YearData, rounds: int, rates: Sequence[float], depth: int = preset.BOOST_DEPTH,
                  subsample: float = preset.BOOST_SUBSAMPLE, seed: int = preset.SPLIT_SEED,
                  max_bins: int = MAX_BINS, start: PipelineModel | None = None) -> list[PipelineModel]:
    """Boosting for all classes on raw features, one model per learning rate; no class weights.

    Each round fits on a random ``subsample`` of the train rows. ``start`` is a model of the same
    settings with fewer rounds, which is carried on.
    """
    trees, prior = boosting.boost(
        data.part("train"), preset.FEATURES, rates, rounds, depth, subsample, seed, len(preset.CLASSES), max_bins,
        start=start and start.stages[0].trees(),
    )
    return [finish([boosting.BoostedTrees.of(preset.FEATURES, t, prior)]) for t in trees]


def naive_bayes_moments(data: YearData):
    """Class counts, per-class means and variances, and year-wide variances of scaled train rows."""
    prefix = input_stages(data, scaled=True)[:1]
    z = apply(prefix, data.part("train")).select(
        "survey_year", "label", *[F.col(f"z_{f}").alias(f) for f in preset.FEATURES]
    )
    return bayes.nb_moments(z).collect()[0]


def naive_bayes_model(data: YearData, moments, var_smoothing: float = 1e-9) -> PipelineModel:
    """Gaussian naive Bayes on scaled features from precomputed moments (no class weights)."""
    prefix = input_stages(data, scaled=True)[:1]
    eps = var_smoothing * max(float(moments[f"yvar_{f}"]) for f in preset.FEATURES)
    priors, means, variances = [], [], []
    for k in preset.CLASSES:
        nk = moments[f"n_{k}"]
        priors.append(float(nk) / float(moments["n"]) if nk else 0.0)
        for f in preset.FEATURES:
            means.append(float(moments[f"mu_{k}_{f}"]) if nk else 0.0)
            variances.append(float(moments[f"var_{k}_{f}"]) + eps if nk else 1.0)
    scorer = GaussianNBScorer(inputCols=[f"z_{f}" for f in preset.FEATURES], priors=priors, means=means,
                              variances=variances)
    return finish(prefix + [scorer])


def fit_naive_bayes(data: YearData, var_smoothing: float = 1e-9) -> PipelineModel:
    """Gaussian naive Bayes on scaled train rows, fitted by one aggregation."""
    return naive_bayes_model(data, naive_bayes_moments(data), var_smoothing)


def predict(model: PipelineModel, rows: DataFrame, keep: Sequence[str] = ("row_id", "survey_year", "label")) -> DataFrame:
    """``keep`` columns with the model's ``p0``, ``p1``, ``p2`` and ``prediction``."""
    return model.transform(rows).select(*keep, "p0", "p1", "p2", "prediction")


def macro_f1(scored: DataFrame) -> float:
    """Unrounded macro F1 of scored rows (label vs prediction)."""
    g = scored.select(F.lit(1).alias("_g"), "label", "prediction")
    f1 = metrics.f1_summary(metrics.f1_from_confusion(metrics.confusion_matrix(g, ["_g"]), ["_g"]), ["_g"])
    row = f1.collect()
    return float(row[0]["f1_macro"]) if row else 0.0


def trial_scores(models: Sequence[PipelineModel], data: YearData) -> list[float]:
    """Validation macro F1 of each model, from one pass over the rows."""
    found = data.part("validation").withColumn("found", F.array().cast("array<int>"))
    kept = found.columns
    for model in models:
        scored = predict(model, found, kept)
        found = scored.select(*kept[:-1], F.array_append("found", F.col("prediction")).alias("found"))
    return cuts.f1_of_each(found, len(models))


def choose(trials: list[dict], score: str = "val_f1_macro") -> int | None:
    """Index of the earliest trial with the largest score above 0, or None (use the fallback)."""
    best, best_i = 0.0, None
    for i, t in enumerate(trials):
        if t[score] > best:
            best, best_i = t[score], i
    return best_i
