"""Quality scores from trusted positives and unlabelled web text.

Positive-unlabelled learning: what the model knows of bad texts comes from
unlabelled ones. It minimises the non-negative unbiased risk, which takes the loss of the positives
as good texts and estimates the loss of bad texts from unlabelled ones, given the
share of good texts (the class prior). Labels of both kinds then only scale the scores,
which keeps their order. The model is additive over binned statistics
of the text, so a score is the sum of one weight per statistic.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.common import text_of
from riskloom.session import ship_package
from riskloom.sources.tables import read_table

#: Documents with this checksum remainder are held out from every fit.
FOLDS, HELD_OUT_FOLD = 5, 0

#: Documents scored at least this are predicted good.
THRESHOLD = 0.3

#: At most this many positives and this many unlabelled texts are used to fit.
FIT_ROWS = 40_000

#: Classes of bytes whose share of a text is a statistic.
BYTE_CLASSES = (
    b"abcdefghijklmnopqrstuvwxyz",
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b".,;:?'\"()-",
    b"!",
    b"|",
    b"#$%&*+/<=>@[]^_`{}~\\",
    b"\n",
)

_CLASS_OF_BYTE = np.zeros((256, len(BYTE_CLASSES)))
for _i, _chars in enumerate(BYTE_CLASSES):
    _CLASS_OF_BYTE[list(_chars), _i] = 1


def text_statistics(text: str) -> list[float]:
    """Statistics of one whole text: byte classes, word lengths, repetition and length."""
    data = np.frombuffer(text.encode(), np.uint8)
    shares = np.bincount(data, minlength=256) @ _CLASS_OF_BYTE / max(1, len(data))
    words = text.split()
    n = max(1, len(words))
    again = sum(map(str.__eq__, words, words[1:])) / n
    common = max(Counter(words).values(), default=0) / n
    lines = text.split("\n")
    return [*shares, len(text) / n, again, common, 1 - len(set(lines)) / len(lines), float(np.log1p(n))]


def _held_out() -> Column:
    """Whether a document is in the fold that no fit may use."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % FOLDS == HELD_OUT_FOLD


def _with_smallest_hashes(rows: DataFrame, n: int) -> DataFrame:
    """The ``n`` rows whose ids have the smallest hashes.

    Hashes are spread evenly, so all but about ``n`` rows are filtered out before any are sorted.
    """
    share = min(1.0, (1.1 * n + 1000) / max(1, rows.count()))
    near = F.xxhash64("doc_id") <= F.lit(min(2**63 - 1, int(share * 2**64) - 2**63))
    return rows.where(near).orderBy(F.xxhash64("doc_id")).limit(n)


@dataclass
class AdditiveModel:
    """Bin edges of each statistic, the weight of each bin, and a constant."""

    edges: np.ndarray
    weights: np.ndarray
    constant: float

    def bins(self, values: np.ndarray) -> np.ndarray:
        """Bin of every statistic of every row."""
        return np.stack([np.searchsorted(e, v, side="right") for e, v in zip(self.edges, values.T)], axis=1)

    def scores(self, values: np.ndarray) -> np.ndarray:
        """Probability of a good text for each row of statistics."""
        if not len(values):
            return np.zeros(0)
        margin = self.constant + np.take_along_axis(self.weights, self.bins(values).T, axis=1).sum(axis=0)
        return 1 / (1 + np.exp(-margin))


def fit_positive_unlabelled(
    positive: np.ndarray, unlabelled: np.ndarray, prior: float, bins: int = 16, steps: int = 600, shrink: float = 1e-4
) -> AdditiveModel:
    """Minimise the non-negative risk ``prior * L+(positive) + max(0, L-(unlabelled) - prior * L-(positive))``.

    ``L+`` and ``L-`` are mean logistic losses of calling texts good or bad. While the
    estimated loss of bad texts is below zero, which only overfitting can cause, steps
    go against it. ``shrink`` weighs the squared weights.
    """
    both = np.concatenate([positive, unlabelled])
    edges = np.quantile(both, np.linspace(0, 1, bins + 1)[1:-1], axis=0).T
    model = AdditiveModel(edges, np.zeros((len(edges), bins)), float(np.log(prior / (1 - prior))))
    column = lambda x: model.bins(x) + np.arange(len(edges)) * bins
    pos, unl = column(positive), column(unlabelled)
    weights = np.append(model.weights.ravel(), model.constant)
    mean, spread = np.zeros_like(weights), np.zeros_like(weights)

    def pull(rows: np.ndarray, slope: np.ndarray) -> np.ndarray:
        slope = slope / len(rows)
        flat = np.bincount(rows.ravel(), np.repeat(slope, rows.shape[1]), minlength=len(weights) - 1)
        return np.append(flat, slope.sum())

    for step in range(1, steps + 1):
        at_pos, at_unl = weights[pos].sum(axis=1) + weights[-1], weights[unl].sum(axis=1) + weights[-1]
        good_pos, good_unl = 1 / (1 + np.exp(-at_pos)), 1 / (1 + np.exp(-at_unl))
        bad_loss = np.logaddexp(0, at_unl).mean() - prior * np.logaddexp(0, at_pos).mean()
        bad = pull(unl, good_unl) - prior * pull(pos, good_pos)
        gradient = prior * pull(pos, good_pos - 1) + bad if bad_loss >= 0 else -bad
        gradient += shrink * np.append(weights[:-1], 0)
        mean = 0.9 * mean + 0.1 * gradient
        spread = 0.999 * spread + 0.001 * gradient**2
        weights = weights - 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.999**step)) + 1e-8)
    model.weights, model.constant = weights[:-1].reshape(len(edges), bins), float(weights[-1])
    return model


def calibrate(model: AdditiveModel, values: np.ndarray, good: np.ndarray, prior: float) -> None:
    """Scale the model's margins so that scores match the shares of good texts among labelled ones.

    Fits a slope and a constant to the logistic loss by Newton steps. One made-up text
    of each class at the prior keeps the fit finite.
    """
    margin = np.log(s := np.clip(model.scores(values), 1e-9, 1 - 1e-9)) - np.log1p(-s)
    x = np.stack([np.append(margin, [0, 0]), np.ones(len(margin) + 2)], axis=1)
    target = np.append(good, [1.0, 0.0])
    weight = np.append(np.ones(len(margin)), [prior, 1 - prior])
    fit = np.array([1.0, 0.0])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ fit, -30, 30)))
        slope = x.T @ (weight * (p - target)) + 1e-2 * (fit - [1, 0])
        curve = (x * (weight * p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(2)
        step = np.linalg.solve(curve, slope)
        fit = fit - step / max(1.0, np.abs(step).max())
    if fit[0] > 0:
        model.weights, model.constant = model.weights * fit[0], model.constant * fit[0] + fit[1]


def _statistics(text: pd.Series) -> pd.Series:
    return text.map(text_statistics)


def quality_score(docs: DataFrame, labels: DataFrame, fit_rows: int = FIT_ROWS) -> Column:
    """Fit the model and return the score of the column ``text`` as an expression; null counts as empty.

    ``labels`` has ``doc_id`` and ``quality``; only rows with quality 1 outside the
    held-out fold serve as positives. The class prior is the share of quality 1 among the
    labels outside that fold. At most ``fit_rows`` positives, unlabelled texts and labelled
    texts each, those with the smallest hashes of their ids, are used to fit; all texts are scored.
    Null labels and those of absent documents are ignored. Without any positive every score is the prior, or 0.5.
    """
    ship_package(docs.sparkSession)
    marked = labels.where("quality is not null and doc_id is not null").where(~_held_out())
    usable = docs.select("doc_id").where("doc_id is not null").where(~_held_out())
    marked = marked.groupBy("doc_id").agg(F.min("quality").alias("quality")).join(usable, "doc_id", "left_semi")
    share = marked.agg(F.avg("quality")).first()[0]
    prior = min(0.99, max(0.01, 0.5 if share is None else share))
    # Only ids are sampled from the whole table; then the texts of the sample are read.
    some = lambda df: _with_smallest_hashes(df, fit_rows)
    sample = (
        some(marked).select("doc_id", "quality", F.lit("labelled").alias("use"))
        .union(some(marked.where("quality = 1")).select("doc_id", "quality", F.lit("positive")))
        .union(some(usable).select("doc_id", F.lit(None), F.lit("unlabelled")))
    )
    texts = docs.select("doc_id", text_of("text").alias("text")).join(F.broadcast(sample), "doc_id")
    measured = texts.withColumn("statistics", F.pandas_udf(_statistics, "array<double>")("text")).drop("text", "doc_id").toPandas()
    rows = {use: np.array(part["statistics"].tolist()) for use, part in measured.groupby("use")}
    model = None
    if "positive" in rows:
        model = fit_positive_unlabelled(rows["positive"], rows["unlabelled"], prior)
        good = measured.loc[measured["use"] == "labelled", "quality"].to_numpy() == 1
        calibrate(model, rows["labelled"], good.astype(float), prior)

    @F.pandas_udf("double")
    def score(text: pd.Series) -> pd.Series:
        values = np.array([text_statistics(t) for t in text]).reshape(len(text), -1)
        return pd.Series(model.scores(values) if model else np.full(len(text), prior))

    return score(text_of("text"))


def quality_scores(docs: DataFrame, labels: DataFrame, fit_rows: int = FIT_ROWS, threshold: float = THRESHOLD) -> DataFrame:
    """Score every document: ``doc_id``, ``held_out``, ``score`` (0 to 1) and ``predicted`` (0 or 1)."""
    scored = docs.select(F.col("doc_id").cast("bigint"), _held_out().alias("held_out"), quality_score(docs, labels, fit_rows).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_low_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """``docs`` without those predicted bad; a stage of the corpus pipeline."""
    return docs.where(quality_score(docs, read_table(spark, root, "labels")) >= THRESHOLD)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality scores of all documents."""
    return quality_scores(read_table(spark, root, "documents"), read_table(spark, root, "labels"))
