"""Training data of one survey year: the exact split, train statistics and class weights."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from riskloom import preset
from riskloom.operators import prepare


@dataclass
class YearData:
    """Split rows of one year with what every family needs to train on them.

    ``split`` holds ``row_id``, ``survey_year``, ``label``, ``split`` and the raw
    features; it is persisted because every fit and evaluation reads it again.
    ``rows`` adds ``weight``, the balanced class weight of train rows, from
    ``weights``. ``means`` and ``scales`` are the train rows' feature statistics.
    """

    year: int
    split: DataFrame
    means: dict[str, float]
    scales: dict[str, float]
    weights: dict[int, float]
    n_rows: int

    @property
    def rows(self) -> DataFrame:
        weight = F.lit(1.0)
        for k, w in self.weights.items():
            weight = F.when(F.col("label") == F.lit(k), F.lit(w)).otherwise(weight)
        return self.split.withColumn("weight", weight)

    def part(self, name: str) -> DataFrame:
        return self.rows.where(F.col("split") == name)

    def release(self) -> None:
        self.split.unpersist()


def latest_year(features: DataFrame) -> int:
    """The latest survey year of a feature table."""
    return int(features.agg(F.max("survey_year")).collect()[0][0])


#: Setting that names the number of partitions a year's training rows are spread over.
TRAINING_PARTITIONS = "spark.riskloom.trainingPartitions"


def prepare_year(features: DataFrame, year: int, seed: int = preset.SPLIT_SEED, partitions: int | None = None) -> YearData:
    """Split one year's clean rows once, store the split and compute the train statistics from it.

    MLlib draws its samples per partition and in row order, so the rows are
    spread by key over a given number of partitions and sorted there; equal
    data and seed then give equal models. ``partitions`` defaults to the setting
    ``TRAINING_PARTITIONS`` or 4; raise it for years of millions of rows.
    """
    return with_statistics(prepare.stratified_split(features.where(F.col("survey_year") == F.lit(year)), seed), year, partitions)


def with_statistics(split: DataFrame, year: int, partitions: int | None = None) -> YearData:
    """Store rows that are split already and compute the train statistics from them, see :func:`prepare_year`."""
    split = _stored(split, ["row_id"], partitions)
    n = split.count()
    if n == 0:
        raise ValueError(f"no clean rows for survey year {year}")
    train = split.where(F.col("split") == "train")
    return _year_data(year, split, n, prepare.scaling_wide(train).collect()[0], prepare.class_weights(train).collect())


def prepare_years(
    features: DataFrame, years: Sequence[int], seed: int = preset.SPLIT_SEED, partitions: int | None = None
) -> tuple[DataFrame, list[YearData]]:
    """Split the clean rows of several years at once; each year gets the data that :func:`prepare_year` gives it.

    All years share the stored rows, which are returned too. They are sorted by year, so that reading one year skips the others.
    """
    split = prepare.stratified_split(features.where(F.col("survey_year").isin(list(years))), seed)
    split = _stored(split, ["survey_year", "row_id"], partitions)
    n = {r["survey_year"]: r["count"] for r in split.groupBy("survey_year").count().collect()}
    train = split.where(F.col("split") == "train")
    stats = {r["survey_year"]: r for r in prepare.scaling_wide(train).collect()}
    weights = prepare.class_weights(train).collect()
    return split, [
        _year_data(y, split.where(F.col("survey_year") == y), n[y], stats[y], [r for r in weights if r["survey_year"] == y])
        for y in years
    ]


def _stored(split: DataFrame, order: list[str], partitions: int | None) -> DataFrame:
    partitions = partitions or int(split.sparkSession.conf.get(TRAINING_PARTITIONS, "4"))
    # Every task of a later job would carry the plan of the split; the checkpoint cuts it off.
    return split.repartition(partitions, "row_id").sortWithinPartitions(*order).checkpoint().persist(StorageLevel.MEMORY_AND_DISK)


def _year_data(year: int, split: DataFrame, n: int, stats: Row, weights: list[Row]) -> YearData:
    means = {f: float(stats[f"mean_{f}"]) for f in preset.FEATURES}
    scales = {f: float(stats[f"scale_{f}"]) for f in preset.FEATURES}
    by_label = {int(r["label"]): float(r["weight"]) for r in weights}
    return YearData(year=year, split=split, means=means, scales=scales, weights=by_label, n_rows=n)
