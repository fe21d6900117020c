"""Training preparation: exact stratified split, feature scaling and class weights.

The split is exact per (year, label) and reproducible: rows are ordered by a
seeded hash of ``row_id``. Ranks come from two levels so that no window holds
a whole (year, label) group: bucket counts over the hash's leading 16 bits
give each bucket's offset, and a window inside one bucket gives the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom import preset

_HASH_BUCKET_BITS = 16


def split_hash(seed: int, key: str = "row_id"):
    """Seeded hex hash of the row key that orders rows within a stratum."""
    return F.md5(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")))


def _stratum_ranks(features: DataFrame, seed: int, strata: list[str], key: str) -> DataFrame:
    """Add ``_rank``, from 1 in each stratum in the order of the seeded hash, and ``_n``, the stratum's rows."""
    hexlen = _HASH_BUCKET_BITS // 4
    hashed = features.withColumn("_h", split_hash(seed, key)).withColumn(
        "_b", F.conv(F.substring("_h", 1, hexlen), 16, 10).cast("int")
    )
    counts = hashed.groupBy(*strata, "_b").agg(F.count(F.lit(1)).alias("_nb"))
    w_stratum = Window.partitionBy(*strata)
    w_before = Window.partitionBy(*strata).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        *strata,
        "_b",
        F.coalesce(F.sum("_nb").over(w_before), F.lit(0)).alias("_off"),
        F.sum("_nb").over(w_stratum).alias("_n"),
    )
    ranked = hashed.withColumn(
        "_r", F.row_number().over(Window.partitionBy(*strata, "_b").orderBy("_h", key))
    ).join(offsets, [*strata, "_b"])
    return ranked.withColumn("_rank", F.col("_off") + F.col("_r")).drop("_h", "_b", "_r", "_off")


def stratified_split(
    features: DataFrame,
    seed: int = preset.SPLIT_SEED,
    strata: list[str] | None = None,
    key: str = "row_id",
) -> DataFrame:
    """Assign each row to 'train', 'validation' or 'test', 70/15/15 per stratum.

    With ``n`` rows in a stratum and ``h = ceil(3n / 10)``: ``n - h`` train,
    ``floor(h / 2)`` validation and ``ceil(h / 2)`` test. Which rows go where
    depends only on the seed and the row keys.
    """
    ranked = _stratum_ranks(features, seed, strata or ["survey_year", "label"], key)
    rank, n = F.col("_rank"), F.col("_n")
    h = F.expr("(3 * _n + 9) div 10")
    split = (
        F.when(rank <= n - h, F.lit("train"))
        .when(rank <= n - h + F.floor(h / 2), F.lit("validation"))
        .otherwise(F.lit("test"))
    )
    return ranked.withColumn("split", split).drop("_rank", "_n")


def stratified_folds(
    features: DataFrame, folds: int = 5, seed: int = preset.SPLIT_SEED, strata: list[str] | None = None, key: str = "row_id"
) -> DataFrame:
    """Assign each row a ``fold`` from 0, with each stratum spread evenly over them."""
    ranked = _stratum_ranks(features, seed, strata or ["survey_year", "label"], key)
    return ranked.withColumn("fold", (F.col("_rank") % folds).cast("int")).drop("_rank", "_n")


def scaling_wide(rows: DataFrame, by: str = "survey_year", features=preset.FEATURES) -> DataFrame:
    """One row per year: ``mean_<f>``, ``std_<f>`` (population) and ``scale_<f>`` (std, or 1 if 0)."""
    aggs = []
    for f in features:
        aggs += [F.avg(f).alias(f"mean_{f}"), F.stddev_pop(f).alias(f"std_{f}")]
    wide = rows.groupBy(by).agg(*aggs)
    return wide.select(
        "*", *[F.when(F.col(f"std_{f}") == 0, F.lit(1.0)).otherwise(F.col(f"std_{f}")).alias(f"scale_{f}") for f in features]
    )


def feature_scaling_stats(rows: DataFrame, by: str = "survey_year", features=preset.FEATURES) -> DataFrame:
    """Mean, population deviation and scale of every feature per year, one row each."""
    wide = scaling_wide(rows, by, features)
    entries = F.array(
        *[
            F.struct(
                F.lit(f).alias("feature"),
                F.col(f"mean_{f}").alias("mean"),
                F.col(f"std_{f}").alias("std"),
                F.col(f"scale_{f}").alias("scale"),
            )
            for f in features
        ]
    )
    return wide.select(by, F.inline(entries))


def standardize(rows: DataFrame, stats_wide: DataFrame, by: str = "survey_year", features=preset.FEATURES) -> DataFrame:
    """Replace each feature by ``(x - mean) / scale`` of its year; other columns are kept.

    ``stats_wide`` has one row per four-digit year (see :func:`scaling_wide`), so
    at most 10,000 rows are broadcast.
    """
    stats = stats_wide.select(by, *[f"mean_{f}" for f in features], *[f"scale_{f}" for f in features])
    joined = rows.join(F.broadcast(stats), by)
    others = [c for c in rows.columns if c not in features and c != by]
    return joined.select(
        by,
        *others,
        *[((F.col(f).cast("double") - F.col(f"mean_{f}")) / F.col(f"scale_{f}")).alias(f) for f in features],
    )


def class_weights(rows: DataFrame, by: str = "survey_year", label: str = preset.LABEL, n_classes: int = 3) -> DataFrame:
    """Balanced weights per year and label present: year rows / (classes x label rows)."""
    counts = rows.groupBy(by, label).agg(F.count(F.lit(1)).alias("n_class"))
    total = F.sum("n_class").over(Window.partitionBy(by))
    return counts.select(
        by,
        F.col(label).alias("label"),
        "n_class",
        (total.cast("double") / (F.lit(float(n_classes)) * F.col("n_class"))).alias("weight"),
    )
