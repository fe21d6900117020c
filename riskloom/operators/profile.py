"""Summaries of the clean feature table per survey year.

Each summary is one grouped aggregation with partial (map-side) aggregation,
so its shuffle carries at most one row per map task and group, however
skewed the years or segments are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom import preset
from riskloom.functions import round_half_even, safe_ratio


def class_count_aggs(label: str = preset.LABEL, classes=preset.CLASSES) -> list[Column]:
    """``n_rows`` and ``n<k>`` for each class, for use inside one ``agg``."""
    return [F.count(F.lit(1)).alias("n_rows")] + [
        F.count_if(F.col(label) == F.lit(k)).alias(f"n{k}") for k in classes
    ]


def shares_map(classes=preset.CLASSES, places: int = 4) -> Column:
    """Map from each class present (``n<k> > 0``) to its rounded share of ``n_rows``."""
    entries = F.array(
        *[
            F.when(
                F.col(f"n{k}") > 0,
                F.struct(
                    F.lit(k).alias("key"),
                    round_half_even(safe_ratio(F.col(f"n{k}"), F.col("n_rows")), places).alias("value"),
                ),
            )
            for k in classes
        ]
    )
    return F.map_from_entries(F.array_compact(entries))


def class_distribution(features: DataFrame, by: str = "survey_year") -> DataFrame:
    """Count and percentage of every class per year; absent classes show 0."""
    wide = features.groupBy(by).agg(*class_count_aggs())
    entries = F.array(
        *[F.struct(F.lit(k).alias("label"), F.col(f"n{k}").alias("n")) for k in preset.CLASSES]
    )
    long = wide.select(by, "n_rows", F.inline(entries))
    pct = round_half_even(safe_ratio(F.lit(100) * F.col("n"), F.col("n_rows")), 1)
    return long.select(by, "label", "n", F.coalesce(pct, F.lit(0.0)).alias("pct"))


def class_shares(features: DataFrame, by: str = "survey_year") -> DataFrame:
    """Rows per year and the share of each class present, as a map."""
    wide = features.groupBy(by).agg(*class_count_aggs())
    return wide.select(by, "n_rows", shares_map().alias("shares"))


def summary_stats(features: DataFrame, by: str = "survey_year") -> DataFrame:
    """Rows, BMI mean and sample deviation, weight and height means per year (4 places)."""
    return features.groupBy(by).agg(
        F.count(F.lit(1)).alias("n_rows"),
        round_half_even(F.avg("bmi"), 4).alias("bmi_mean"),
        round_half_even(F.stddev_samp("bmi"), 4).alias("bmi_std"),
        round_half_even(F.avg("weight_kg"), 4).alias("weight_mean"),
        round_half_even(F.avg("height_cm"), 4).alias("height_mean"),
    )


def prevalence_by_segment(features: DataFrame) -> DataFrame:
    """Class prevalence per year: whole year and by region, zone and urban area.

    One grouping-sets aggregation computes all four segment kinds in a single
    pass over the rows.
    """
    agg = features.groupingSets(
        [["survey_year"], ["survey_year", "region"], ["survey_year", "zone"], ["survey_year", "urban"]],
        "survey_year",
        "region",
        "zone",
        "urban",
    ).agg(
        *class_count_aggs(),
        F.grouping_id().alias("gid"),
    )
    segment = (
        F.when(F.col("gid") == 7, F.lit("all"))
        .when(F.col("gid") == 3, F.lit("region"))
        .when(F.col("gid") == 5, F.lit("zone"))
        .otherwise(F.lit("urban"))
    )
    value = (
        F.when(F.col("gid") == 3, F.col("region"))
        .when(F.col("gid") == 5, F.col("zone"))
        .when(F.col("gid") == 6, F.col("urban"))
    )
    return agg.select(
        "survey_year",
        segment.alias("segment"),
        value.cast("int").alias("value"),
        "n_rows",
        "n0",
        "n1",
        "n2",
        round_half_even(safe_ratio(F.col("n2"), F.col("n_rows")), 4).alias("share_high"),
    )


def priority_segments(features: DataFrame) -> DataFrame:
    """Cells of region, zone and urban area ranked within each year by high-risk share.

    The window runs over aggregated cells (at most regions x zones x 2 per
    year), never over rows.
    """
    cells = features.groupBy("survey_year", "region", "zone", "urban").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("label") == 2).alias("n2"),
    )
    share = safe_ratio(F.col("n2"), F.col("n_rows"))
    ranked = cells.withColumn("share", share).withColumn(
        "rank",
        F.row_number().over(
            Window.partitionBy("survey_year").orderBy(
                F.desc("share"), F.desc("n_rows"), "region", "zone", "urban"
            )
        ),
    )
    return ranked.select(
        "survey_year",
        "region",
        "zone",
        "urban",
        "n_rows",
        round_half_even(F.col("share"), 4).alias("share_high"),
        F.col("rank").cast("int").alias("rank"),
    )


def bmi_consistency(features: DataFrame, tolerance: float = preset.BMI_CONSISTENCY_TOLERANCE) -> DataFrame:
    """Rows whose recorded BMI differs from weight / height^2 by more than ``tolerance``; a height of 0 gives no BMI."""
    from_measures = F.try_divide(F.col("weight_kg") * F.lit(10000.0), F.col("height_cm") * F.col("height_cm"))
    gap = F.col("bmi") - from_measures
    return features.where(F.abs(gap) > F.lit(float(tolerance))).select(
        "row_id",
        "survey_year",
        "bmi",
        round_half_even(from_measures, 4).alias("bmi_from_measures"),
        round_half_even(gap, 4).alias("gap"),
    )


def null_cell_count(features: DataFrame, by: str = "survey_year", columns=None) -> DataFrame:
    """Null cells per year over the given columns (default the ten derived columns), and their total."""
    columns = columns or preset.DERIVED_COLUMNS
    agg = features.groupBy(by).agg(*[F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in columns])
    return agg.select(by, sum(F.col(f"null_{c}") for c in columns).cast("bigint").alias("null_cells"))
