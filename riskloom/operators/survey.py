"""From raw survey cells to the clean yearly feature table.

All steps are narrow projections over one staged view of the raw rows, except
deduplication, which is one hash aggregation on the year and the ten derived
columns (map-side partial aggregation collapses repeated copies before the
shuffle, so a hot group of copies costs one row per map task).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom import preset
from riskloom.functions import (
    parse_measure,
    right_closed_bin,
    round_half_even,
    safe_ratio,
    survey_year_from_path,
)

_REASONS = ["year", "region", "zone", "label"]


def _flag(cond: Column) -> Column:
    """1 where the condition holds, else 0 (also for null input)."""
    return F.when(cond, F.lit(1)).otherwise(F.lit(0)).cast("int")


def derived_columns(values: dict[str, Column]) -> list[Column]:
    """The nine features and the label from parsed measure values."""
    imc = values["imc_m"]
    altitude = values["altitud"]
    return [
        round_half_even(imc, 4).alias("bmi"),
        round_half_even(values["hs05_0095"], 1).alias("weight_kg"),
        round_half_even(values["hs05_0096"], 1).alias("height_cm"),
        _flag(values["tip_anemia_m"] >= F.lit(2.0)).alias("anemia"),
        _flag(values["area"] == F.lit(1.0)).alias("urban"),
        _flag(altitude >= F.lit(preset.HIGH_ALTITUDE_METRES)).alias("high_altitude"),
        _flag(values["hs06_0121"] == F.lit(1.0)).alias("pregnant"),
        F.floor(values["estrato"] / F.lit(100.0)).try_cast("int").alias("region"),
        right_closed_bin(altitude, preset.ZONE_BINS).alias("zone"),
        right_closed_bin(values["hs05_0097"], preset.LABEL_BINS).alias("label"),
    ]


def stage_survey(raw: DataFrame) -> DataFrame:
    """One row per raw row with parsed values, flags, derived columns and reasons.

    Columns: the raw columns; ``survey_year``; ``p_<cell>`` parsed doubles and
    ``b_<cell>`` stray-text flags for the nine measures; ``eligible`` (BMI
    present); the ten derived columns; ``reasons``; ``quarantined``;
    ``incomplete`` and ``valid``.
    """
    parts = {c: parse_measure(F.col(c)) for c in preset.RAW_MEASURES}
    # Filters stay above a generator, so every cell is parsed once and not again for each use in a filter.
    cells = F.struct(
        survey_year_from_path(F.lower(F.col("source_file"))).alias("survey_year"),
        *[value.alias(f"p_{c}") for c, (value, _) in parts.items()],
    )
    parsed = raw.select("*", *[bad.alias(f"b_{c}") for c, (_, bad) in parts.items()], F.inline(F.array(cells)))
    values = {c: F.col(f"p_{c}") for c in preset.RAW_MEASURES}
    derived = parsed.select("*", F.col("p_imc_m").isNotNull().alias("eligible"), *derived_columns(values))
    reasons = F.array_compact(
        F.array(
            *[
                F.when(F.col(name).isNull(), F.lit(reason))
                for reason, name in zip(_REASONS, ["survey_year", "region", "zone", "label"])
            ]
        )
    )
    staged = derived.withColumn("reasons", reasons).withColumn("quarantined", F.size("reasons") > 0)
    incomplete = F.col("weight_kg").isNull() | F.col("height_cm").isNull()
    return staged.withColumn("incomplete", ~F.col("quarantined") & incomplete).withColumn(
        "valid", F.col("eligible") & ~F.col("quarantined") & ~incomplete
    )


def parse_raw_survey(raw: DataFrame) -> DataFrame:
    """Raw rows as typed numbers with the survey year; repeats kept."""
    staged = stage_survey(raw)
    bad = sum(F.col(f"b_{c}").cast("int") for c in preset.RAW_MEASURES)
    return staged.select(
        "record_id",
        "source_file",
        "survey_year",
        *[F.col(f"p_{c}").alias(c) for c in preset.RAW_MEASURES],
        bad.cast("int").alias("bad_cells"),
    )


def derive_features(raw: DataFrame) -> DataFrame:
    """Features and label of every eligible row; repeats kept."""
    staged = stage_survey(raw)
    return staged.where("eligible").select("record_id", "survey_year", *preset.DERIVED_COLUMNS)


def quarantine_rows(raw: DataFrame) -> DataFrame:
    """Eligible rows that cannot become feature rows, with all reasons and raw cells."""
    staged = stage_survey(raw)
    return staged.where(F.col("eligible") & F.col("quarantined")).select(
        "record_id",
        "source_file",
        "reasons",
        F.col("estrato").cast("string").alias("estrato"),
        F.col("altitud").cast("string").alias("altitud"),
        F.col("hs05_0097").cast("string").alias("hs05_0097"),
    )


def _group_keys() -> list[str]:
    return ["survey_year", *preset.DERIVED_COLUMNS]


def clean_feature_table(raw: DataFrame) -> DataFrame:
    """Deduplicated feature table: one row per year and distinct derived values.

    ``row_id`` is the smallest ``record_id`` of the merged rows, so the table
    is the same for the same input whatever the partitioning.
    """
    valid = stage_survey(raw).where("valid")
    return (
        valid.groupBy(*_group_keys())
        .agg(F.min("record_id").alias("row_id"))
        .select("row_id", *_group_keys())
    )


def duplicate_feature_groups(raw: DataFrame) -> DataFrame:
    """Groups of valid rows that merge during deduplication, one row per group of two or more."""
    valid = stage_survey(raw).where("valid")
    groups = valid.groupBy(*_group_keys()).agg(
        F.min("record_id").alias("row_id"),
        F.count(F.lit(1)).alias("n_rows"),
        F.collect_set("record_id").alias("ids"),
    )
    return groups.where(F.col("n_rows") > 1).select(
        "row_id",
        "survey_year",
        "n_rows",
        F.size("ids").cast("bigint").alias("n_records"),
        F.sort_array("ids").alias("record_ids"),
    )


def survey_row_audit(raw: DataFrame, clean: DataFrame | None = None) -> DataFrame:
    """Rows read, eligible, quarantined, incomplete, merged and kept per survey year.

    ``clean`` is the feature table made from the same input; it is rebuilt
    when not given.
    """
    staged = stage_survey(raw)
    if clean is None:
        clean = clean_feature_table(raw)
    counts = staged.groupBy("survey_year").agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.count_if(F.col("eligible")).alias("eligible"),
        F.count_if(F.col("eligible") & F.col("quarantined")).alias("quarantined"),
        F.count_if(F.col("eligible") & F.col("incomplete")).alias("incomplete"),
        F.count_if(F.col("valid")).alias("complete"),
    )
    kept = clean.groupBy(F.col("survey_year").alias("k_year")).agg(F.count(F.lit(1)).alias("kept"))
    joined = counts.join(kept, counts["survey_year"].eqNullSafe(kept["k_year"]), "left")
    kept_col = F.coalesce(F.col("kept"), F.lit(0)).cast("bigint")
    return joined.select(
        "survey_year",
        "rows_read",
        "eligible",
        "quarantined",
        "incomplete",
        (F.col("complete") - kept_col).alias("duplicates"),
        kept_col.alias("kept"),
    )


def missing_value_profile(raw: DataFrame) -> DataFrame:
    """Per survey year and raw measure: eligible rows, missing values and stray texts.

    One aggregation computes all eighteen counts per year; the small result
    is then unpivoted to one row per measure.
    """
    staged = stage_survey(raw).where(F.col("eligible") & F.col("survey_year").isNotNull())
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for c in preset.RAW_MEASURES:
        aggs.append(F.count_if(F.col(f"p_{c}").isNull()).alias(f"m_{c}"))
        aggs.append(F.count_if(F.col(f"b_{c}")).alias(f"t_{c}"))
    wide = staged.groupBy("survey_year").agg(*aggs)
    entries = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"m_{c}").alias("n_missing"),
                F.col(f"t_{c}").alias("n_bad_text"),
            )
            for c in preset.RAW_MEASURES
        ]
    )
    long = wide.select("survey_year", "n_rows", F.inline(entries))
    return long.select(
        "survey_year",
        "column_name",
        "n_rows",
        "n_missing",
        "n_bad_text",
        round_half_even(safe_ratio(F.col("n_missing"), F.col("n_rows")), 4).alias("missing_share"),
    )
