"""Survey jobs: parse, derive, quarantine, clean, audit and profile the raw records."""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom import preset
from riskloom.operators import population, profile, survey
from riskloom.session import scratch_path
from riskloom.sources import read_table, spread, write_partitioned

SURVEY_TABLE = "survey_responses"

#: Needed to read a quarantine in which no run has put any row.
QUARANTINE_SCHEMA = (
    "record_id bigint, source_file string, reasons array<string>, estrato string, altitud string, "
    "hs05_0097 string, survey_year int, processed_at timestamp"
)


def raw_survey(spark: SparkSession, root: str) -> DataFrame:
    """The raw survey records of ``root``, spread over the cluster when stored in few row groups."""
    return spread(read_table(spark, root, SURVEY_TABLE), "record_id")


def clean_features(spark: SparkSession, root: str) -> DataFrame:
    """The clean feature table built from the raw survey records of ``root``."""
    return survey.clean_feature_table(raw_survey(spark, root))


def parse_raw_survey(spark: SparkSession, root: str) -> DataFrame:
    """Raw survey cells as typed numbers, with the survey year from the file name."""
    return survey.parse_raw_survey(raw_survey(spark, root))


def derive_features(spark: SparkSession, root: str) -> DataFrame:
    """The nine model features and the waist-based risk label of every eligible row."""
    return survey.derive_features(raw_survey(spark, root))


def quarantine_invalid_survey_rows(spark: SparkSession, root: str) -> DataFrame:
    """Eligible rows that cannot become feature rows, with every reason and their raw cells."""
    return survey.quarantine_rows(raw_survey(spark, root))


def duplicate_feature_groups(spark: SparkSession, root: str) -> DataFrame:
    """Valid rows that merge during deduplication, one row per merged group."""
    return survey.duplicate_feature_groups(raw_survey(spark, root))


def survey_row_audit(spark: SparkSession, root: str) -> DataFrame:
    """Rows read, eligible, quarantined, incomplete, merged and kept per survey year."""
    return survey.survey_row_audit(raw_survey(spark, root))


def missing_value_profile(spark: SparkSession, root: str) -> DataFrame:
    """Missing values and stray texts of each raw measure per survey year."""
    return survey.missing_value_profile(raw_survey(spark, root))


def class_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Count and percentage of each risk class per survey year."""
    return profile.class_distribution(clean_features(spark, root))


def class_shares(spark: SparkSession, root: str) -> DataFrame:
    """Share of each observed risk class per survey year."""
    return profile.class_shares(clean_features(spark, root))


def summary_stats(spark: SparkSession, root: str) -> DataFrame:
    """Row count and BMI, weight and height summaries per survey year."""
    return profile.summary_stats(clean_features(spark, root))


def prevalence_by_segment(spark: SparkSession, root: str) -> DataFrame:
    """Risk prevalence per year, overall and by region, zone and urban area."""
    return profile.prevalence_by_segment(clean_features(spark, root))


def priority_segments(spark: SparkSession, root: str) -> DataFrame:
    """Population cells ranked by high-risk share within each year."""
    return profile.priority_segments(clean_features(spark, root))


def program_impact_by_region(spark: SparkSession, root: str) -> DataFrame:
    """Each region's change in high-risk prevalence between surveys, against the change elsewhere."""
    return population.program_impact_by_region(clean_features(spark, root))


def risk_factor_associations(spark: SparkSession, root: str) -> DataFrame:
    """Odds ratios of high risk for anemia, urban living, high altitude and pregnancy, adjusted for region."""
    return population.risk_factor_associations(clean_features(spark, root))


def bmi_consistency(spark: SparkSession, root: str, tolerance: float = preset.BMI_CONSISTENCY_TOLERANCE) -> DataFrame:
    """Clean rows whose BMI disagrees with weight and height by more than ``tolerance``."""
    return profile.bmi_consistency(clean_features(spark, root), tolerance)


def null_cell_count(spark: SparkSession, root: str) -> DataFrame:
    """Null cells of the clean feature table per survey year (0 by construction, checked by one pass)."""
    return profile.null_cell_count(clean_features(spark, root))


@dataclass
class PreprocessResult:
    """Outputs of one preprocessing run."""

    features_path: str
    quarantine_path: str
    features: DataFrame
    audit: DataFrame
    class_counts: DataFrame


def run_preprocess(raw: DataFrame, out_dir: str) -> PreprocessResult:
    """Parse, filter, derive, quarantine, deduplicate and write the clean feature table.

    The feature table is written partitioned by ``survey_year`` with dynamic
    partition overwrite, so processing a year again replaces only that year.
    Quarantined rows are added with their reasons; :func:`quarantined_rows` reads those
    of each file's last run. The audit and class counts are computed from the written table.
    """
    spark = raw.sparkSession
    features_path = f"{out_dir}/features"
    quarantine_path = f"{out_dir}/quarantine"
    processed = F.lit(dt.datetime.now(dt.timezone.utc)).alias("processed_at")
    staged = survey.stage_survey(raw)
    quarantined = staged.where(F.col("eligible") & F.col("quarantined")).select(
        "record_id",
        "source_file",
        "reasons",
        F.col("estrato").cast("string"),
        F.col("altitud").cast("string"),
        F.col("hs05_0097").cast("string"),
        "survey_year",
        processed,
    )

    def quarantine() -> None:
        quarantined.write.mode("append").parquet(f"{quarantine_path}/rows")
        raw.select("source_file", processed).distinct().write.mode("append").parquet(f"{quarantine_path}/files")

    with ThreadPoolExecutor(max_workers=1) as pool:
        aside = pool.submit(quarantine)
        write_partitioned(survey.clean_feature_table(raw), features_path, ["survey_year"])
        aside.result()
    written = spark.read.parquet(features_path).select(
        "row_id", F.col("survey_year").cast("int"), *preset.DERIVED_COLUMNS
    )
    audit = survey.survey_row_audit(raw, written)
    return PreprocessResult(
        features_path=features_path,
        quarantine_path=quarantine_path,
        features=written,
        audit=audit,
        class_counts=profile.class_distribution(written),
    )


def quarantined_rows(spark: SparkSession, out_dir: str) -> DataFrame:
    """Rows in quarantine under ``out_dir``: those found when their source file was last processed."""
    files = spark.read.parquet(f"{out_dir}/quarantine/files")
    last = files.groupBy("source_file").agg(F.max("processed_at").alias("processed_at"))
    return spark.read.schema(QUARANTINE_SCHEMA).parquet(f"{out_dir}/quarantine/rows").join(last, ["source_file", "processed_at"])


def preprocess_survey(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Build and write the clean yearly feature table; returns the table as written.

    The row audit and the class counts of the run are added to ``audit`` and
    ``class_counts`` under ``out_dir``.
    """
    out_dir = out_dir or scratch_path(spark, "preprocess")
    result = run_preprocess(raw_survey(spark, root), out_dir)
    for name, report in (("audit", result.audit), ("class_counts", result.class_counts)):
        report.withColumn("processed_at", F.current_timestamp()).write.mode("append").parquet(f"{out_dir}/{name}")
    return result.features
