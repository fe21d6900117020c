"""High-risk prevalence compared between regions, years and population groups, from one table of counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions import safe_ratio

#: Standard errors from which a difference is notable, and the width of confidence limits.
NORMAL_95 = 1.96

RISK_FACTORS = ("anemia", "urban", "high_altitude", "pregnant")


def program_impact_by_region(features: DataFrame, high: int = 2) -> DataFrame:
    """Change of high-risk prevalence in each region since its previous survey, against the change in all other regions.

    ``excess`` is the region's change beyond that of the others between the same two years, ``se`` its standard error,
    and ``notable`` marks an excess of more than 1.96 of them. Windows run over one row per region and year.
    """
    cells = features.groupBy("region", "survey_year").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("label") == high).alias("h")
    )
    years = cells.groupBy("survey_year").agg(F.sum("n").alias("all_n"), F.sum("h").alias("all_h"))
    before = Window.partitionBy("region").orderBy("survey_year")
    pairs = cells.select("*", *[F.lag(c).over(before).alias(f"previous_{c}") for c in ("survey_year", "n", "h")])
    pairs = pairs.where(F.col("previous_survey_year").isNotNull()).join(years, "survey_year")
    pairs = pairs.join(years.select([F.col(c).alias(f"previous_{c}") for c in years.columns]), "previous_survey_year")

    groups = {
        "own": (F.col("h"), F.col("n")),
        "own_before": (F.col("previous_h"), F.col("previous_n")),
        "rest": (F.col("all_h") - F.col("h"), F.col("all_n") - F.col("n")),
        "rest_before": (F.col("previous_all_h") - F.col("previous_h"), F.col("previous_all_n") - F.col("previous_n")),
    }
    share = {name: safe_ratio(h, n) for name, (h, n) in groups.items()}
    variance = sum(safe_ratio(share[name] * (1 - share[name]), n) for name, (_, n) in groups.items())
    found = pairs.select(
        "region",
        "survey_year",
        F.col("previous_survey_year").alias("previous_year"),
        F.col("n").alias("n_rows"),
        share["own"].alias("share_high"),
        share["own_before"].alias("previous_share"),
        (share["own"] - share["own_before"]).alias("change"),
        (share["rest"] - share["rest_before"]).alias("rest_change"),
        F.sqrt(variance).alias("se"),
    )
    excess = F.col("change") - F.col("rest_change")
    return found.select(*found.columns[:-1], excess.alias("excess"), "se", (F.abs(excess) > NORMAL_95 * F.col("se")).alias("notable"))


def risk_factor_associations(features: DataFrame, factors: Sequence[str] = RISK_FACTORS, high: int = 2) -> DataFrame:
    """Odds ratios of high risk for rows with a factor, per survey year: crude, and pooled over regions.

    The pooled ratio is that of Mantel and Haenszel, with limits from the variance by Robins, Breslow and Greenland.
    Rows are counted once per year and region; a ratio with divisor 0 is null.
    """
    cell = {"a": (1, True), "b": (1, False), "c": (0, True), "d": (0, False)}

    def count(factor: str, exposed: int, sick: bool) -> Column:
        return F.count_if((F.col(factor) == exposed) & ((F.col("label") == high) == F.lit(sick)))

    wide = features.groupBy("survey_year", "region").agg(
        *[count(f, *which).cast("double").alias(f"{f}_{c}") for f in factors for c, which in cell.items()]
    )
    long = wide.select("survey_year", F.inline(F.array(*[
        F.struct(F.lit(f).alias("factor"), *[F.col(f"{f}_{c}").alias(c) for c in cell]) for f in factors
    ])))
    a, b, c, d = map(F.col, cell)
    n = a + b + c + d
    terms = {
        "r": a * d / n, "s": b * c / n,
        "v_r": (a + d) * a * d / (n * n), "v_s": (b + c) * b * c / (n * n), "v_rs": ((a + d) * b * c + (b + c) * a * d) / (n * n),
    }
    total = long.where(n > 0).groupBy("survey_year", "factor").agg(
        *[F.sum(x).alias(x) for x in cell], *[F.sum(term).alias(name) for name, term in terms.items()]
    )
    r, s = F.col("r"), F.col("s")
    ratio = F.try_divide(r, s)
    v = F.try_divide("v_r", 2 * r * r) + F.try_divide("v_rs", 2 * r * s) + F.try_divide("v_s", 2 * s * s)
    return total.select(
        "survey_year",
        "factor",
        (a + b).cast("bigint").alias("n_exposed"),
        (c + d).cast("bigint").alias("n_unexposed"),
        F.try_divide(a * d, b * c).alias("crude_or"),
        ratio.alias("adjusted_or"),
        (ratio * F.exp(-NORMAL_95 * F.sqrt(v))).alias("ci_low"),
        (ratio * F.exp(NORMAL_95 * F.sqrt(v))).alias("ci_high"),
    )
