"""Cutoffs, distribution distances and group comparisons on small rows made up for the tests."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from riskloom.operators import population, screening


def test_cutoff_flags_equal_scores_together(spark):
    rows = [("a", 2, 0.9), ("a", 2, 0.6), ("a", 2, 0.4), ("a", 0, 0.6), ("a", 1, 0.2), ("b", 0, 0.5)]
    scores = spark.createDataFrame(rows, "run_id string, label int, p double").withColumn("probability", F.array(F.lit(0.0), F.lit(0.0), "p"))
    at = lambda target: {r.run_id: r for r in screening.screening_cutoffs(scores, target).collect()}
    found = at(0.6)
    assert tuple(found["a"])[1:5] == (5, 3, 0.6, 3)
    assert [found["a"][c] for c in ("sensitivity", "specificity", "precision")] == pytest.approx([2 / 3, 0.5, 2 / 3])
    assert tuple(found["b"])[1:] == (1, 0, None, None, None, None, None)
    cutoffs = [at(t)["a"].cutoff for t in (0.1, 0.5, 0.7, 1.0)]
    assert cutoffs == [0.9, 0.6, 0.4, 0.4]


def people(spark, cells):
    """One row per person from (year, region, factor, label, count)."""
    rows = [(y, r, f, k) for y, r, f, k, n in cells for _ in range(n)]
    return spark.createDataFrame(rows, "survey_year int, region int, anemia int, label int")


def test_odds_ratio_of_one_region_is_the_crude_one(spark):
    one = people(spark, [(2020, 1, 1, 2, 10), (2020, 1, 1, 0, 5), (2020, 1, 0, 2, 4), (2020, 1, 0, 1, 12), (2021, 1, 1, 2, 3)])
    found = {r.survey_year: r for r in population.risk_factor_associations(one, ["anemia"]).collect()}
    assert found[2020].crude_or == pytest.approx(6.0) == found[2020].adjusted_or
    spread = 1.96 * math.sqrt(1 / 10 + 1 / 5 + 1 / 4 + 1 / 12)
    assert [math.log(found[2020].ci_low / 6), math.log(found[2020].ci_high / 6)] == pytest.approx([-spread, spread])
    assert tuple(found[2021])[2:] == (3, 0, None, None, None, None)


def test_impact_does_not_depend_on_region_numbers(spark):
    cells = [(y, r, 0, k, 5 + (3 * y + 2 * r + k * r) % 7) for y in (2018, 2020, 2021) for r in (1, 2, 3) for k in (0, 2) if (y, r) != (2020, 2)]
    rows = people(spark, cells + [(2021, 4, 0, 2, 3)])
    found = population.program_impact_by_region(rows)
    other = population.program_impact_by_region(rows.withColumn("region", 10 - F.col("region"))).withColumn("region", 10 - F.col("region"))
    key = lambda r: (r.region, r.survey_year)
    assert sorted(found.collect(), key=key) == sorted(other.collect(), key=key)
    assert {key(r): r.previous_year for r in found.collect()}[2, 2021] == 2018
    assert not found.where("region = 4").count()
    alone = population.program_impact_by_region(rows.where("region = 1")).first()
    assert alone.change is not None and (alone.rest_change, alone.excess, alone.se, alone.notable) == (None,) * 4
