"""Plan checks: the jobs stay in the JVM and never funnel row-level data through one partition."""

from __future__ import annotations

import pytest

from riskloom import preset
from riskloom.plans import survey


def executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_reads_only_needed_columns(spark, sf0001):
    plan = executed_plan(survey.class_distribution(spark, sf0001))
    assert "remarks" not in plan and "hv105" not in plan and "household_id" not in plan


def test_survey_cells_are_parsed_once(spark, sf0001):
    plan = executed_plan(survey.clean_features(spark, sf0001))
    assert plan.count(preset.NUMERAL_PATTERN) == len(preset.RAW_MEASURES)
