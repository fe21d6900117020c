"""Survey years replayed in one store, with a stop before the last year."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from riskloom.models.data import prepare_year, prepare_years
from riskloom.plans import survey
from riskloom.session import scratch_path
from riskloom.sources.tables import read_table


def some_years(spark, root, *years):
    """A folder of tables that has only the given survey years."""
    folder = scratch_path(spark, "test-survey")
    survey = read_table(spark, root, "survey_responses")
    survey.where(F.col("source_file").rlike("|".join(map(str, years)))).write.parquet(f"{folder}/survey_responses.parquet")
    read_table(spark, root, "baselines").write.parquet(f"{folder}/baselines.parquet")
    return folder


def test_years_prepared_together_get_the_data_of_each_alone(spark, sf0001):
    features = survey.clean_features(spark, sf0001).checkpoint()
    split, together = prepare_years(features, [2021, 2023])
    for data in together:
        own = prepare_year(features, data.year)
        assert (data.n_rows, data.weights) == (own.n_rows, own.weights)
        assert data.means == pytest.approx(own.means) and data.scales == pytest.approx(own.scales)
        assert data.split.select(own.split.columns).collect() == own.split.collect()
        own.release()
    split.unpersist()
