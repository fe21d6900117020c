"""Which trial a search marks, with invented scores; scores of trials and epochs against models of their own."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest

from riskloom.models import families, search
from riskloom.plans import training


@pytest.fixture
def scores(monkeypatch):
    """A dict from a trial's depth, or size and depth, to its validation score; others score 0."""
    given: dict = defaultdict(float)
    monkeypatch.setattr(families, "tree_scores", lambda data, depths: given)
    monkeypatch.setattr(families, "forest_scores", lambda data, sizes, depths: given)
    return given


def test_tree_search_marks_the_earliest_best_depth(scores):
    scores.update({4: 0.4, 6: 0.6, 7: 0.6})
    trials = search.tune_tree(None)
    assert [t["max_depth"] for t in trials] == [3, 4, 5, 6, 7, 8]
    assert [t["trial_no"] for t in trials if t["chosen"]] == [4]


def test_tree_search_falls_back_without_a_useful_trial(scores):
    assert [t["max_depth"] for t in search.tune_tree(None) if t["chosen"]] == [3]


def test_forest_search_takes_the_size_of_its_first_stage(scores):
    scores.update({(200, 10): 0.5, (200, 15): 0.7, (200, 12): 0.6, (300, 8): 0.9})
    trials = search.tune_forest(None)
    assert [(t["stage"], t["n_trees"], t["max_depth"]) for t in trials if t["chosen"]] == [(1, 200, 10), (2, 200, 15)]
    assert {t["n_trees"] for t in trials if t["stage"] == 2} == {200}


def test_forest_search_falls_back_in_both_stages(scores):
    trials = search.tune_forest(None)
    assert [(t["stage"], t["n_trees"], t["max_depth"]) for t in trials if t["chosen"]] == [(1, 100, 10), (2, 100, 10)]


@pytest.fixture(scope="module")
def year(spark, sf0001):
    data = training.year_data(spark, sf0001)
    yield data
    data.release()


def test_tree_trials_score_as_trees_fitted_for_their_depth(year):
    depths = [2, 3, 5]
    own = {d: families.macro_f1(families.predict(families.fit_tree(year, d, min_split=0), year.part("validation"))) for d in depths}
    assert families.tree_scores(year, depths) == pytest.approx(own)


@pytest.mark.parametrize("min_split", [0, 50])
def test_a_deep_tree_cut_off_is_the_tree_fitted_for_that_depth(year, min_split):
    deep = families.fit_tree(year, 6, min_split=0)
    for depth in (1, 3, 6):
        cut, own = (families.fit_tree(year, depth, min_split=min_split, grown=g) for g in (deep, None))
        cut, own = (next(s for s in m.stages if hasattr(s, "toDebugString")).toDebugString.split("\n", 1)[1] for m in (cut, own))
        assert cut == own


def test_boosting_trials_are_scored_as_each_model_alone(year):
    models = families.boosted_trees(year, 3, [0.5, 0.1])
    own = [families.macro_f1(families.predict(m, year.part("validation"))) for m in models]
    assert families.trial_scores(models, year) == pytest.approx(own)


def test_forest_trials_score_as_the_first_trees_of_the_forest(year):
    scores = families.forest_scores(year, [4, 9], [3, 6])
    assert set(scores) == {(4, 3), (4, 6), (9, 3), (9, 6)}
    own = families.fit_forest(year, 4, 6, min_leaf=1)
    assert scores[4, 6] == pytest.approx(families.macro_f1(families.predict(own, year.part("validation"))))
