"""Hyperparameter searches of each family, scored by validation macro F1.

Each search fits every trial on train rows only and keeps the earliest trial
with the largest F1 above 0, else the family's fallback, as the final
settings.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from riskloom import preset
from riskloom.models import families
from riskloom.models.data import YearData
from riskloom.operators import bayes


def _mark(trials: list[dict], fallback_index: int | None, key_match=None) -> list[dict]:
    chosen = families.choose(trials)
    if chosen is None and key_match is not None:
        chosen = next((i for i, t in enumerate(trials) if key_match(t)), fallback_index)
    if chosen is None:
        chosen = fallback_index
    return [{**t, "chosen": i == chosen} for i, t in enumerate(trials)]


def chosen(trials: list[dict]) -> dict:
    return next(t for t in trials if t["chosen"])


def tune_tree(data: YearData, depths=preset.TREE_DEPTHS, grown: PipelineModel | None = None) -> list[dict]:
    """Depth trials of the decision tree (leaf minimum kept, no split minimum), from one tree of the largest depth.

    ``grown`` is that tree, where it is fitted already.
    """
    trials = [{"trial_no": i, "max_depth": d} for i, d in enumerate(depths, start=1)]
    scores = families.tree_scores(data, depths) if grown is None else families.tree_scores(data, depths, grown)
    scored = [{**t, "val_f1_macro": scores[t["max_depth"]]} for t in trials]
    return _mark(scored, None, lambda t: t["max_depth"] == preset.TREE_FALLBACK_DEPTH)


def tune_forest(data: YearData, sizes=preset.FOREST_SIZES, depths=preset.FOREST_DEPTHS) -> list[dict]:
    """Two-stage forest search: sizes at depth 10, then depths with the chosen size; no leaf minimum.

    All trials are parts of one forest of the largest size and depth.
    """
    first = preset.FOREST_SEARCH_DEPTH
    scores = families.forest_scores(data, sizes, sorted({first, *depths}))

    def trials(stage: int, start: int, settings: list[tuple[int, int]]) -> list[dict]:
        return [{"trial_no": i, "stage": stage, "n_trees": n, "max_depth": d, "val_f1_macro": scores[n, d]}
                for i, (n, d) in enumerate(settings, start=start)]

    s1 = _mark(trials(1, 1, [(n, first) for n in sizes]), None, lambda t: t["n_trees"] == preset.FOREST_FALLBACK_SIZE)
    n_trees = chosen(s1)["n_trees"]
    s2 = trials(2, len(sizes) + 1, [(n_trees, d) for d in depths])
    return s1 + _mark(s2, None, lambda t: t["max_depth"] == preset.FOREST_FALLBACK_DEPTH)


def forest_settings(trials: list[dict]) -> tuple[int, int]:
    """Tree count and depth chosen by a forest search."""
    s1 = [t for t in trials if t["stage"] == 1 and t["chosen"]]
    s2 = [t for t in trials if t["stage"] == 2 and t["chosen"]]
    n = s1[0]["n_trees"] if s1 else preset.FOREST_FALLBACK_SIZE
    d = s2[0]["max_depth"] if s2 else preset.FOREST_FALLBACK_DEPTH
    return n, d


def tune_boosting(data: YearData, rates=preset.BOOST_RATES, rounds: int = preset.BOOST_SEARCH_ROUNDS) -> list[dict]:
    """Learning-rate trials of the boosted family, fitted together; each has its ``model``."""
    models = families.boosted_trees(data, rounds, rates)
    scores = families.trial_scores(models, data)
    scored = [{"trial_no": i, "learning_rate": float(r), "model": m, "val_f1_macro": f1}
              for i, (r, m, f1) in enumerate(zip(rates, models, scores), start=1)]
    return _mark(scored, None, lambda t: t["learning_rate"] == preset.BOOST_FALLBACK_RATE)


def tune_naive_bayes(data: YearData, smoothings=preset.NB_SMOOTHINGS) -> list[dict]:
    """Variance-smoothing trials of Gaussian naive Bayes, all scored in one pass over validation rows."""
    prefix = families.input_stages(data, scaled=True)[:1]

    def scaled(name: str):
        return families.apply(prefix, data.part(name)).select(
            "survey_year", "label", *[F.col(f"z_{f}").alias(f) for f in preset.FEATURES]
        )

    f1 = {int(r["trial_no"]): float(r["val_f1_macro"])
          for r in bayes.nb_trial_f1(scaled("train"), scaled("validation"), list(smoothings)).collect()}
    scored = [{"trial_no": i, "var_smoothing": float(v), "val_f1_macro": f1.get(i, 0.0)}
              for i, v in enumerate(smoothings, start=1)]
    return _mark(scored, preset.NB_FALLBACK_TRIAL - 1)
