"""Reference SQL (DuckDB dialect) stating what the evaluation jobs return."""

from __future__ import annotations

CONFUSION_MATRIX = """SELECT run_id, label, prediction, count(*) AS n FROM holdout_scores GROUP BY ALL"""

ACCURACY_BY_RUN = """SELECT run_id, count(*) AS n_rows, count(*) FILTER (WHERE label = prediction) AS n_correct,
  CAST(count(*) FILTER (WHERE label = prediction) AS DOUBLE) / count(*) AS accuracy
FROM holdout_scores GROUP BY run_id"""

# Classes taking part in each run with their tp, fp, fn and F1.
_PER_CLASS = """WITH classes AS (
  SELECT DISTINCT run_id, label AS class FROM holdout_scores
  UNION SELECT DISTINCT run_id, prediction FROM holdout_scores
), pc AS (
  SELECT c.run_id, c.class,
    count(*) FILTER (WHERE h.label = c.class AND h.prediction = c.class) AS tp,
    count(*) FILTER (WHERE h.label <> c.class AND h.prediction = c.class) AS fp,
    count(*) FILTER (WHERE h.label = c.class AND h.prediction <> c.class) AS fn
  FROM classes c JOIN holdout_scores h ON h.run_id = c.run_id
  GROUP BY c.run_id, c.class
), f1 AS (
  SELECT *, tp + fn AS support,
    coalesce(CAST(2 * tp AS DOUBLE) / nullif(2 * tp + fp + fn, 0), 0.0) AS f1
  FROM pc
)"""

F1_PER_CLASS = f"""{_PER_CLASS}
SELECT run_id, CAST(class AS INTEGER) AS class, tp, fp, fn, support, f1 FROM f1"""

F1_MACRO_BY_RUN = f"""{_PER_CLASS}
SELECT run_id, CAST(count(*) AS INTEGER) AS n_classes, avg(f1) AS f1_macro FROM f1 GROUP BY run_id"""

F1_WEIGHTED_BY_RUN = f"""{_PER_CLASS}
SELECT run_id, sum(f1 * support) / sum(support) AS f1_weighted FROM f1 GROUP BY run_id"""

# One-versus-rest ROC area per run and class from counts per distinct score.
_AUC = """WITH ks AS (
  SELECT run_id, k - 1 AS k, probability[k] AS score, label = k - 1 AS pos
  FROM holdout_scores, range(1, 4) AS t(k)
), per_score AS (
  SELECT run_id, k, score, count(*) FILTER (WHERE pos) AS p, count(*) FILTER (WHERE NOT pos) AS q
  FROM ks GROUP BY ALL
), run_k AS (
  SELECT run_id, k, p, q,
    coalesce(sum(q) OVER (PARTITION BY run_id, k ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
      AS neg_below
  FROM per_score
), areas AS (
  SELECT run_id, k,
    CASE WHEN sum(p) > 0 AND sum(q) > 0 THEN sum(p * (neg_below + q / 2.0)) / (sum(p) * sum(q)) END AS auc
  FROM run_k GROUP BY run_id, k
), wide AS (
  SELECT run_id, max(auc) FILTER (WHERE k = 0) AS auc_class0, max(auc) FILTER (WHERE k = 1) AS auc_class1,
    max(auc) FILTER (WHERE k = 2) AS auc_class2
  FROM areas GROUP BY run_id
)"""

AUC_OVR_BY_RUN = f"""{_AUC}
SELECT run_id, auc_class0, auc_class1, auc_class2, (auc_class0 + auc_class1 + auc_class2) / 3 AS auc_macro
FROM wide"""


def _r(expr: str) -> str:
    return f"round_even(({expr}) * 10000, 0) / 10000"


METRICS_REPORT = f"""{_PER_CLASS}, summary AS (
  SELECT run_id, avg(f1) AS f1_macro, sum(f1 * support) / sum(support) AS f1_weighted,
    max(f1) FILTER (WHERE class = 0) AS f1_class0, max(f1) FILTER (WHERE class = 1) AS f1_class1,
    max(f1) FILTER (WHERE class = 2) AS f1_class2
  FROM f1 GROUP BY run_id
), acc AS (
  SELECT run_id, count(*) AS n_rows,
    CAST(count(*) FILTER (WHERE label = prediction) AS DOUBLE) / count(*) AS accuracy
  FROM holdout_scores GROUP BY run_id
), auc AS (
  {_AUC}
  SELECT run_id, (auc_class0 + auc_class1 + auc_class2) / 3 AS auc_macro FROM wide
)
SELECT a.run_id, a.n_rows, {_r('a.accuracy')} AS accuracy, {_r('s.f1_macro')} AS f1_macro,
  {_r('s.f1_weighted')} AS f1_weighted, {_r('u.auc_macro')} AS auc_macro, {_r('s.f1_class0')} AS f1_class0,
  {_r('s.f1_class1')} AS f1_class1, {_r('s.f1_class2')} AS f1_class2
FROM acc a JOIN summary s USING (run_id) LEFT JOIN auc u USING (run_id)"""

SCREENING_CUTOFFS = """WITH scored AS (
  SELECT run_id, probability[3] AS score, label = 2 AS high FROM holdout_scores
), totals AS (
  SELECT run_id, count(*) AS n_rows, count(*) FILTER (WHERE high) AS n_positive FROM scored GROUP BY run_id
), flagged AS (
  SELECT run_id, score, count(*) OVER down AS n, count(*) FILTER (WHERE high) OVER down AS p
  FROM scored WINDOW down AS (PARTITION BY run_id ORDER BY score DESC)
), best AS (
  SELECT run_id, max(score) AS cutoff FROM flagged JOIN totals USING (run_id)
  WHERE n_positive > 0 AND CAST(p AS DOUBLE) / n_positive >= CAST(0.9 AS DOUBLE) GROUP BY run_id
), chosen AS (SELECT DISTINCT run_id, cutoff, n, p FROM best JOIN flagged USING (run_id) WHERE score = cutoff)
SELECT run_id, n_rows, n_positive, cutoff, n AS n_flagged, CAST(p AS DOUBLE) / n_positive AS sensitivity,
  CAST(n_rows - n_positive - (n - p) AS DOUBLE) / nullif(n_rows - n_positive, 0) AS specificity, CAST(p AS DOUBLE) / n AS precision
FROM totals LEFT JOIN chosen USING (run_id)"""
