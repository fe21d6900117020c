"""Reference SQL (DuckDB dialect) stating what the preparation jobs return."""

from __future__ import annotations

from riskloom import preset
from riskloom.plans.survey_sql import STAGED_SURVEY

_F = preset.FEATURES

STRATIFIED_SPLIT = f"""WITH {STAGED_SURVEY}, ranked AS (
  SELECT row_id, survey_year, label,
    row_number() OVER (PARTITION BY survey_year, label ORDER BY md5('42:' || CAST(row_id AS VARCHAR)), row_id) AS r,
    count(*) OVER (PARTITION BY survey_year, label) AS n
  FROM clean
), cut AS (SELECT *, (3 * n + 9) // 10 AS h FROM ranked)
SELECT row_id, survey_year, label,
  CASE WHEN r <= n - h THEN 'train' WHEN r <= n - h + h // 2 THEN 'validation' ELSE 'test' END AS split
FROM cut"""

_STATS_COLS = ", ".join(f"avg({f}) AS mean_{f}, stddev_pop({f}) AS std_{f}" for f in _F)
_SCALE_COLS = ", ".join(f"CASE WHEN std_{f} = 0 THEN 1.0 ELSE std_{f} END AS scale_{f}" for f in _F)

# Per-year means, population deviations and scales of the features.
_SCALING = f"""stats AS (
  SELECT survey_year, {_STATS_COLS} FROM clean GROUP BY survey_year
), scaling AS (SELECT *, {_SCALE_COLS} FROM stats)"""

_LONG = "\n  UNION ALL ".join(
    f"SELECT survey_year, '{f}' AS feature, mean_{f} AS mean, std_{f} AS std, scale_{f} AS scale FROM scaling"
    for f in _F
)

FEATURE_SCALING_STATS = f"""WITH {STAGED_SURVEY}, {_SCALING}
{_LONG}"""

_STD_COLS = ", ".join(f"(c.{f} - s.mean_{f}) / s.scale_{f} AS {f}" for f in _F)

_STANDARDIZED = f"""std_rows AS (
  SELECT c.row_id, c.survey_year, c.label, {_STD_COLS}
  FROM clean c JOIN scaling s USING (survey_year)
)"""

STANDARDIZE_FEATURES = f"""WITH {STAGED_SURVEY}, {_SCALING}, {_STANDARDIZED}
SELECT * FROM std_rows"""

CLASS_WEIGHTS = f"""WITH {STAGED_SURVEY}, c AS (SELECT survey_year, label, count(*) AS n_class FROM clean GROUP BY ALL)
SELECT survey_year, label, n_class,
  CAST(sum(n_class) OVER (PARTITION BY survey_year) AS DOUBLE) / (3.0 * n_class) AS weight
FROM c"""

_NB_LONG = "\n  UNION ALL ".join(
    f"SELECT survey_year, label, '{f}' AS feature, {f} AS x FROM std_rows" for f in _F
)

_NB = f"""long AS (
  {_NB_LONG}
), yvar AS (
  SELECT survey_year, max(v) * CAST(1e-9 AS DOUBLE) AS eps
  FROM (SELECT survey_year, feature, var_pop(x) AS v FROM long GROUP BY ALL) GROUP BY survey_year
), yn AS (SELECT survey_year, count(*) AS n FROM std_rows GROUP BY survey_year),
cn AS (SELECT survey_year, label, count(*) AS nk FROM std_rows GROUP BY ALL),
model AS (
  SELECT l.survey_year, l.label, l.feature, CAST(cn.nk AS DOUBLE) / yn.n AS prior, avg(l.x) AS mean,
    var_pop(l.x) + yvar.eps AS variance
  FROM long l JOIN yvar USING (survey_year) JOIN yn USING (survey_year) JOIN cn USING (survey_year, label)
  GROUP BY l.survey_year, l.label, l.feature, cn.nk, yn.n, yvar.eps
)"""

FIT_GAUSSIAN_NB = f"""WITH {STAGED_SURVEY}, {_SCALING}, {_STANDARDIZED}, {_NB}
SELECT * FROM model"""

_ROW_LONG = "\n  UNION ALL ".join(
    f"SELECT row_id, survey_year, '{f}' AS feature, {f} AS x FROM std_rows" for f in _F
)

GAUSSIAN_NB_SCORES = f"""WITH {STAGED_SURVEY}, {_SCALING}, {_STANDARDIZED}, {_NB}, row_long AS (
  {_ROW_LONG}
), scored AS (
  SELECT l.row_id, m.label AS k,
    ln(any_value(m.prior)) - 0.5 * sum(ln(2 * pi() * m.variance) + (l.x - m.mean) * (l.x - m.mean) / m.variance) AS s
  FROM row_long l JOIN model m ON m.survey_year = l.survey_year AND m.feature = l.feature
  GROUP BY l.row_id, m.label
), soft AS (
  SELECT row_id, k, exp(s - max(s) OVER (PARTITION BY row_id)) AS e FROM scored
), probs AS (
  SELECT row_id,
    coalesce(max(e) FILTER (WHERE k = 0), 0.0) / sum(e) AS p0,
    coalesce(max(e) FILTER (WHERE k = 1), 0.0) / sum(e) AS p1,
    coalesce(max(e) FILTER (WHERE k = 2), 0.0) / sum(e) AS p2
  FROM soft GROUP BY row_id
)
SELECT r.row_id, r.survey_year, r.label, p.p0, p.p1, p.p2,
  CAST(CASE WHEN p.p0 >= p.p1 AND p.p0 >= p.p2 THEN 0 WHEN p.p1 >= p.p2 THEN 1 ELSE 2 END AS INTEGER) AS prediction
FROM std_rows r JOIN probs p USING (row_id)"""
