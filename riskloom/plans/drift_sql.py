"""Reference SQL (DuckDB dialect) stating what the drift jobs return."""

from __future__ import annotations

from riskloom.plans.survey_sql import STAGED_SURVEY


def _r(expr: str, places: int) -> str:
    scale = 10**places
    return f"round_even(({expr}) * {scale}, 0) / {scale}"


# Per-year statistics joined to the baseline of the latest earlier year.
_YEAR_DRIFT = f"""WITH {STAGED_SURVEY}, stats AS (
  SELECT survey_year, count(*) AS n_rows,
    count(*) FILTER (WHERE label = 0) AS n0, count(*) FILTER (WHERE label = 1) AS n1,
    count(*) FILTER (WHERE label = 2) AS n2,
    avg(bmi) AS bmi_avg, stddev_samp(bmi) AS bmi_sd, avg(weight_kg) AS weight_avg, avg(height_cm) AS height_avg
  FROM clean GROUP BY survey_year
), based AS (
  SELECT s.*, (SELECT max(b.survey_year) FROM baselines b WHERE b.survey_year < s.survey_year) AS base_year
  FROM stats s
), yd AS (
  SELECT x.*, b.bmi_mean AS bmi_base, b.share2 AS share2_base,
    CAST(x.n2 AS DOUBLE) / x.n_rows AS share2_raw
  FROM based x LEFT JOIN baselines b ON b.survey_year = x.base_year
), ruled AS (
  SELECT *,
    coalesce(abs(bmi_avg - bmi_base) / bmi_base > CAST(0.10 AS DOUBLE), FALSE) AS bmi_alert,
    coalesce(abs(share2_raw - share2_base) > CAST(0.15 AS DOUBLE), FALSE) AS share2_alert
  FROM yd
)"""

_SHARES = (
    "map_from_entries(list_filter([CASE WHEN n0 > 0 THEN {'key': 0, 'value': "
    + _r("CAST(n0 AS DOUBLE) / n_rows", 4)
    + "} END, CASE WHEN n1 > 0 THEN {'key': 1, 'value': "
    + _r("CAST(n1 AS DOUBLE) / n_rows", 4)
    + "} END, CASE WHEN n2 > 0 THEN {'key': 2, 'value': "
    + _r("CAST(n2 AS DOUBLE) / n_rows", 4)
    + "} END], lambda x: x IS NOT NULL))"
)

MEAN_DRIFT = f"""{_YEAR_DRIFT}
SELECT survey_year, base_year, {_r('bmi_avg', 4)} AS bmi_mean, bmi_base,
  {_r('100.0 * abs(bmi_avg - bmi_base) / bmi_base', 2)} AS change_pct,
  CAST(10.0 AS DOUBLE) AS threshold_pct, bmi_alert AS alert
FROM ruled"""

CLASS_SHARE_DRIFT = f"""{_YEAR_DRIFT}
SELECT survey_year, base_year, {_r('share2_raw', 4)} AS share2, share2_base,
  {_r('abs(share2_raw - share2_base)', 4)} AS change, CAST(0.15 AS DOUBLE) AS threshold,
  share2_alert AS alert, {_SHARES} AS shares
FROM ruled"""

DRIFT_ALERT_ROLLUP = f"""{_YEAR_DRIFT}
SELECT survey_year, bmi_alert, share2_alert, bmi_alert OR share2_alert AS any_alert,
  CAST(CAST(bmi_alert AS INTEGER) + CAST(share2_alert AS INTEGER) AS INTEGER) AS n_alerts
FROM ruled"""

REFRESH_BASELINE = f"""{_YEAR_DRIFT}
SELECT survey_year, {_r('bmi_avg', 4)} AS bmi_mean, {_r('bmi_sd', 4)} AS bmi_std,
  {_r('weight_avg', 4)} AS weight_mean,
  {_r('CAST(n0 AS DOUBLE) / n_rows', 4)} AS share0, {_r('CAST(n1 AS DOUBLE) / n_rows', 4)} AS share1,
  {_r('CAST(n2 AS DOUBLE) / n_rows', 4)} AS share2
FROM ruled"""

PREDICTION_DRIFT_REPORT = f"""WITH uniq AS (
  SELECT DISTINCT ON (prediction_id) * FROM prediction_log
), stats AS (
  SELECT model_version, count(*) AS n_rows,
    count(*) FILTER (WHERE predicted_class = 0) AS n0, count(*) FILTER (WHERE predicted_class = 1) AS n1,
    count(*) FILTER (WHERE predicted_class = 2) AS n2, avg(bmi) AS bmi_avg
  FROM uniq GROUP BY model_version
), base AS (SELECT bmi_mean AS b_bmi, share2 AS b_share2 FROM baselines WHERE survey_year = 2024)
SELECT model_version, n_rows AS n_predictions, {_r('bmi_avg', 4)} AS bmi_mean,
  {_r('100.0 * abs(bmi_avg - b_bmi) / b_bmi', 2)} AS bmi_change_pct,
  coalesce(abs(bmi_avg - b_bmi) / b_bmi > CAST(0.10 AS DOUBLE), FALSE) AS bmi_alert,
  {_r('CAST(n2 AS DOUBLE) / n_rows', 4)} AS share2,
  {_r('abs(CAST(n2 AS DOUBLE) / n_rows - b_share2)', 4)} AS share2_change,
  coalesce(abs(CAST(n2 AS DOUBLE) / n_rows - b_share2) > CAST(0.15 AS DOUBLE), FALSE) AS share2_alert,
  {_SHARES} AS shares
FROM stats LEFT JOIN base ON TRUE"""

TRAINING_SERVING_SKEW = f"""WITH {STAGED_SURVEY}, served AS (
  UNPIVOT (
    SELECT model_version, bmi, weight_kg, height_cm, CAST(anemia AS DOUBLE) AS anemia, CAST(urban AS DOUBLE) AS urban,
      CAST(high_altitude AS DOUBLE) AS high_altitude, CAST(pregnant AS DOUBLE) AS pregnant, CAST(region AS DOUBLE) AS region,
      CAST(zone AS DOUBLE) AS zone
    FROM (SELECT DISTINCT ON (prediction_id) * FROM prediction_log)
  ) ON COLUMNS(* EXCLUDE model_version) INTO NAME feature VALUE x
), surveyed AS (
  UNPIVOT (
    SELECT CAST(bmi AS DOUBLE) AS bmi, CAST(weight_kg AS DOUBLE) AS weight_kg, CAST(height_cm AS DOUBLE) AS height_cm,
      CAST(anemia AS DOUBLE) AS anemia, CAST(urban AS DOUBLE) AS urban, CAST(high_altitude AS DOUBLE) AS high_altitude,
      CAST(pregnant AS DOUBLE) AS pregnant, CAST(region AS DOUBLE) AS region, CAST(zone AS DOUBLE) AS zone
    FROM clean WHERE survey_year = 2024
  ) ON COLUMNS(*) INTO NAME feature VALUE x
), versions AS (SELECT DISTINCT model_version FROM served), both_sides AS (
  SELECT model_version, feature, x, 1 AS a, 0 AS b FROM served
  UNION ALL SELECT model_version, feature, x, 0, 1 FROM surveyed, versions
), steps AS (
  SELECT *, sum(a) OVER up AS a_upto, sum(b) OVER up AS b_upto, sum(a) OVER own AS a_all, sum(b) OVER own AS b_all
  FROM both_sides
  WINDOW up AS (PARTITION BY model_version, feature ORDER BY x), own AS (PARTITION BY model_version, feature)
)
SELECT model_version, feature, CAST(sum(a) AS BIGINT) AS n_served, CAST(sum(b) AS BIGINT) AS n_survey,
  avg(x) FILTER (WHERE a = 1) AS mean_served, avg(x) FILTER (WHERE b = 1) AS mean_survey,
  max(abs(CAST(a_upto AS DOUBLE) / a_all - CAST(b_upto AS DOUBLE) / nullif(b_all, 0))) AS distance
FROM steps GROUP BY ALL"""
