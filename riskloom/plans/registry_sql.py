"""Reference SQL (DuckDB dialect) stating what the registry jobs return."""

from __future__ import annotations

_STAGES = """stages AS (
  SELECT model_name, version, arg_min(run_id, event_seq) AS run_id, arg_max(stage, event_seq) AS stage,
    arg_max(event_ts, event_seq) AS since, min(event_ts) AS registered_at
  FROM (SELECT DISTINCT * FROM stage_events) GROUP BY model_name, version
), champ AS (
  SELECT model_name, max(version) AS version FROM stages WHERE stage = 'Production' GROUP BY model_name
), champion AS (
  SELECT c.model_name, c.version, s.run_id, r.survey_year, r.family, r.features, r.accuracy, r.f1_macro,
    r.f1_weighted, r.auc_macro, r.f1_class0, r.f1_class1, r.f1_class2
  FROM champ c JOIN stages s USING (model_name, version) LEFT JOIN model_runs r ON r.run_id = s.run_id
), cand AS (
  SELECT s.model_name, r.survey_year, max(s.version) AS version
  FROM stages s JOIN model_runs r ON r.run_id = s.run_id
  WHERE s.stage IN ('None', 'Staging') GROUP BY s.model_name, r.survey_year
), challenger AS (
  SELECT q.request_id, q.model_name, q.survey_year, c.version, s.run_id, r.f1_macro, r.f1_class1, r.auc_macro,
    r.accuracy
  FROM promotion_requests q
  LEFT JOIN cand c ON c.model_name = q.model_name AND c.survey_year = q.survey_year
  LEFT JOIN stages s ON s.model_name = c.model_name AND s.version = c.version
  LEFT JOIN model_runs r ON r.run_id = s.run_id
)"""

CURRENT_STAGE = f"""WITH {_STAGES}
SELECT model_name, version, run_id, stage, since, registered_at FROM stages"""

CURRENT_CHAMPION = f"""WITH {_STAGES}
SELECT * FROM champion"""

FIND_CHALLENGER = f"""WITH {_STAGES}
SELECT * FROM challenger"""

COMPARE_METRICS = f"""WITH {_STAGES}, m AS (
  SELECT unnest(['f1_macro', 'f1_class1', 'auc_macro', 'accuracy']) AS metric, unnest([1, 2, 3, 4]) AS metric_no
), vals AS (
  SELECT h.request_id, m.metric, m.metric_no,
    coalesce(CASE m.metric WHEN 'f1_macro' THEN h.f1_macro WHEN 'f1_class1' THEN h.f1_class1
                           WHEN 'auc_macro' THEN h.auc_macro ELSE h.accuracy END, 0.0) AS new_value,
    CASE WHEN c.model_name IS NOT NULL THEN
      coalesce(CASE m.metric WHEN 'f1_macro' THEN c.f1_macro WHEN 'f1_class1' THEN c.f1_class1
                             WHEN 'auc_macro' THEN c.auc_macro ELSE c.accuracy END, 0.0) END AS prod_value
  FROM challenger h CROSS JOIN m LEFT JOIN champion c ON c.model_name = h.model_name
  WHERE h.version IS NOT NULL
)
SELECT request_id, metric, CAST(metric_no AS INTEGER) AS metric_no, new_value, prod_value,
  new_value - prod_value AS diff,
  CASE WHEN prod_value IS NULL THEN NULL WHEN new_value - prod_value > 0 THEN 'up' ELSE 'down' END AS direction
FROM vals"""

PROMOTION_GATE = f"""WITH {_STAGES}, g AS (
  SELECT h.request_id, h.model_name, h.survey_year, h.version AS challenger_version,
    c.version AS champion_version,
    CASE WHEN h.version IS NOT NULL THEN coalesce(h.f1_macro, 0.0) END AS f1,
    CASE WHEN c.version IS NOT NULL THEN coalesce(c.f1_macro, 0.0) END AS champion_f1, q.force
  FROM challenger h JOIN promotion_requests q USING (request_id)
  LEFT JOIN champion c ON c.model_name = h.model_name
), d AS (
  SELECT *, CASE WHEN challenger_version IS NULL THEN 'no candidate'
    WHEN f1 < CAST(0.65 AS DOUBLE) THEN 'below floor'
    WHEN champion_version IS NULL THEN 'first version'
    WHEN f1 < champion_f1 - CAST(0.05 AS DOUBLE) THEN 'regression'
    WHEN f1 >= champion_f1 THEN 'improved' ELSE 'tolerated' END AS reason
  FROM g
)
SELECT request_id, model_name, survey_year, challenger_version, champion_version, f1, champion_f1, reason,
  challenger_version IS NOT NULL AND (reason IN ('first version', 'improved', 'tolerated') OR force) AS promoted
FROM d"""

_RANKED = """ranked AS (
  SELECT *, round_even(f1_macro * 10000, 0) / 10000 AS f1r,
    CASE family WHEN 'DecisionTree' THEN 0 WHEN 'RandomForest' THEN 1 WHEN 'GradientBoosting' THEN 2
      WHEN 'MLP' THEN 3 WHEN 'NaiveBayes' THEN 4 ELSE 5 END AS fam
  FROM model_runs WHERE status = 'FINISHED' AND f1_macro IS NOT NULL
), ordered AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY experiment, survey_year
    ORDER BY f1r DESC, fam, family, start_time, run_id) AS INTEGER) AS rank
  FROM ranked
)"""

LEADERBOARD = f"""WITH {_RANKED}
SELECT experiment, survey_year, run_id, family, f1_macro, rank, rank = 1 AS is_best FROM ordered"""

BEST_MODEL = f"""WITH {_RANKED}
SELECT experiment, survey_year, run_id, family, f1_macro FROM ordered WHERE rank = 1"""

REGISTER_NEW_VERSIONS = """WITH new AS (
  SELECT experiment || '_' || family AS model_name, run_id, start_time FROM model_runs
  WHERE status = 'FINISHED' AND run_id NOT IN (SELECT run_id FROM stage_events)
), top AS (SELECT model_name, max(version) AS v0 FROM stage_events GROUP BY model_name),
mx AS (SELECT coalesce(max(event_seq), 0) AS m FROM stage_events),
numbered AS (
  SELECT n.*, coalesce(t.v0, 0) + row_number() OVER (PARTITION BY n.model_name ORDER BY n.start_time, n.run_id)
    AS version
  FROM new n LEFT JOIN top t USING (model_name)
)
SELECT model_name, CAST(version AS INTEGER) AS version, run_id, 'None' AS stage,
  CAST((SELECT m FROM mx) + row_number() OVER (ORDER BY model_name, version) AS BIGINT) AS event_seq
FROM numbered"""


def _retirement_check() -> str:
    from riskloom.plans.drift_sql import _YEAR_DRIFT

    return f"""{_YEAR_DRIFT}, {_STAGES}, prod AS (
  SELECT model_name, version, max(event_seq) AS prod_seq
  FROM (SELECT DISTINCT * FROM stage_events) WHERE stage = 'Production' GROUP BY model_name, version
), champ_seq AS (
  SELECT c.model_name, c.version, c.f1_macro, p.prod_seq FROM champion c JOIN prod p USING (model_name, version)
), prev AS (
  SELECT c.model_name, arg_max(p.version, p.prod_seq) AS previous_version
  FROM champ_seq c JOIN prod p ON p.model_name = c.model_name AND p.version <> c.version AND p.prod_seq < c.prod_seq
  GROUP BY c.model_name
), prev_f1 AS (
  SELECT v.model_name, v.previous_version, r.f1_macro AS pf1
  FROM prev v JOIN stages s ON s.model_name = v.model_name AND s.version = v.previous_version
  LEFT JOIN model_runs r ON r.run_id = s.run_id
), latest AS (SELECT bmi_alert FROM ruled ORDER BY survey_year DESC LIMIT 1), base AS (
  SELECT c.model_name, CAST(c.version AS INTEGER) AS champion_version,
    CAST(v.previous_version AS INTEGER) AS previous_version, coalesce(c.f1_macro, 0.0) AS f1,
    CASE WHEN v.previous_version IS NOT NULL THEN coalesce(v.pf1, 0.0) END AS prev_f1,
    (SELECT bmi_alert FROM latest) AS drift_alert
  FROM champ_seq c LEFT JOIN prev_f1 v USING (model_name)
), fall AS (
  SELECT *, CASE WHEN prev_f1 <> 0 THEN 100.0 * (prev_f1 - f1) / prev_f1 END AS f1_fall_pct FROM base
)
SELECT model_name, champion_version, previous_version, f1, prev_f1, f1_fall_pct, drift_alert,
  coalesce(f1_fall_pct > CAST(5.0 AS DOUBLE), FALSE) OR drift_alert AS retire
FROM fall"""


RETIREMENT_CHECK = _retirement_check()
