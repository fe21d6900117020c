"""Reference SQL (DuckDB dialect) stating what the survey jobs return.

Each constant is a complete query over the tables registered as views by
name; the tests compare the Spark jobs with them.
"""

from __future__ import annotations

from riskloom import preset

_NUM = preset.NUMERAL_PATTERN
_MISSING = ", ".join(f"'{t}'" for t in preset.MISSING_TOKENS)


def _cell(c: str) -> str:
    t = f"regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"
    miss = f"({c} IS NULL OR {t} IN ({_MISSING}))"
    num = f"regexp_matches({t}, '{_NUM}')"
    return (
        f"CASE WHEN NOT {miss} AND {num} THEN CAST({t} AS DOUBLE) END AS p_{c}, "
        f"CASE WHEN {miss} THEN FALSE ELSE NOT {num} END AS b_{c}"
    )


_CELLS = ",\n    ".join(_cell(c) for c in preset.RAW_MEASURES)

# Every raw row with parsed cells, derived columns and quality flags.
STAGED_SURVEY = f"""
staged_base AS (
  SELECT *, regexp_extract(source_file, '[^/]*$') AS _base FROM survey_responses
), staged_stem AS (
  SELECT *, CASE WHEN strpos(_base, '.') > 0 THEN regexp_extract(_base, '^(.*)\\.[^.]*$', 1) ELSE _base END AS _stem
  FROM staged_base
), staged_parsed AS (
  SELECT *,
    CASE WHEN regexp_matches(regexp_extract(_stem, '[^_]*$'), '^[0-9]{{4}}$')
         THEN CAST(regexp_extract(_stem, '[^_]*$') AS INTEGER) END AS survey_year,
    {_CELLS}
  FROM staged_stem
), staged_derived AS (
  SELECT *,
    p_imc_m IS NOT NULL AS eligible,
    round_even(p_imc_m * 10000, 0) / 10000 AS bmi,
    round_even(p_hs05_0095 * 10, 0) / 10 AS weight_kg,
    round_even(p_hs05_0096 * 10, 0) / 10 AS height_cm,
    CASE WHEN p_tip_anemia_m >= 2 THEN 1 ELSE 0 END AS anemia,
    CASE WHEN p_area = 1 THEN 1 ELSE 0 END AS urban,
    CASE WHEN p_altitud >= 2500 THEN 1 ELSE 0 END AS high_altitude,
    CASE WHEN p_hs06_0121 = 1 THEN 1 ELSE 0 END AS pregnant,
    TRY_CAST(floor(p_estrato / 100) AS INTEGER) AS region,
    CASE WHEN p_altitud > -1 AND p_altitud <= 500 THEN 1
         WHEN p_altitud > 500 AND p_altitud <= 2500 THEN 2
         WHEN p_altitud > 2500 AND p_altitud <= 9999 THEN 3 END AS zone,
    CASE WHEN p_hs05_0097 > -1 AND p_hs05_0097 <= 80 THEN 0
         WHEN p_hs05_0097 > 80 AND p_hs05_0097 <= 88 THEN 1
         WHEN p_hs05_0097 > 88 AND p_hs05_0097 <= 999 THEN 2 END AS label
  FROM staged_parsed
), staged AS (
  SELECT *,
    (survey_year IS NULL OR region IS NULL OR zone IS NULL OR label IS NULL) AS quarantined,
    (weight_kg IS NULL OR height_cm IS NULL) AS lacks_measure
  FROM staged_derived
), valid_rows AS (
  SELECT * FROM staged WHERE eligible AND NOT quarantined AND NOT lacks_measure
), clean AS (
  SELECT min(record_id) AS row_id, survey_year, bmi, weight_kg, height_cm, anemia, urban, high_altitude,
         pregnant, region, zone, label
  FROM valid_rows
  GROUP BY ALL
)"""

_MEASURES = ", ".join(f"p_{c} AS {c}" for c in preset.RAW_MEASURES)
_BAD_SUM = " + ".join(f"CAST(b_{c} AS INTEGER)" for c in preset.RAW_MEASURES)
_DERIVED = ", ".join(preset.DERIVED_COLUMNS)

PARSE_RAW_SURVEY = f"""WITH {STAGED_SURVEY}
SELECT record_id, source_file, survey_year, {_MEASURES}, CAST({_BAD_SUM} AS INTEGER) AS bad_cells
FROM staged"""

DERIVE_FEATURES = f"""WITH {STAGED_SURVEY}
SELECT record_id, survey_year, {_DERIVED} FROM staged WHERE eligible"""

QUARANTINE_INVALID_SURVEY_ROWS = f"""WITH {STAGED_SURVEY}
SELECT record_id, source_file,
  list_filter([CASE WHEN survey_year IS NULL THEN 'year' END, CASE WHEN region IS NULL THEN 'region' END,
               CASE WHEN zone IS NULL THEN 'zone' END, CASE WHEN label IS NULL THEN 'label' END],
              lambda x: x IS NOT NULL) AS reasons,
  estrato, altitud, hs05_0097
FROM staged WHERE eligible AND quarantined"""

PREPROCESS_SURVEY = f"""WITH {STAGED_SURVEY}
SELECT row_id, survey_year, {_DERIVED} FROM clean"""

DUPLICATE_FEATURE_GROUPS = f"""WITH {STAGED_SURVEY}
SELECT min(record_id) AS row_id, survey_year, count(*) AS n_rows, count(DISTINCT record_id) AS n_records,
       list_sort(list(DISTINCT record_id)) AS record_ids
FROM valid_rows
GROUP BY survey_year, {_DERIVED}
HAVING count(*) > 1"""

SURVEY_ROW_AUDIT = f"""WITH {STAGED_SURVEY}, counts AS (
  SELECT survey_year, count(*) AS rows_read,
         count(*) FILTER (WHERE eligible) AS eligible,
         count(*) FILTER (WHERE eligible AND quarantined) AS quarantined,
         count(*) FILTER (WHERE eligible AND NOT quarantined AND lacks_measure) AS incomplete,
         count(*) FILTER (WHERE eligible AND NOT quarantined AND NOT lacks_measure) AS complete
  FROM staged GROUP BY survey_year
), kept AS (SELECT survey_year, count(*) AS kept FROM clean GROUP BY survey_year)
SELECT c.survey_year, c.rows_read, c.eligible, c.quarantined, c.incomplete,
       c.complete - coalesce(k.kept, 0) AS duplicates, CAST(coalesce(k.kept, 0) AS BIGINT) AS kept
FROM counts c LEFT JOIN kept k ON c.survey_year IS NOT DISTINCT FROM k.survey_year"""

_PROFILE_ROWS = "\n  UNION ALL ".join(
    f"SELECT survey_year, '{c}' AS column_name, p_{c} IS NULL AS miss, b_{c} AS bad FROM staged "
    f"WHERE eligible AND survey_year IS NOT NULL"
    for c in preset.RAW_MEASURES
)

MISSING_VALUE_PROFILE = f"""WITH {STAGED_SURVEY}, cells AS (
  {_PROFILE_ROWS}
)
SELECT survey_year, column_name, count(*) AS n_rows, count(*) FILTER (WHERE miss) AS n_missing,
       count(*) FILTER (WHERE bad) AS n_bad_text,
       round_even(CAST(count(*) FILTER (WHERE miss) AS DOUBLE) / count(*) * 10000, 0) / 10000 AS missing_share
FROM cells GROUP BY survey_year, column_name"""

CLASS_DISTRIBUTION = f"""WITH {STAGED_SURVEY}, years AS (SELECT DISTINCT survey_year FROM clean),
classes AS (SELECT unnest([0, 1, 2]) AS label),
counts AS (SELECT survey_year, label, count(*) AS n FROM clean GROUP BY ALL),
totals AS (SELECT survey_year, count(*) AS total FROM clean GROUP BY ALL)
SELECT y.survey_year, c.label, CAST(coalesce(n.n, 0) AS BIGINT) AS n,
       round_even(100.0 * coalesce(n.n, 0) / t.total * 10, 0) / 10 AS pct
FROM years y CROSS JOIN classes c
JOIN totals t ON t.survey_year = y.survey_year
LEFT JOIN counts n ON n.survey_year = y.survey_year AND n.label = c.label"""

SUMMARY_STATS = f"""WITH {STAGED_SURVEY}
SELECT survey_year, count(*) AS n_rows,
  round_even(avg(bmi) * 10000, 0) / 10000 AS bmi_mean,
  round_even(stddev_samp(bmi) * 10000, 0) / 10000 AS bmi_std,
  round_even(avg(weight_kg) * 10000, 0) / 10000 AS weight_mean,
  round_even(avg(height_cm) * 10000, 0) / 10000 AS height_mean
FROM clean GROUP BY survey_year"""

PREVALENCE_BY_SEGMENT = f"""WITH {STAGED_SURVEY}, seg AS (
  SELECT survey_year, 'all' AS segment, CAST(NULL AS INTEGER) AS value, label FROM clean
  UNION ALL SELECT survey_year, 'region', region, label FROM clean
  UNION ALL SELECT survey_year, 'zone', zone, label FROM clean
  UNION ALL SELECT survey_year, 'urban', urban, label FROM clean
)
SELECT survey_year, segment, value, count(*) AS n_rows,
  count(*) FILTER (WHERE label = 0) AS n0, count(*) FILTER (WHERE label = 1) AS n1,
  count(*) FILTER (WHERE label = 2) AS n2,
  round_even(CAST(count(*) FILTER (WHERE label = 2) AS DOUBLE) / count(*) * 10000, 0) / 10000 AS share_high
FROM seg GROUP BY survey_year, segment, value"""

PRIORITY_SEGMENTS = f"""WITH {STAGED_SURVEY}, cells AS (
  SELECT survey_year, region, zone, urban, count(*) AS n_rows,
         CAST(count(*) FILTER (WHERE label = 2) AS DOUBLE) / count(*) AS share
  FROM clean GROUP BY ALL
)
SELECT survey_year, region, zone, urban, n_rows, round_even(share * 10000, 0) / 10000 AS share_high,
  CAST(row_number() OVER (PARTITION BY survey_year ORDER BY share DESC, n_rows DESC, region, zone, urban)
       AS INTEGER) AS rank
FROM cells"""

BMI_CONSISTENCY = f"""WITH {STAGED_SURVEY}
SELECT row_id, survey_year, bmi,
  round_even(weight_kg * 10000 / (height_cm * height_cm) * 10000, 0) / 10000 AS bmi_from_measures,
  round_even((bmi - weight_kg * 10000 / (height_cm * height_cm)) * 10000, 0) / 10000 AS gap
FROM clean WHERE abs(bmi - weight_kg * 10000 / (height_cm * height_cm)) > CAST(1.0 AS DOUBLE)"""

CLASS_SHARES = f"""WITH {STAGED_SURVEY}, counts AS (
  SELECT survey_year, count(*) AS n_rows, count(*) FILTER (WHERE label = 0) AS n0,
         count(*) FILTER (WHERE label = 1) AS n1, count(*) FILTER (WHERE label = 2) AS n2
  FROM clean GROUP BY survey_year
)
SELECT survey_year, n_rows,
  map_from_entries(list_filter([
    CASE WHEN n0 > 0 THEN {{'key': 0, 'value': round_even(CAST(n0 AS DOUBLE) / n_rows * 10000, 0) / 10000}} END,
    CASE WHEN n1 > 0 THEN {{'key': 1, 'value': round_even(CAST(n1 AS DOUBLE) / n_rows * 10000, 0) / 10000}} END,
    CASE WHEN n2 > 0 THEN {{'key': 2, 'value': round_even(CAST(n2 AS DOUBLE) / n_rows * 10000, 0) / 10000}} END],
    lambda x: x IS NOT NULL)) AS shares
FROM counts"""

PROGRAM_IMPACT_BY_REGION = f"""WITH {STAGED_SURVEY}, cells AS (
  SELECT region, survey_year, count(*) AS n, count(*) FILTER (WHERE label = 2) AS h FROM clean GROUP BY ALL
), pairs AS (
  SELECT c.*, (SELECT max(p.survey_year) FROM cells p WHERE p.region = c.region AND p.survey_year < c.survey_year) AS previous_year
  FROM cells c
), groups AS (
  SELECT p.region, p.survey_year, p.previous_year, p.n AS n_rows, CAST(p.h AS DOUBLE) / p.n AS share_high,
    (SELECT CAST(h AS DOUBLE) / n FROM cells WHERE region = p.region AND survey_year = p.previous_year) AS previous_share,
    (SELECT n FROM cells WHERE region = p.region AND survey_year = p.previous_year) AS previous_n,
    (SELECT CAST(sum(h) AS DOUBLE) / sum(n) FROM cells WHERE region <> p.region AND survey_year = p.survey_year) AS rest_share,
    (SELECT CAST(sum(n) AS DOUBLE) FROM cells WHERE region <> p.region AND survey_year = p.survey_year) AS rest_n,
    (SELECT CAST(sum(h) AS DOUBLE) / sum(n) FROM cells WHERE region <> p.region AND survey_year = p.previous_year) AS rest_before,
    (SELECT CAST(sum(n) AS DOUBLE) FROM cells WHERE region <> p.region AND survey_year = p.previous_year) AS rest_before_n
  FROM pairs p WHERE p.previous_year IS NOT NULL
), compared AS (
  SELECT *, share_high - previous_share AS change, rest_share - rest_before AS rest_change,
    sqrt(share_high * (1 - share_high) / n_rows + previous_share * (1 - previous_share) / previous_n
      + rest_share * (1 - rest_share) / rest_n + rest_before * (1 - rest_before) / rest_before_n) AS se
  FROM groups
)
SELECT region, survey_year, previous_year, n_rows, share_high, previous_share, change, rest_change,
  change - rest_change AS excess, se, abs(change - rest_change) > 1.96 * se AS notable
FROM compared"""

RISK_FACTOR_ASSOCIATIONS = f"""WITH {STAGED_SURVEY}, long AS (
  UNPIVOT (SELECT survey_year, region, label, anemia, urban, high_altitude, pregnant FROM clean)
  ON anemia, urban, high_altitude, pregnant INTO NAME factor VALUE exposed
), cells AS (
  SELECT survey_year, factor, region,
    CAST(count(*) FILTER (WHERE exposed = 1 AND label = 2) AS DOUBLE) AS a,
    CAST(count(*) FILTER (WHERE exposed = 1 AND label <> 2) AS DOUBLE) AS b,
    CAST(count(*) FILTER (WHERE exposed = 0 AND label = 2) AS DOUBLE) AS c,
    CAST(count(*) FILTER (WHERE exposed = 0 AND label <> 2) AS DOUBLE) AS d,
    CAST(count(*) AS DOUBLE) AS n
  FROM long GROUP BY ALL
), sums AS (
  SELECT survey_year, factor, sum(a) AS a, sum(b) AS b, sum(c) AS c, sum(d) AS d,
    nullif(sum(a * d / n), 0) AS r, nullif(sum(b * c / n), 0) AS s, sum(a * d / n) AS r0,
    sum((a + d) * a * d / n ** 2) AS v1, sum(((a + d) * b * c + (b + c) * a * d) / n ** 2) AS v2,
    sum((b + c) * b * c / n ** 2) AS v3
  FROM cells GROUP BY ALL
), pooled AS (
  SELECT *, r0 / s AS ratio, sqrt(v1 / (2 * r ** 2) + v2 / (2 * r * s) + v3 / (2 * s ** 2)) AS se FROM sums
)
SELECT survey_year, factor, CAST(a + b AS BIGINT) AS n_exposed, CAST(c + d AS BIGINT) AS n_unexposed,
  a * d / nullif(b * c, 0) AS crude_or, ratio AS adjusted_or,
  ratio * exp(-1.96 * se) AS ci_low, ratio * exp(1.96 * se) AS ci_high
FROM pooled"""
