"""DuckDB SQL for the expected model inputs and metrics."""

from purser.queries.shared_sql import QUESTIONNAIRES, STUDY, filled, union_all_sql

_SCORED = f"""(
    SELECT rebooked AS actual, agency_score AS score, (agency_score >= 0.5)::INTEGER AS predicted
    FROM {QUESTIONNAIRES} WHERE rebooked IN (0, 1) AND agency_score IS NOT NULL)"""

_LEVELS = """(
    SELECT DISTINCT {c} AS level FROM study_passengers
    WHERE {c} > (SELECT min({c}) FROM study_passengers))"""

ONE_HOT = union_all_sql(
    f"""
    SELECT passengerid, '{{c}}_' || level AS term, (({{c}} = level) IS TRUE)::INTEGER AS value
    FROM passengers, {_LEVELS}""",
    ["pclass", "sex", "embarked"],
)

_TERM_SOURCES = ["const", "pclass", "age", "sibsp", "parch", "fare", "sex", "embarked"]
_NUMERIC_TERM_VALUES = union_all_sql(
    "SELECT passengerid, '{c}' AS source, '{c}' AS term, {c} AS value FROM prepared",
    _TERM_SOURCES[:-2],
)
_INDICATOR_TERM_VALUES = union_all_sql(
    f"""
    SELECT passengerid, '{{c}}', '{{c}}_' || level, ({{c}} = level)::INTEGER
    FROM prepared, {_LEVELS}""",
    _TERM_SOURCES[-2:],
)

DESIGN_MATRIX = f"""
WITH prepared AS (SELECT *, 1::DOUBLE AS const FROM {filled(STUDY, STUDY)})
SELECT passengerid, term,
    (dense_rank() OVER (ORDER BY list_position({_TERM_SOURCES}, source), term) - 1)::INTEGER
        AS position,
    value
FROM ({_NUMERIC_TERM_VALUES} UNION ALL {_INDICATOR_TERM_VALUES}) WHERE value IS NOT NULL
"""

PREDICT_CLASS = f"""
SELECT passengerid, agency_score, (agency_score >= 0.5)::INTEGER AS predicted FROM {QUESTIONNAIRES}
"""

CLASSIFICATION_METRICS = f"""
SELECT count(*) AS n, coalesce(avg((actual = predicted)::INTEGER), 0) AS accuracy,
    coalesce(avg(actual) FILTER (predicted = 1), 0) AS "precision",
    coalesce(avg(predicted) FILTER (actual = 1), 0) AS recall,
    coalesce(2 * "precision" * recall / nullif("precision" + recall, 0), 0) AS f1
FROM {_SCORED}
"""

CONFUSION_MATRIX = f"""
SELECT c.actual, c.predicted, count(score) AS n
FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) c(actual, predicted)
LEFT JOIN {_SCORED} USING (actual, predicted) GROUP BY ALL
"""

ROC_AUC = f"""
SELECT count(*) FILTER (actual = 1) AS n_positive, count(*) FILTER (actual = 0) AS n_negative,
    (avg(mid_rank) FILTER (actual = 1) - (n_positive + 1) / 2) / nullif(n_negative, 0) AS auc
FROM (
    SELECT actual,
        rank() OVER (ORDER BY score) + (count(*) OVER (PARTITION BY score) - 1) / 2 AS mid_rank
    FROM {_SCORED})
"""
