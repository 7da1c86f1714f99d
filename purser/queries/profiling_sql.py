"""DuckDB SQL for the expected results of the profiling queries."""

from purser.queries.shared_sql import (
    ANALYSIS_COLUMNS,
    ANALYSIS_SELECT_LIST,
    NUMERIC_COLUMNS,
    PASSENGER_TYPES,
    PASSENGERS,
    QUESTIONNAIRE_TYPES,
    QUESTIONNAIRES,
    mode_sql,
    each,
    value_counts_sql,
    union_all_sql,
    summary,
)

_RAW_COLUMNS = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{name}' AS column_name, {position} AS position,
        '{data_type}' AS data_type, count({name}) AS n_present, count(DISTINCT {name}) AS n_distinct,
        count(*) AS n_rows, {len(column_types)} AS n_columns
    FROM {relation}"""
    for table, relation, column_types in [
        ("passengers", PASSENGERS, PASSENGER_TYPES),
        ("passenger_survey", QUESTIONNAIRES, QUESTIONNAIRE_TYPES),
    ]
    for position, (name, data_type) in enumerate(column_types.items())
)

TABLE_SHAPE = f"SELECT DISTINCT table_name, n_rows, n_columns FROM ({_RAW_COLUMNS})"

COLUMN_INFO = f"""
SELECT table_name, column_name, position, data_type,
    if(data_type IN ('bigint', 'double'), 'numeric', 'categorical') AS kind,
    n_present AS non_null, n_rows, n_columns
FROM ({_RAW_COLUMNS})
"""

SCREEN_COLUMNS = f"""
SELECT table_name, column_name, n_present, n_distinct, n_distinct <= 1 AS is_constant,
    data_type IN ('bigint', 'string') AND n_distinct > greatest(1, n_present / 2) AS is_identifier,
    10 * (n_rows - n_present) > 7 * n_rows AS is_sparse,
    NOT (is_constant OR is_identifier OR is_sparse) AS keep
FROM ({_RAW_COLUMNS})
"""

DESCRIBE_NUMERIC = summary(PASSENGERS, NUMERIC_COLUMNS)

EXACT_QUANTILES = union_all_sql(
    f"""
    SELECT '{{c}}' AS column_name, unnest([1, 5, 25, 50, 75, 95, 99]) AS pct, count({{c}}) AS n,
        unnest(quantile_cont({{c}}, [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99])) AS value
    FROM {QUESTIONNAIRES}""",
    ["distance_km", "onboard_spend", "agency_score"],
)

MISSING_PERCENT = union_all_sql(
    f"""
    SELECT '{{c}}' AS column_name, count(*) - count({{c}}) AS n_missing,
        100 * n_missing / nullif(count(*), 0) AS missing_pct
    FROM {PASSENGERS}""",
    PASSENGER_TYPES,
)

COMPLETE_CASE_LOSS = f"""
SELECT count(*) AS n_rows, count(*) FILTER ({each("{c} NOTNULL", ANALYSIS_COLUMNS, " AND ")}) AS n_complete,
    100 * n_complete / nullif(n_rows, 0) AS kept_pct, 100 - kept_pct AS lost_pct,
    n_complete < n_rows AS has_missing
FROM {PASSENGERS}
"""

MISSING_AGE_BY_GROUP = union_all_sql(
    f"""
    SELECT '{{c}}' AS group_column, {{c}}::VARCHAR AS group_value, count(*) AS n_rows,
        count(*) - count(age) AS n_missing, 100 * n_missing / n_rows AS missing_pct
    FROM {PASSENGERS} WHERE {{c}} IS NOT NULL GROUP BY {{c}}""",
    ["survived", "pclass", "sex", "embarked"],
)

VALUE_COUNTS = value_counts_sql("passengers", ["sex", "embarked", "barco"])

DISTINCT_VALUES = "SELECT DISTINCT barco FROM passengers WHERE barco IS NOT NULL"

CATEGORY_COUNTS = f"""
SELECT port AS embarked, count(*) AS n, min(passengerid) AS first_id,
    row_number() OVER (ORDER BY min(passengerid)) AS position
FROM (SELECT *, coalesce(embarked, {mode_sql("passengers", "embarked")}) AS port FROM passengers)
WHERE port IS NOT NULL GROUP BY port
"""

DUPLICATE_COUNT = f"""
SELECT scope, n_rows, n_distinct, n_rows - n_distinct AS n_duplicates
FROM (SELECT count(*) AS n_rows FROM passengers), (
    SELECT 'record' AS scope, count(*) AS n_distinct
    FROM (SELECT DISTINCT * EXCLUDE (passengerid) FROM {PASSENGERS})
    UNION ALL
    SELECT 'analysis', count(*) FROM (SELECT DISTINCT {ANALYSIS_SELECT_LIST} FROM {PASSENGERS}))
"""

FREQUENT_VALUES_APPROX = union_all_sql(
    """
    SELECT '{c}' AS column_name, {c} AS value, count(*) AS n
    FROM passengers WHERE {c} IS NOT NULL GROUP BY {c}
    HAVING 500 * count(*) >= (SELECT count({c}) FROM passengers)""",
    ["ticket", "cabin", "barco"],
)
