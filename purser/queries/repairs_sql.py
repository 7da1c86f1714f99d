"""DuckDB SQL for the expected results of the individual cleaning steps."""

from purser.queries.shared_sql import (
    ANALYSIS_COLUMNS,
    ANALYSIS_SELECT_LIST,
    NUMERIC_COLUMNS,
    PASSENGERS,
    clipped,
    each,
    fences,
    filled,
    correct_typos_sql,
    typo_mapping_sql,
    union_all_sql,
)

IMPUTE_MEDIAN = f"SELECT passengerid, {', '.join(NUMERIC_COLUMNS)} FROM {filled(PASSENGERS, PASSENGERS)}"

IMPUTE_MODE = f"SELECT passengerid, sex, embarked FROM {filled(PASSENGERS, PASSENGERS)}"

IMPUTE_GROUP_MEDIAN = f"""
SELECT passengerid, coalesce(p.age, middle, (SELECT median(age) FROM {PASSENGERS})) AS age,
    CASE WHEN p.age NOTNULL THEN 'observed' WHEN middle NOTNULL THEN 'group' ELSE 'overall' END
        AS age_source
FROM {PASSENGERS} p
LEFT JOIN (SELECT pclass, sex, median(age) AS middle FROM {PASSENGERS} GROUP BY ALL)
    USING (pclass, sex)
"""

DROP_INCOMPLETE = f"""
SELECT passengerid, {ANALYSIS_SELECT_LIST} FROM {PASSENGERS} WHERE {each("{c} NOTNULL", ANALYSIS_COLUMNS, " AND ")}
"""

CORRECT_TYPOS = (
    f"SELECT passengerid, sex, embarked FROM {correct_typos_sql('passengers')}"
)

TYPO_MAPPING = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS column_name, value, n, coalesce(word, value) AS corrected, similarity,
        CASE WHEN word ISNULL THEN 'unmatched' WHEN word = value THEN 'valid' ELSE 'corrected' END
            AS status
    FROM (SELECT {name} AS value, count(*) AS n FROM passengers WHERE {name} NOTNULL GROUP BY 1)
    LEFT JOIN {typo_mapping_sql("passengers", name)} USING (value)"""
    for name in ("sex", "embarked")
)

REPLACE_INVALID = f"""
SELECT passengerid, if(p.age < 0, NULL, p.age) AS age, if(p.fare < 0, 0, p.fare) AS fare,
    (p.age < 0) IS TRUE AS age_replaced, (p.fare < 0) IS TRUE AS fare_replaced
FROM {PASSENGERS} p
"""

REPAIR_BY_GROUP_MEAN = f"""
SELECT passengerid, pclass, if(p.fare < 0, coalesce(mean, p.fare), p.fare) AS fare,
    (p.fare < 0 AND mean NOTNULL) IS TRUE AS repaired
FROM {PASSENGERS} p
LEFT JOIN (SELECT pclass, avg(fare) AS mean FROM {PASSENGERS} WHERE fare >= 0 GROUP BY 1)
    USING (pclass)
"""

FLAG_THRESHOLDS = f"""
SELECT passengerid, (fare > 200) IS TRUE AS high_fare, (sibsp > 5) IS TRUE AS high_sibsp,
    (parch > 4) IS TRUE AS high_parch, high_fare OR high_sibsp OR high_parch AS any_flag
FROM {PASSENGERS}
"""

IQR_BOUNDS = union_all_sql(
    f"""
    SELECT '{{c}}' AS column_name, *,
        (SELECT count(*) FROM {PASSENGERS} WHERE {{c}} < lower_fence) AS n_below,
        (SELECT count(*) FROM {PASSENGERS} WHERE {{c}} > upper_fence) AS n_above
    FROM {fences(PASSENGERS, "{c}")}""",
    ["age", "fare"],
)

WINSORIZE_IQR = (
    f"SELECT passengerid, age, fare FROM {clipped(PASSENGERS, 'age', 'fare')}"
)

OUTLIER_ROWS = union_all_sql(
    f"""
    SELECT passengerid, '{{c}}' AS column_name, {{c}} AS value,
        if({{c}} < lower_fence, 'low', 'high') AS side,
        if({{c}} < lower_fence, lower_fence, upper_fence) AS fence
    FROM {PASSENGERS}, {fences(PASSENGERS, "{c}")}
    WHERE {{c}} NOT BETWEEN lower_fence AND upper_fence""",
    ["age", "fare"],
)

LOG_TRANSFORM = f"""
SELECT passengerid, fare, CASE WHEN fare > -1 THEN ln(1 + fare) END AS log_fare FROM {PASSENGERS}
"""

DROP_DUPLICATES = f"""
SELECT passengerid, {ANALYSIS_SELECT_LIST}, barco, count(*) OVER copies AS n_copies
FROM {PASSENGERS} WINDOW copies AS (PARTITION BY {ANALYSIS_SELECT_LIST})
QUALIFY passengerid = min(passengerid) OVER copies
"""
