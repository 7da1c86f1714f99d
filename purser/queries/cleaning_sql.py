"""DuckDB SQL for the expected results of the cleaning jobs and their reports."""

from purser.queries.loading_sql import READ_CSV
from purser.queries.shared_sql import (
    AGE_GROUP,
    AGE_GROUP_LABELS,
    AGE_GROUP_NO,
    ANALYSIS_COLUMNS,
    ANALYSIS_SELECT_LIST,
    PASSENGERS,
    cleaning_stages_sql,
    clipped,
    mode_sql,
    each,
    enrich_sql,
    filled,
    value_counts_sql,
    correct_typos_sql,
    typo_mapping_sql,
    summary,
    nan_to_null_sql,
)

_STAGES_CTE = f"""{cleaning_stages_sql()},
firsts AS (
    SELECT * FROM clipped
    QUALIFY passengerid = min(passengerid) OVER (PARTITION BY {ANALYSIS_SELECT_LIST}))
"""
_VALID_GROUP_FILTER = "pclass NOTNULL AND sex IN ('male', 'female')"

CLEAN_AND_ENRICH = _STAGES_CTE + enrich_sql("cleaned")

CLEAN_AND_ENRICH_STRICT = _STAGES_CTE + enrich_sql("firsts")

CLEAN_AND_ENRICH_FROM_CSV = cleaning_stages_sql(f"({READ_CSV})") + enrich_sql("cleaned")

CLEAN_PASSENGERS = (
    f"{_STAGES_CTE} SELECT passengerid, {ANALYSIS_SELECT_LIST}, barco FROM cleaned"
)

SPLIT_BY_SEX = f"""
SELECT passengerid, survived, pclass, word AS sex, age, sibsp, parch, fare, embarked
FROM {PASSENGERS} JOIN {typo_mapping_sql("passengers", "sex")} ON value = sex
"""

CLEAN_OTHER_SCHEMA = f"""
WITH raw AS {nan_to_null_sql("customer", "c_acctbal")},
filled AS (
    SELECT *, coalesce(c_mktsegment, {mode_sql("raw", "c_mktsegment")}) AS segment,
        coalesce(c_acctbal, (SELECT median(c_acctbal) FROM raw)) AS balance
    FROM raw),
repaired AS MATERIALIZED (
    SELECT f.* REPLACE (if(balance < 0, coalesce(mean, balance), balance) AS balance)
    FROM filled f
    LEFT JOIN (SELECT segment, avg(balance) AS mean FROM filled WHERE balance >= 0 GROUP BY 1)
        USING (segment))
SELECT c_custkey, segment AS c_mktsegment, balance AS c_acctbal,
    segment IS DISTINCT FROM c.c_mktsegment OR balance IS DISTINCT FROM c.c_acctbal AS changed
FROM {clipped("repaired", "balance")} c
"""

PREPARE_MODEL_TABLE = f"""
WITH raw AS (
    SELECT * REPLACE ({each("if({c} < 0, NULL, {c}) AS {c}", ["age", "fare"])}),
        if(p.age < 0, NULL, p.age) AS known_age
    FROM {PASSENGERS} p),
filled AS {filled("raw", "raw")},
grouped AS (
    SELECT *, median(known_age) OVER (PARTITION BY pclass, sex) AS middle,
        pclass NOTNULL AND sex NOTNULL AND middle NOTNULL AS has_group
    FROM {correct_typos_sql("filled")})
SELECT passengerid, {ANALYSIS_SELECT_LIST},
    CASE WHEN known_age NOTNULL THEN 'observed' WHEN has_group THEN 'group' ELSE 'overall' END
        AS age_source,
    {AGE_GROUP} AS agegroup, sibsp + parch + 1 AS familysize, (familysize = 1)::INTEGER AS isalone,
    ln(1 + fare) AS log_fare
FROM (SELECT * REPLACE (coalesce(known_age, if(has_group, middle, age)) AS age) FROM grouped)
"""

SURVIVAL_BY_CLASS_SEX = f"""{_STAGES_CTE}
SELECT pclass, sex, count(*) AS total, sum(survived) AS survivors,
    100 * survivors / total AS survival_pct
FROM cleaned WHERE {_VALID_GROUP_FILTER} GROUP BY pclass, sex
"""

SURVIVAL_BY_AGEGROUP_CLASS = f"""{_STAGES_CTE}
SELECT {AGE_GROUP_LABELS}[i] AS agegroup, pclass,
    (row_number() OVER (ORDER BY i, pclass))::INTEGER AS position,
    count(*) FILTER ({AGE_GROUP_NO} = i) AS total,
    coalesce(sum(survived) FILTER ({AGE_GROUP_NO} = i), 0) AS survivors,
    100 * survivors / nullif(total, 0) AS survival_pct
FROM cleaned, range(1, 5) r(i) WHERE pclass NOTNULL GROUP BY i, pclass
"""

AGE_STATS_BY_SEX_CLASS = f"""{_STAGES_CTE}
SELECT sex, pclass, avg(age) AS mean_age, min(age) AS min_age, max(age) AS max_age
FROM clipped WHERE {_VALID_GROUP_FILTER} GROUP BY sex, pclass
"""

FARE_STATS_BY_SEX_CLASS = f"""{_STAGES_CTE}
SELECT sex, pclass, avg(fare) AS mean_fare, stddev_samp(fare) AS std_fare
FROM clipped WHERE {_VALID_GROUP_FILTER} GROUP BY sex, pclass
"""

DESCRIBE_BY_STAGE = _STAGES_CTE + " UNION ALL ".join(
    f"SELECT '{stage}' AS stage, * FROM ({summary(stage, ['age', 'fare'])})"
    for stage in ("raw", "filled", "cleaned", "clipped")
)

VALUE_COUNTS_CLEANED = _STAGES_CTE + value_counts_sql("cleaned", ["sex", "embarked"])

_CHANGED_CELLS = each(
    "(a.{c} IS DISTINCT FROM b.{c})::INTEGER", ANALYSIS_COLUMNS, " + "
)

CLEANING_AUDIT = _STAGES_CTE + " UNION ALL ".join(
    f"""
    SELECT '{stage}' AS stage, (SELECT count(*) FROM {input_cte}) AS rows_in, count(*) AS rows_out,
        coalesce(sum({_CHANGED_CELLS}), 0)::BIGINT AS cells_changed
    FROM {output_cte} a JOIN {input_cte} b USING (passengerid)"""
    for stage, input_cte, output_cte in [
        ("impute", "raw", "filled"),
        ("spelling", "filled", "spelled"),
        ("negative_age", "spelled", "possible"),
        ("fare_repair", "possible", "cleaned"),
        ("clip", "cleaned", "clipped"),
        ("duplicates", "clipped", "firsts"),
    ]
)

COMPARE_CLEANING_FLOWS = f"""{_STAGES_CTE}
SELECT * FROM (
    SELECT pclass, sex, count(*) AS total, 100 * avg(survived) AS survival_pct
    FROM cleaned GROUP BY ALL)
JOIN (
    SELECT pclass, sex, count(*) AS strict_total, 100 * avg(survived) AS strict_survival_pct
    FROM firsts GROUP BY ALL) USING (pclass, sex)
WHERE {_VALID_GROUP_FILTER}
"""
