"""DuckDB SQL for the expected results of the shaping queries."""

from purser.queries.shared_sql import (
    AGE_GROUP,
    AGE_GROUP_LABELS,
    AGE_GROUP_NO,
    ANALYSIS_SELECT_LIST,
    PASSENGERS,
    QUESTIONNAIRES,
    STUDY,
)

DROP_COLUMNS = (
    f"SELECT * EXCLUDE (passengerid, name, ticket, cabin, barco) FROM {PASSENGERS}"
)

SELECT_COLUMNS = "SELECT passengerid, barco, ticket FROM passengers"

SELECT_EXISTING = f"SELECT {ANALYSIS_SELECT_LIST} FROM {STUDY}"

SELECT_BY_TYPE = (
    f"SELECT passengerid, survived, pclass, age, sibsp, parch, fare FROM {PASSENGERS}"
)

CAST_COLUMNS = """
SELECT passengerid, seasick::INTEGER AS seasick, comfort::VARCHAR AS comfort FROM passenger_survey
"""

FILTER_RANGE = f"SELECT passengerid, age FROM {PASSENGERS} WHERE age >= 0"

FILTER_EQUALS = (
    f"SELECT passengerid, {ANALYSIS_SELECT_LIST} FROM {PASSENGERS} WHERE sex = 'female'"
)

UPDATE_WHERE = f"""
SELECT passengerid, pclass, if(pclass IN (1, 2, 3), abs(fare), fare) AS fare FROM {PASSENGERS}
"""

GROUP_MEAN_WHERE = f"""
SELECT pclass, avg(fare) AS mean_fare FROM {PASSENGERS}
WHERE fare >= 0 AND pclass NOTNULL GROUP BY 1
"""

GROUP_RANGE_STATS = f"""
SELECT trip_purpose, avg(distance_km) AS mean_distance_km, min(distance_km) AS min_distance_km,
    max(distance_km) AS max_distance_km
FROM {QUESTIONNAIRES} WHERE trip_purpose NOTNULL GROUP BY 1
"""

GROUP_SPREAD_STATS = f"""
SELECT trip_purpose, avg(onboard_spend) AS mean_onboard_spend,
    stddev_samp(onboard_spend) AS std_onboard_spend
FROM {QUESTIONNAIRES} WHERE trip_purpose NOTNULL GROUP BY 1
"""

OUTCOME_RATE = """
SELECT comfort, seasick, count(rebooked) AS total, coalesce(sum(rebooked), 0)::BIGINT AS positives,
    100 * avg(rebooked) AS rate_pct
FROM passenger_survey WHERE comfort NOTNULL AND seasick NOTNULL GROUP BY comfort, seasick
"""

OUTCOME_RATE_BY_BIN = f"""
SELECT trip_purpose, {AGE_GROUP_LABELS}[i] AS bin, i::INTEGER AS bin_no, count(y) AS total,
    coalesce(sum(y), 0)::BIGINT AS positives, 100 * avg(y) AS rate_pct
FROM (SELECT *, if({AGE_GROUP_NO} = i, rebooked, NULL) AS y FROM {QUESTIONNAIRES}, range(1, 5) r(i))
WHERE trip_purpose NOTNULL GROUP BY trip_purpose, i
"""

SORT_ROWS = f"""
SELECT {AGE_GROUP} AS agegroup, pclass, passengerid FROM {PASSENGERS}
ORDER BY {AGE_GROUP_NO} NULLS LAST, pclass NULLS LAST, passengerid
"""
