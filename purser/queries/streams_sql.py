"""DuckDB SQL for the expected final results of the streaming jobs."""

from purser.queries.shared_sql import (
    ANALYSIS_COLUMNS,
    ANALYSIS_SELECT_LIST,
    FEED,
    VALIDATED_LINES,
    LATEST_MESSAGES,
    PASSENGERS,
    cleaning_stages_sql,
    enrich_sql,
    fences,
    correct_typos_sql,
    union_all_sql,
)

_DISTINCT_MESSAGES = f"(SELECT DISTINCT * FROM {FEED})"

STREAM_CSV_INGEST = f"""
SELECT m.file_id, count(*) - count(j.line_id) AS n_skipped, count(reason) AS n_rejected,
    count(j.line_id) - count(reason) AS n_loaded,
    count(j.line_id) FILTER (reason IS NULL AND age IS NULL) AS n_missing_age
FROM manifest_lines m LEFT JOIN {VALIDATED_LINES} j ON j.line_id = m.line_id GROUP BY m.file_id
"""

STREAM_CLEAN_AND_ENRICH = cleaning_stages_sql(
    _DISTINCT_MESSAGES, PASSENGERS
) + enrich_sql("cleaned", "msg_id,")

STREAM_DROP_DUPLICATES = f"SELECT DISTINCT {ANALYSIS_SELECT_LIST} FROM {FEED}"

STREAM_SURVIVAL_RATES = f"""
SELECT pclass, sex, count(survived) AS total, coalesce(sum(survived), 0)::BIGINT AS survivors,
    100 * survivors / nullif(total, 0) AS survival_pct
FROM {correct_typos_sql(LATEST_MESSAGES)}
WHERE pclass IS NOT NULL AND sex IN ('male', 'female') GROUP BY pclass, sex
"""

STREAM_MISSING_BY_DAY = union_all_sql(
    f"""
    SELECT coalesce(recorded_at, received_at)::DATE AS event_day, '{{c}}' AS column_name,
        count(*) AS n_messages, count(*) - count({{c}}) AS n_missing,
        100 * n_missing / n_messages AS missing_pct
    FROM {_DISTINCT_MESSAGES} GROUP BY 1""",
    ANALYSIS_COLUMNS,
)

STREAM_FARE_STATS = f"""
SELECT upper(barco) AS ship_key, count(*) AS n, avg(fare) AS mean_fare,
    stddev_samp(fare) AS std_fare, min(fare) AS min_fare, max(fare) AS max_fare,
    count(*) FILTER (fare NOT BETWEEN lower_fence AND upper_fence) AS n_outliers
FROM {_DISTINCT_MESSAGES}, {fences(PASSENGERS, "fare")}
WHERE barco IS NOT NULL AND fare IS NOT NULL GROUP BY 1
"""
