"""DuckDB SQL for the expected results of the loading queries."""

from purser.queries.shared_sql import (
    VALIDATED_LINES,
    LATEST_MESSAGES,
    PASSENGER_TYPES,
    PASSENGERS,
    STUDY,
    each,
    parse_field_sql,
)

_COLUMNS = ", ".join(PASSENGER_TYPES)
_STRING_COLUMNS = [
    name for name, data_type in PASSENGER_TYPES.items() if data_type == "string"
]

READ_CSV = f"SELECT line_id, {_COLUMNS} FROM {VALIDATED_LINES} WHERE reason IS NULL"

CSV_QUARANTINE = f"""
SELECT line_id, file_id, reason, bad_column, line_text FROM {VALIDATED_LINES} WHERE reason IS NOT NULL
"""

INFER_CSV_SCHEMA = f"""
SELECT file_id, {list(PASSENGER_TYPES)}[i] AS column_name,
    CASE WHEN count({parse_field_sql("texts[i]", "bigint")}) = count(*) THEN 'bigint'
        WHEN count({parse_field_sql("texts[i]", "double")}) = count(texts[i]) THEN 'double'
        WHEN count(*) FILTER (lower(texts[i]) IN ('true', 'false')) = count(*) THEN 'boolean'
        ELSE 'string' END AS inferred_type,
    count(texts[i]) AS n_present, count(*) - count(texts[i]) AS n_missing
FROM {VALIDATED_LINES}, range(1, 14) r(i) WHERE flaw IS NULL GROUP BY file_id, i
"""

WITH_ROW_ID = """
SELECT line_id, file_id, row_number() OVER (ORDER BY line_id) - 1 AS row_id,
    row_number() OVER (PARTITION BY file_id ORDER BY line_id) - 1 AS file_row
FROM manifest_lines WHERE line_no <> 1 AND line_text <> ''
"""

WRITE_CSV = f"""SELECT * REPLACE ({each("nullif({c}, '') AS {c}", _STRING_COLUMNS)}) FROM {PASSENGERS}"""

UNION_ALL = f"""
SELECT 'passengers' AS origin, * FROM {PASSENGERS}
UNION ALL BY NAME
SELECT 'study_passengers' AS origin, * FROM {STUDY}
"""

UPSERT_PASSENGERS = f"""
SELECT {_COLUMNS}, msg_id FROM {LATEST_MESSAGES}
UNION ALL
SELECT {_COLUMNS}, NULL FROM {PASSENGERS} ANTI JOIN passenger_feed USING (passengerid)
"""
