"""DuckDB SQL fragments shared by the expected-result queries.

Names and constants are hardcoded so that these queries cannot inherit a bug from the library.
"""

from __future__ import annotations

from collections.abc import Iterable

NUMERIC_COLUMNS = ("survived", "pclass", "age", "sibsp", "parch", "fare")
ANALYSIS_COLUMNS = (
    "survived",
    "pclass",
    "sex",
    "age",
    "sibsp",
    "parch",
    "fare",
    "embarked",
)
ANALYSIS_SELECT_LIST = ", ".join(ANALYSIS_COLUMNS)

PASSENGER_TYPES = {
    "passengerid": "bigint",
    "survived": "bigint",
    "pclass": "bigint",
    "name": "string",
    "sex": "string",
    "age": "double",
    "sibsp": "bigint",
    "parch": "bigint",
    "ticket": "string",
    "fare": "double",
    "cabin": "string",
    "embarked": "string",
    "barco": "string",
}
QUESTIONNAIRE_TYPES = {
    "passengerid": "bigint",
    "name": "string",
    "cabin": "string",
    "form_code": "string",
    "refund": "bigint",
    "age": "double",
    "nights": "bigint",
    "distance_km": "double",
    "luggage_kg": "double",
    "onboard_spend": "double",
    "earlier_trips": "bigint",
    "comfort": "bigint",
    "complaints": "bigint",
    "trip_purpose": "string",
    "agency_score": "double",
    "rebooked": "bigint",
    "seasick": "boolean",
}


def each(template: str, columns: Iterable[str], separator: str = ", ") -> str:
    """Render the template per column, substituting its name for `{c}`, and join the results."""
    return separator.join(template.replace("{c}", name) for name in columns)


def union_all_sql(template: str, columns: Iterable[str]) -> str:
    """Render the query template per column and combine the queries with UNION ALL."""
    return each(f"({template})", columns, "\nUNION ALL\n")


def nan_to_null_sql(table: str, *double_columns: str) -> str:
    """Build a subquery that replaces NaN with null in the given columns."""
    replacements = each("if(isnan({c}), NULL, {c}) AS {c}", double_columns)
    return f"(SELECT * REPLACE ({replacements}) FROM {table})"


PASSENGERS = nan_to_null_sql("passengers", "age", "fare")
STUDY = nan_to_null_sql("study_passengers", "age", "fare")
FEED = nan_to_null_sql("passenger_feed", "age", "fare")
WEATHER = nan_to_null_sql("ship_weather", "temperaturamedia")
QUESTIONNAIRES = nan_to_null_sql(
    "passenger_survey",
    *(name for name, dtype in QUESTIONNAIRE_TYPES.items() if dtype == "double"),
)

SHIP_JOIN_CONDITION = "upper(barco) IS NOT DISTINCT FROM upper(nombre_barco)"

AGE_GROUP_LABELS = (
    "['Niño (0-12)', 'Adolescente (13-18)', 'Joven (19-35)', 'Adulto (36-60)']"
)
AGE_GROUP_NO = """CASE WHEN age > 0 AND age <= 12 THEN 1 WHEN age > 12 AND age <= 18 THEN 2
    WHEN age > 18 AND age <= 35 THEN 3 WHEN age > 35 AND age <= 60 THEN 4 END"""
AGE_GROUP = f"{AGE_GROUP_LABELS}[{AGE_GROUP_NO}]"

LATEST_MESSAGES = f"""(
    SELECT * FROM {FEED} WHERE passengerid IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY passengerid ORDER BY recorded_at DESC NULLS LAST, msg_id DESC) = 1)"""


def closest(values_sql: str, vocabulary_sql: str, cutoff: float) -> str:
    """Build a subquery that fuzzy-matches each `value` to its closest `word`, with `similarity`.

    Each recursive step finds the longest common substring of two segments, then recurses on the
    text to its left and right (Ratcliff/Obershelp matching).
    """
    return f"""(
    WITH RECURSIVE pieces(value, word, a, b, matched) AS (
        SELECT value, word, word, value, 0::BIGINT
        FROM (SELECT DISTINCT * FROM ({values_sql})) v(value),
            (SELECT DISTINCT * FROM ({vocabulary_sql})) w(word)
        WHERE 2::DOUBLE * len([x FOR x IN string_split(value, '') IF contains(word, x)])
            / (length(value) + length(word)) >= {cutoff}
        UNION ALL
        SELECT value, word,
            unnest([left(a, i - 1), substr(a, i + size)]),
            unnest([left(b, j - 1), substr(b, j + size)]),
            unnest([size, 0])
        FROM (
            SELECT *, -best[1] AS size, best[2] AS i, instr(b, substr(a, i, size)) AS j
            FROM (
                SELECT *, list_min(flatten([
                    [[-n, s] FOR n IN range(1, length(a) - s + 2) IF contains(b, substr(a, s, n))]
                    FOR s IN range(1, length(a) + 1)])) AS best
                FROM pieces)
            WHERE best IS NOT NULL))
    SELECT value, word, CASE WHEN value = word THEN 1
        ELSE 2 * sum(matched)::DOUBLE / (length(value) + length(word)) END AS similarity
    FROM pieces GROUP BY value, word HAVING similarity >= {cutoff}::DOUBLE
    QUALIFY row_number() OVER (PARTITION BY value ORDER BY similarity DESC, word DESC) = 1)"""


def typo_mapping_sql(table: str, name: str) -> str:
    """Build the `closest` subquery for a table's `sex` or `embarked` column."""
    vocabulary = {"sex": "['male', 'female']", "embarked": "['C', 'Q', 'S']"}[name]
    return closest(f"SELECT {name} FROM {table}", f"SELECT unnest({vocabulary})", 0.6)


def correct_typos_sql(table: str) -> str:
    """Build a subquery that corrects typos in `sex` and `embarked`."""
    return f"""(
    SELECT t.* REPLACE (coalesce(s.word, sex) AS sex, coalesce(e.word, embarked) AS embarked)
    FROM {table} t
    LEFT JOIN {typo_mapping_sql(table, "sex")} s ON s.value = sex
    LEFT JOIN {typo_mapping_sql(table, "embarked")} e ON e.value = embarked)"""


def mode_sql(table: str, name: str) -> str:
    """Build a scalar subquery for a column's most frequent value."""
    return f"""(SELECT {name} FROM {table} WHERE {name} IS NOT NULL
        GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)"""


def filled(table: str, reference_table: str) -> str:
    """Build a subquery that imputes the analysis columns with `reference_table` medians and modes."""
    median = f"(SELECT median({{c}}::DOUBLE) FROM {reference_table})"
    numeric_exprs = each(f"coalesce({{c}}::DOUBLE, {median}) AS {{c}}", NUMERIC_COLUMNS)
    mode = mode_sql(reference_table, "{c}")
    categorical_exprs = each(f"coalesce({{c}}, {mode}) AS {{c}}", ["sex", "embarked"])
    return f"(SELECT * REPLACE ({numeric_exprs}, {categorical_exprs}) FROM {table})"


def summary(table: str, columns: Iterable[str]) -> str:
    """Build a query for each column's count, mean, standard deviation, min, max and quartiles."""
    return union_all_sql(
        f"""
    SELECT '{{c}}' AS column_name, count(x) AS n, avg(x) AS mean, stddev_samp(x) AS std,
        min(x) AS min_value, quantile_cont(x, 0.25) AS q1, median(x) AS median,
        quantile_cont(x, 0.75) AS q3, max(x) AS max_value
    FROM (SELECT {{c}}::DOUBLE AS x FROM {table})""",
        columns,
    )


def value_counts_sql(table: str, columns: Iterable[str]) -> str:
    """Build a query for the count and frequency rank of each column's non-null values."""
    return union_all_sql(
        f"""
    SELECT '{{c}}' AS column_name, {{c}} AS value, count(*) AS n,
        row_number() OVER (ORDER BY count(*) DESC, {{c}}) AS position
    FROM {table} WHERE {{c}} IS NOT NULL GROUP BY {{c}}""",
        columns,
    )


def fences(table: str, name: str) -> str:
    """Build a single-row subquery for a column's quartiles and IQR fences."""
    return f"""(SELECT quantile_cont({name}, 0.25) AS q1, quantile_cont({name}, 0.75) AS q3,
        q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence FROM {table})"""


def clipped(table: str, *columns: str) -> str:
    """Build a subquery that clips the given columns to their IQR fences."""
    clip_exprs = each(
        """CASE WHEN {c} < f_{c}.lower_fence THEN f_{c}.lower_fence
        WHEN {c} > f_{c}.upper_fence THEN f_{c}.upper_fence ELSE {c} END AS {c}""",
        columns,
    )
    fence_subqueries = each(fences(table, "{c}") + " f_{c}", columns)
    return f"(SELECT t.* REPLACE ({clip_exprs}) FROM {table} t, {fence_subqueries})"


def cleaning_stages_sql(
    source_sql: str = PASSENGERS, reference_table: str = "raw"
) -> str:
    """Build the cleaning CTEs: `raw`, `filled`, `spelled`, `possible`, `cleaned` and `clipped`."""
    return f"""
WITH raw AS {source_sql},
filled AS {filled("raw", reference_table)},
spelled AS {correct_typos_sql("filled")},
possible AS (SELECT * FROM spelled WHERE (age < 0) IS NOT TRUE),
means AS (
    SELECT pclass, avg(fare) AS mean FROM {filled(reference_table, reference_table)}
    WHERE (age < 0) IS NOT TRUE AND fare >= 0 GROUP BY 1),
cleaned AS MATERIALIZED (
    SELECT p.* REPLACE (CASE WHEN fare < 0 THEN coalesce(mean, fare) ELSE fare END AS fare)
    FROM possible p LEFT JOIN means USING (pclass)),
clipped AS {clipped("cleaned", "age", "fare")}
"""


def enrich_sql(table: str, select_prefix: str = "") -> str:
    """Build a query that joins a cleaned table to the weather and selects the export columns."""
    return f"""
SELECT {select_prefix} {ANALYSIS_SELECT_LIST}, {AGE_GROUP} AS agegroup, barco, clima, temperaturamedia
FROM {table} LEFT JOIN {WEATHER} ON {SHIP_JOIN_CONDITION}"""


def parse_field_sql(field_expr: str, dtype: str) -> str:
    """Build an expression that parses a CSV field as bigint, double or string; null if invalid."""
    if dtype == "string":
        return field_expr
    number_pattern = (
        "[0-9]+"
        if dtype == "bigint"
        else r"([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    )
    cast_expr = f"try_cast(trim({field_expr}) AS {dtype})"
    return f"""CASE WHEN regexp_full_match({field_expr}, ' *[+-]?{number_pattern} *')
        AND isfinite({cast_expr}::DOUBLE) THEN {cast_expr} END"""


_FIELD_PATTERN = '"(?:[^"]|"")*"|[^,"]*'
_NULL_TOKENS = """'', 'NA', 'N/A', 'n/a', '#NA', '#N/A', '#N/A N/A', '<NA>', 'NULL', 'null', 'None',
    'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'"""
_INDEXED_COLUMNS = list(enumerate(PASSENGER_TYPES.items(), start=1))
_TYPED_COLUMNS = ", ".join(
    f"{parse_field_sql(f'texts[{i}]', dtype)} AS {name}"
    for i, (name, dtype) in _INDEXED_COLUMNS
)
_BAD_COLUMN_CASES = " ".join(
    f"WHEN texts[{i}] NOTNULL AND {name} ISNULL THEN '{name}'"
    for i, (name, _) in _INDEXED_COLUMNS
)

# Each data line with its raw fields (`texts`), typed columns, `bad_column` and rejection `reason`.
VALIDATED_LINES = f"""(
    SELECT *,
        CASE WHEN flaw IS NULL THEN CASE {_BAD_COLUMN_CASES} END END AS bad_column,
        coalesce(flaw, CASE WHEN bad_column IS NOT NULL THEN 'bad_number' END) AS reason
    FROM (
        SELECT *, {_TYPED_COLUMNS} FROM (
            SELECT line_id, file_id, line_text,
                [CASE WHEN t NOT IN ({_NULL_TOKENS}) THEN t END FOR t IN [
                    CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END
                    FOR f IN regexp_extract_all(line_text || ',', '({_FIELD_PATTERN}),', 1)]] AS texts,
                CASE WHEN NOT regexp_full_match(line_text || ',', '(({_FIELD_PATTERN}),)*') THEN 'quoting'
                    WHEN len(texts) > 13 THEN 'too_many_fields' END AS flaw
            FROM manifest_lines WHERE line_no <> 1 AND line_text <> '')))"""
