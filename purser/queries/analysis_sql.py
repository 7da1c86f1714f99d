"""DuckDB SQL reference queries for the chart data and correlations."""

from purser.queries.shared_sql import NUMERIC_COLUMNS, cleaning_stages_sql, fences

_AGES_CTE = """
WITH known AS (SELECT if(isfinite(age), age, NULL) AS age FROM passengers),
ages AS (SELECT coalesce(age, (SELECT median(age) FROM known)) AS age FROM known)
"""

HISTOGRAM = f"""{_AGES_CTE},
ends AS (
    SELECT if(min(age) = max(age), 0.5, 0) AS pad, min(age) - pad AS lo, max(age) + pad AS hi
    FROM ages HAVING count(age) > 0)
SELECT i::INTEGER AS bin_no, lo + (i - 1) * (hi - lo) / 30 AS bin_low,
    lo + i * (hi - lo) / 30 AS bin_high,
    count(*) FILTER (least(floor(30 * (age - lo) / (hi - lo)) + 1, 30) = i) AS n
FROM ages, ends, range(1, 31) r(i) GROUP BY i, lo, hi
"""

KERNEL_DENSITY = f"""{_AGES_CTE},
shape AS (
    SELECT count(*) AS n, min(age) AS lo, max(age) AS hi, stddev_samp(age) * pow(n, -0.2) AS h
    FROM ages HAVING lo < hi),
grid AS (SELECT *, lo + i * (hi - lo) / 199 AS x FROM shape, range(200) r(i)),
curve AS (
    SELECT i, x, n * (hi - lo) / 30 AS area,
        avg(exp(-pow((x - age) / h, 2) / 2) / h / sqrt(2 * pi())) AS height
    FROM grid, ages GROUP BY ALL)
SELECT i::INTEGER AS point_no, x, if(height < 1e-12, 0, height) AS density,
    density * area AS scaled_count
FROM curve
"""

BOXPLOT_STATS = cleaning_stages_sql() + " UNION ALL ".join(
    f"""
    SELECT '{stage}' AS stage, '{name}' AS column_name, min(q1) AS q1, median({name}) AS median,
        min(q3) AS q3, min({name}) FILTER ({name} >= lower_fence) AS whisker_low,
        max({name}) FILTER ({name} <= upper_fence) AS whisker_high,
        count(*) FILTER ({name} NOT BETWEEN lower_fence AND upper_fence) AS n_outliers
    FROM {table}, {fences(table, name)}"""
    for stage, table in [("before", "cleaned"), ("after", "clipped")]
    for name in ("age", "fare")
)

_NUMERIC_LIST = f"[{', '.join(NUMERIC_COLUMNS)}]"

CORRELATION_MATRIX = f"""
SELECT {list(NUMERIC_COLUMNS)}[i] AS column_a, {list(NUMERIC_COLUMNS)}[j] AS column_b, count(v) AS n,
    if(min(v[i]) < max(v[i]) AND min(v[j]) < max(v[j]), corr(v[i], v[j]), NULL) AS r
FROM (SELECT k // 6 + 1 AS i, k - 6 * (i - 1) + 1 AS j FROM range(36) r(k))
LEFT JOIN (SELECT {_NUMERIC_LIST} AS v FROM passengers) ON isfinite(v[i]) AND isfinite(v[j])
GROUP BY i, j
"""
