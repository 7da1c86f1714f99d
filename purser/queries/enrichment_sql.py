"""DuckDB SQL for the expected results of the enrichment queries."""

from purser.queries.shared_sql import (
    AGE_GROUP,
    AGE_GROUP_NO,
    PASSENGERS,
    SHIP_JOIN_CONDITION,
    WEATHER,
    closest,
)

_AFTER_COMMA = "substr(name, instr(name, ',') + 1)"
_TITLE = f"""CASE WHEN contains(name, ',') AND contains({_AFTER_COMMA}, '.')
    THEN nullif(trim(split_part({_AFTER_COMMA}, '.', 1), ' '), '') END"""

LOOKUP_JOIN = f"""
SELECT passengerid, barco, ship_id, nombre_barco, clima, temperaturamedia
FROM passengers LEFT JOIN {WEATHER} ON {SHIP_JOIN_CONDITION}
"""

HEAD_PREVIEW = f"""
SELECT (row_number() OVER (ORDER BY passengerid, ship_id))::INTEGER AS position, * EXCLUDE (ship_id)
FROM ({LOOKUP_JOIN}) QUALIFY position <= 5
"""

LOOKUP_JOIN_CHECK = """
SELECT coalesce(p.key, w.key) AS ship_key, coalesce(p.n, 0) AS n_passengers,
    coalesce(w.n, 0) AS n_weather, n_passengers * greatest(n_weather, 1) AS n_joined,
    CASE WHEN p.n IS NULL THEN 'unused' WHEN w.n IS NULL THEN 'unmatched'
        WHEN w.n > 1 THEN 'multiplied' ELSE 'matched' END AS status
FROM (SELECT upper(barco) AS key, count(*) AS n FROM passengers GROUP BY 1) p
FULL JOIN (SELECT upper(nombre_barco) AS key, count(*) AS n FROM ship_weather GROUP BY 1) w
    ON p.key IS NOT DISTINCT FROM w.key
"""

_CLOSEST_SHIPS = closest(
    "SELECT upper(barco) FROM passengers",
    "SELECT upper(nombre_barco) FROM ship_weather",
    0.7,
)

FUZZY_LOOKUP_JOIN = f"""
SELECT passengerid, barco, word AS matched_name, similarity, ship_id, clima
FROM passengers
LEFT JOIN {_CLOSEST_SHIPS} ON value = upper(barco)
LEFT JOIN (
    SELECT * FROM ship_weather
    QUALIFY ship_id = min(ship_id) OVER (PARTITION BY upper(nombre_barco))
) ON upper(nombre_barco) = word
"""

SURVIVAL_BY_WEATHER = f"""
SELECT clima, pclass, count(survived) AS total, coalesce(sum(survived), 0)::BIGINT AS survivors,
    100 * survivors / nullif(total, 0) AS survival_pct, avg(temperaturamedia) AS mean_temperature
FROM passengers JOIN {WEATHER} ON {SHIP_JOIN_CONDITION}
WHERE clima IS NOT NULL AND pclass IS NOT NULL GROUP BY clima, pclass
"""

ATTACH_BY_ROW_ID = """
SELECT q.passengerid, comfort, rebooked, pclass, barco, p.passengerid IS NOT NULL AS found
FROM passenger_survey q LEFT JOIN passengers p ON p.passengerid = q.passengerid
"""

DERIVE_VARIABLES = f"""
SELECT passengerid, {AGE_GROUP} AS agegroup, {AGE_GROUP_NO} AS agegroup_no,
    sibsp + parch + 1 AS familysize, (familysize = 1)::INTEGER AS isalone
FROM {PASSENGERS}
"""

EXTRACT_TITLE = f"""
SELECT passengerid,
    if(contains(name, ','), nullif(trim(split_part(name, ',', 1), ' '), ''), NULL) AS surname,
    {_TITLE} AS title
FROM passengers
"""

SURVIVAL_BY_TITLE_FAMILY = f"""
SELECT title, familysize, count(*) AS total, sum(survived)::BIGINT AS survivors,
    100 * survivors / total AS survival_pct
FROM (SELECT survived, {_TITLE} AS title, sibsp + parch + 1 AS familysize FROM study_passengers)
WHERE title IS NOT NULL AND familysize IS NOT NULL GROUP BY title, familysize
"""
