"""Shared passenger record definitions: schemas, valid values, bins and thresholds."""

from purser.functions.numeric import Bins

KEY = "passengerid"
LABEL = "survived"
SHIP = "barco"
SHIP_NAME = "nombre_barco"

STUDY_SCHEMA = (
    "passengerid bigint, survived bigint, pclass bigint, name string, sex string, age double, "
    "sibsp bigint, parch bigint, ticket string, fare double, cabin string, embarked string"
)
PASSENGER_SCHEMA = f"{STUDY_SCHEMA}, barco string"
FEED_SCHEMA = f"msg_id bigint, recorded_at timestamp_ntz, received_at timestamp_ntz, {PASSENGER_SCHEMA}"
WEATHER_SCHEMA = (
    "ship_id bigint, nombre_barco string, fecha_salida string, tripulantes bigint, clima string, "
    "temperaturamedia double"
)

# Ordering columns for a passenger's feed messages; the greatest values mark the latest version.
FEED_VERSION = ("recorded_at", "msg_id")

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
NUMERIC_COLUMNS = ("survived", "pclass", "age", "sibsp", "parch", "fare")
CATEGORY_COLUMNS = ("sex", "embarked")
CONTINUOUS_COLUMNS = ("age", "fare")
IDENTIFIER_COLUMNS = ("passengerid", "name", "ticket", "cabin")
WEATHER_COLUMNS = ("clima", "temperaturamedia")
EXPORT_COLUMNS = (*ANALYSIS_COLUMNS, "agegroup", SHIP, *WEATHER_COLUMNS)

# Valid category values, and the minimum similarity for correcting a typo to one of them.
SEXES = ("male", "female")
PORTS = ("C", "Q", "S")
VOCABULARIES = {"sex": SEXES, "embarked": PORTS}
TYPO_SIMILARITY_CUTOFF = 0.6

# Age bins, with the labels that downstream consumers of the export expect.
AGE_GROUPS = Bins(
    edges=(0, 12, 18, 35, 60),
    labels=("Niño (0-12)", "Adolescente (13-18)", "Joven (19-35)", "Adulto (36-60)"),
)

# Values above these thresholds are valid but flagged for review.
FLAG_THRESHOLDS = {"fare": 200, "sibsp": 5, "parch": 4}

# Model features, used in this order when present in the table.
PREFERRED_FEATURES = (
    "pclass",
    "sex",
    "age",
    "sibsp",
    "parch",
    "fare",
    "embarked",
    "familysize",
    "isalone",
    "title",
)

SURVIVAL_COLUMNS = ("total", "survivors", "survival_pct")
