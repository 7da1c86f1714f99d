"""Generate small test tables of edge-case values, each split across multiple files.

All records, typos and corrupt files here are synthetic.
"""

import csv
import datetime
import gzip
import io
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import NAN

TABLES = (
    "passengers",
    "ship_weather",
    "study_passengers",
    "passenger_survey",
    "passenger_feed",
    "manifest_lines",
    "study_files",
    "customer",
)

PASSENGER_NAMES = [
    "Alder, Mr. Tom",
    '  Birch ,  Miss . Ann "Nan"',
    "Cedar, Mrs. Eve\n(see list)",
    "Elm,\r\nDr. Bo\\",
    "No comma. Here",
    "Fir, no stop",
    ", .",
    "NA",
    "",
    '"',
    "Ñu, Mx. " + "é" * 5000,
    None,
]
SHIP_NAMES = [
    "Aurora",
    "aurora",
    "AURORA ",
    "Aurra",
    "Bóreal",
    "BOREAL",
    "Ghost",
    "",
    None,
]
PASSENGER_VALUES = {
    "survived": [0, 0, 0, 1, 1, 2, None],
    "pclass": [1, 2, 3, 3, 10, None],
    "name": PASSENGER_NAMES,
    "sex": [
        "male",
        "male",
        "female",
        "mael",
        "Female",
        "MALE",
        "malxyz",
        "𝓂ale",
        " ",
        "",
        None,
    ],
    "age": [
        -3.0,
        -0.0,
        0.0,
        0.5,
        12.0,
        12.5,
        18.0,
        28.0,
        30.0,
        35.0,
        60.0,
        60.5,
        400.0,
        NAN,
        None,
    ],
    "sibsp": [0, 0, 1, 5, 6, None],
    "parch": [0, 0, 4, 5, None],
    "ticket": ["T1", "T2", "t2", "#3", "", None],
    "fare": [-13.0, -1.0, -0.5, 0.0, 1e-7, 7.25, 8.0, 9.5, 200.0, 1.5e7, NAN, None],
    "cabin": ["C1", "", *[None] * 8],
    "embarked": ["S", "S", "C", "Q", "CS", "SS", "s", "S/Q", "Ç", "", None],
    "barco": SHIP_NAMES,
}
EDGE_CASE_LINES = [
    "",
    " ",
    "7",
    ",,,,,,,,,,,,",
    ",,,,,,,,,,,,,",
    '8,1,3,"Cut, Mr',
    '9,1,3,Inner"quote,male',
    '10,1,3,"Early" close,male',
    '11,1,3, "Spaced",male',
    '12,"1"," +3 ","Say ""hi"", \\",male,1e1,0,0,"",.5,"NA", NA,""""',
    "13,1,3,x,male,5.,0,0,T,-1E-2",
    "14,1.0,3",
    "15,1,3,x,male,Infinity",
    "16,1,3,x,male,1e999",
    "17,1,3,x,male,1d",
    "18,1,3,x,male, NA",
    "19,1,٣",
    "20,1,3,x,male,\t4",
    "9223372036854775807,1",
    "9223372036854775808,x",
    '21,x,3,"a",b,1,1,1,1,1,1,1,1,1',
]


def write_edge_case_tables(folder: Path, reference_dir: Path, seed: int = 7) -> str:
    """Write every table with edge-case data, using the schemas in `reference_dir`."""
    rng = random.Random(seed)
    passengers = [_make_passenger(rng, 3 * i) for i in range(400)]
    passengers += [{**passengers[0], "passengerid": 3 * i + 1} for i in range(200)]
    rng.shuffle(passengers)
    study_passengers = [_make_study_passenger(rng, i) for i in range(400)]
    rows_by_table = {
        "passengers": passengers,
        "ship_weather": [
            _make_weather_row(rng, i, name)
            for i, name in enumerate(SHIP_NAMES[:2] + SHIP_NAMES[4:])
        ],
        "study_passengers": study_passengers,
        "passenger_survey": [_make_survey_row(rng) for _ in range(300)]
        + [_make_survey_row(rng)] * 150,
        "passenger_feed": _make_feed(rng),
        "manifest_lines": _make_manifest_lines(rng, passengers[:200]),
        "study_files": _make_uploads(study_passengers),
        "customer": [_make_customer(rng, i) for i in range(60)],
    }
    return _write(folder, reference_dir, rows_by_table)


def write_empty_tables(folder: Path, reference_dir: Path) -> str:
    return _write(folder, reference_dir, {name: [] for name in TABLES})


def to_csv_text(rows, line_end="\n"):
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_end).writerows(rows)
    return buffer.getvalue()


def _write(folder, reference_dir, rows_by_table):
    for name in TABLES:
        schema = pq.ParquetDataset(reference_dir / f"{name}.parquet").schema
        (folder / f"{name}.parquet").mkdir(parents=True)
        for part in range(5):
            chunk = pa.Table.from_pylist(rows_by_table[name][part::5], schema)
            pq.write_table(chunk, folder / f"{name}.parquet" / f"part-{part}.parquet")
    return str(folder)


def _make_passenger(rng, key):
    return {"passengerid": key} | {
        name: rng.choice(v) for name, v in PASSENGER_VALUES.items()
    }


def _make_study_passenger(rng, key):
    row = _make_passenger(rng, key)
    del row["barco"]
    row["sex"] = rng.choice(["male", "male", "female", "Female", None])
    row["embarked"] = rng.choice(["S", "S", "C", "Ç.`", None])
    row["fare"] = rng.choice([rng.expovariate(0.05), 8.0, NAN])
    row["survived"] = int(rng.random() < (0.7 if row["sex"] == "female" else 0.3))
    return row | ({"survived": 2} if key < 7 else {})


def _make_weather_row(rng, key, name):
    return {
        "ship_id": 100 - key,
        "nombre_barco": name,
        "clima": rng.choice(["fog", "fog", "fair", None]),
        "temperaturamedia": rng.choice([rng.uniform(-5, 30), rng.uniform(-5, 30), NAN]),
    }


def _make_survey_row(rng):
    nights = rng.randint(1, 20)
    return {
        "passengerid": rng.randrange(900),
        "form_code": "A",
        "age": rng.choice(PASSENGER_VALUES["age"]),
        "nights": rng.choice([nights, nights, None]),
        "distance_km": rng.choice([1e9 + nights + rng.random(), NAN]),
        "luggage_kg": rng.choice([nights + rng.random(), None]),
        "onboard_spend": rng.choice([0.0, rng.expovariate(0.01), None]),
        "earlier_trips": rng.choice([0, 1, 2]),
        "comfort": rng.choice([3, None]),
        "complaints": rng.choice([0, 1, 1, 2]),
        "trip_purpose": rng.choice(["work", "Work", "", None]),
        "agency_score": rng.choice(
            [0.0, -0.0, 0.5, rng.random(), rng.random(), NAN, None]
        ),
        "rebooked": rng.choice([0, 0, 1, 1, None]),
        "seasick": rng.choice([True, False, None]),
    }


def _make_feed(rng):
    start = datetime.datetime(2025, 3, 3)
    timestamps = [
        start + datetime.timedelta(hours=12 * i, seconds=-1) for i in range(6)
    ]
    messages = [
        {
            "msg_id": i,
            "recorded_at": rng.choice([*timestamps, None]),
            "received_at": start,
        }
        | _make_passenger(
            rng, rng.choice([rng.randrange(60), rng.randrange(2000), 3, None])
        )
        for i in range(300)
    ]
    deliveries = messages + rng.choices(messages, k=60) + [messages[0]] * 180
    rng.shuffle(deliveries)
    return deliveries


def _make_manifest_lines(rng, passengers):
    records = [
        to_csv_text([row.values()])[:-1]
        for row in passengers
        if "\n" not in (row["name"] or "")
    ]
    lines = [(rng.choice([1, 1, 2, 3]), text) for text in records + EDGE_CASE_LINES]
    lines += [(4, "TRUE,1"), (4, "false,2.5")]
    rng.shuffle(lines)
    headers = [(file_id, "header") for file_id in range(1, 6)]
    return [
        {
            "line_id": 1000 * i - 5,
            "file_id": file_id,
            "line_no": max(i - 3, 1),
            "line_text": text,
        }
        for i, (file_id, text) in enumerate(headers + lines)
    ]


def _make_uploads(passengers):
    def to_csv_bytes(rows, line_end="\n"):
        return to_csv_text(
            [passengers[0].keys(), *(row.values() for row in rows)], line_end
        ).encode()

    files = {
        "a.csv": to_csv_bytes(passengers[:150]),
        "b.CSV.GZ": gzip.compress(
            b"\xef\xbb\xbf" + to_csv_bytes(passengers[150:], "\r\n")
        ),
        "again.csv": to_csv_bytes(passengers[:150]),
        "cut.gz": gzip.compress(to_csv_bytes(passengers))[:-20],
        "notes.json": b"{}",
    }
    return [
        {"file_id": i, "file_name": name, "file_bytes": data}
        for i, (name, data) in enumerate(files.items())
    ]


def _make_customer(rng, key):
    return {
        "c_custkey": key,
        "c_acctbal": rng.choice([-5.0, 0.0, 10.0, 12.0, 14.0, 9000.0, NAN, None]),
        "c_mktsegment": rng.choice(["A", "B", "", None]),
    }
