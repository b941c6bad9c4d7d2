"""Build a copy of a sample feed with rare edge cases that its key constraints allow.

All added and modified values, including the corrupted CSV lines, are synthetic test data.
"""

from __future__ import annotations

from pathlib import Path

import duckdb

from gridmart.sources.feed import FEED_SCHEMAS

INT_MAX = 2**31 - 1

_TIME_TEXTS = [
    "0",
    "0.001",
    " 1:27.4525 ",
    "1:99.9995",
    "35791:23.647",
    "35791:23.648",
    "000000000001:00000000000002.50000000000000000000000000000000000000000001",
    "1:02:03.4",
    "1:27.",
    "1:27.4\n",
    "\t58.1",
    "٥٨.١",
]
_RACE_DATES = [
    None,
    "1899-12-31",
    "1900-01-01",
    "1949-12-31",
    "2025-04-01",
    "2033-01-01",
]
_ARRIVALS = ["2000-01-01 00:00:00", "2021-07-01 00:00:00", "2026-02-03 04:05:06"]

# Per table: the key columns shared by a row and its duplicates, and edge-case values for other columns.
_ALTERATIONS = {
    "circuits": (
        "circuit_id, arrived_at",
        {"country": [None, "Unknown", "usa"], "city": [None]},
    ),
    "constructors": (
        "constructor_id, arrived_at",
        {
            "constructor_name": [None, "Quessary"],
            "nationality": ["Unknown", " ", "\tGerman"],
        },
    ),
    "drivers": (
        "driver_id, arrived_at",
        {
            "code": [None, "Unknown", "N/A", ""],
            "surname": [None],
            "dob": ["0900-01-01", "2090-01-01"],
            "nationality": [None, "Unknown"],
        },
    ),
    "races": (
        "race_id",
        {
            "race_date": _RACE_DATES,
            "season": [None, -5, 2031],
            "round_no": [None, -1, 300],
            "circuit_id": [None],
            "arrived_at": _ARRIVALS,
        },
    ),
    "results": (
        "result_id",
        {
            "driver_id": [None],
            "constructor_id": [None],
            "grid": [None, -1, 1, INT_MAX],
            "finish_position": [0, 1, 2],
            "position_order": [None, 1, -INT_MAX, INT_MAX],
            "points": [None, "-9999.99", "9999.99"],
            "time_ms": [-INT_MAX, INT_MAX],
            "fastest_lap_time": _TIME_TEXTS,
            "arrived_at": _ARRIVALS,
        },
    ),
    "qualifying": (
        "qualify_id",
        {"race_id": [None], "q1": _TIME_TEXTS, "arrived_at": _ARRIVALS},
    ),
    "lap_times": (
        "race_id, driver_id, lap",
        {
            "time_ms": [None, 0, INT_MAX],
            "lap_position": [None],
            "arrived_at": _ARRIVALS,
        },
    ),
    "pit_stops": (
        "race_id, driver_id, stop_no",
        {
            "lap": [None, -70, 0, 5, 63, 64, INT_MAX],
            "duration_ms": [None, 60000, INT_MAX],
        },
    ),
    "standings": (
        "standing_id",
        {"driver_id": [None, 1], "constructor_id": [1], "arrived_at": _ARRIVALS},
    ),
}

_EDGE_CASE_LINES = {
    "results.csv": [
        '+7001,5000000011,1,1,"\\N", 7 ,1,"a,""b""",1,9999.995,2147483648,,1e3,-0,1.0," ",.5,1',
        '7002,5000000011,1,1,1,1,1,"",1,-1.005,00000000000000000000001,x,1,1,1,x,5.,1',
        '07001,5000000011,1,1,1,1,1,"1",1,1,1,"a\nb",1,1,1,x,1,1',
        "9223372036854775808" + ",1" * 17,
    ],
    "drivers.csv": [
        '9001, \\N ,\t7,"""",",","\\",0000-01-01,"",',
        '9002,a,1,b,c,d, 2020-02-29 ,e,"f"g',
        "9003,a,1,b,c,d,2021-2-3,e,f",
        "9004,a,1,b,c,d,1500-02-28,e,f",
    ],
    "seasons.csv": ["3000000000,x", '"2021",again'],
    "lap_times.csv": ["5000000011,1,3000000000,1,,1", '"', ",,,,,"],
    "notes/extra file.txt": ["", ",", '"",""', '"' + '""' * 5000 + '"', "," * 5000],
}


def write_edge_case_feed(sample_dir: str, output_dir: Path) -> None:
    """Copy the feed in ``sample_dir`` to ``output_dir``, injecting edge cases."""
    conn = duckdb.connect()
    for table in FEED_SCHEMAS:
        conn.execute(f"CREATE TABLE {table} AS FROM '{sample_dir}/{table}.parquet'")

    for table, (key_columns, values_by_column) in _ALTERATIONS.items():
        for column, values in values_by_column.items():
            for bucket, value in enumerate(values):
                predicate = (
                    f"hash(concat_ws('/', '{column}', {key_columns})) % 60 = {bucket}"
                )
                conn.execute(
                    f"UPDATE {table} SET {column} = ? WHERE {predicate}", [value]
                )

    # Give some races lap numbers that are negative, sparse, and span multiple blocks.
    conn.execute("UPDATE lap_times SET lap = lap * 9 - 80 WHERE race_id % 7 = 0")
    conn.execute(
        "UPDATE pit_stops SET lap = lap * 9 - 80 WHERE race_id % 7 = 0 AND lap < 60"
    )

    for file_name, lines in _EDGE_CASE_LINES.items():
        for line_no, line in enumerate(lines, start=10**12):
            conn.execute(
                "INSERT INTO csv_lines VALUES (?, ?, ?)", [file_name, line_no, line]
            )
    conn.execute("DELETE FROM csv_lines WHERE file_name = 'constructor_results.csv'")

    for table in FEED_SCHEMAS:
        conn.execute(f"COPY {table} TO '{output_dir}/{table}.parquet'")
