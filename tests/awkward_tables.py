"""Generators for small edge-case tables. All rows, including the corrupt ones, are synthetic."""

import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

EDGE_CASE_LABELS = ["A"] * 6 + ["B", "B", "C", "D", "a", " A", "", None]
# Includes a negative batch number and gaps wider than any batch window.
BATCH_NUMBERS = [-2, 0, 1, 2, 7, 8, 17, 18, 30]
# The timestamps span a daylight saving transition and skip one day.
TIMESTAMPS = [
    datetime(2025, 3, 8) + timedelta(hours=hours)
    for hours in (0, 3, 23.9, 24, 26.5, 50, 100)
]

EDGE_CASE_ITEM_LINES = [
    *(
        None,
        "",
        " \t",
        "+7",
        "007",
        " 7\t",
        "-0",
        "-",
        "7.0",
        "1e3",
        "0x1F",
        "7 7",
        "7L",
        "1_000",
    ),
    *(
        "\u22127",
        "\u0667",
        "\x0b7",
        "7\x00",
        "7\u2028",
        "7\x85",
        "\ufeff7",
        "0" * 5000 + "7",
    ),
    *(
        str(value)
        for value in (2**63 - 1, 2**63, -(2**63), -(2**63) - 1, 7 + 8191, 7 - 8191)
    ),
]

EDGE_CASE_POINT_LINES = [
    *(
        "\ufeff1,2,3,A",
        None,
        "",
        " \t ",
        "x,y,z,label",
        "1,2,A",
        "1,2,3,4,A",
        "1,2,3,A,",
        ",,,",
    ),
    *(
        "1,2,3,",
        "1,2,3, A",
        "1,2,3,A \t",
        " +2. ,\t.5, -3E-2 ,B",
        "1,2,3,\u0410",
        "1,2,3,A\u2028",
    ),
    *(
        "NaN,2,3,A",
        "1,-inf,3,A",
        "1,2,1e999,A",
        "1e-999,2,3,A",
        "1.5f,2,3,A",
        "1d,2,3,A",
    ),
    *(
        '"1",2,3,A',
        "0x1p3,2,3,A",
        ".,2,3,A",
        "1e,2,3,A",
        "1\x0b,2,3,A",
        "1,2,3,A" * 3000,
    ),
]


def write_edge_case_tables(sample_dir: Path, folder: Path) -> str:
    """Write the tables to ``folder``, reusing the schemas, centers and hashes in ``sample_dir``."""
    rng = random.Random(5)
    generators = {
        "item_lines": _generate_item_lines,
        "item_updates": _generate_item_updates,
        "item_probes": _generate_item_probes,
        "point_lines": _generate_point_lines,
        "pickups": _generate_pickups,
        "rider_vectors": _generate_rider_vectors,
        "customer": _generate_customers,
        "orders": _generate_orders,
        "lineitem": _generate_line_items,
    }
    for name, generate in generators.items():
        schema = pq.read_schema(sample_dir / f"{name}.parquet")
        rows = [dict(zip(schema.names, row)) for row in generate(rng)]
        pq.write_table(pa.Table.from_pylist(rows, schema), folder / f"{name}.parquet")
    for name in ("center_sets", "hash_pairs"):
        pq.write_table(
            pq.read_table(sample_dir / f"{name}.parquet"), folder / f"{name}.parquet"
        )
    return str(folder)


def _generate_item_lines(draws):
    lines_by_port = {
        1: ["42"] * 150 + [str(int(30 * draws.random() ** 3)) for _ in range(200)],
        2: [str(1000 + i) for i in range(40)],
        3: EDGE_CASE_ITEM_LINES,
        4: ["junk", None],
        5: ["-5"],
    }
    lines = [
        (port, line)
        for port, port_lines in lines_by_port.items()
        for line in port_lines
    ]
    rows = [
        (
            row_id,
            port,
            draws.choice(BATCH_NUMBERS),
            draws.choice([*TIMESTAMPS, None]),
            line,
        )
        for row_id, (port, line) in enumerate(lines)
    ]
    redelivered = [
        (row_id, 1, 30, None, f"+0{line} ") for row_id, *_, line in rows[140:160]
    ]
    return [
        *rows,
        *rows[:5],
        *redelivered,
        (0, 1, 1, TIMESTAMPS[0], "43"),
        (999, 4, 12, None, "\ufeff7"),
    ]


def _generate_item_updates(draws):
    rows = [
        (
            row_id,
            draws.choice(BATCH_NUMBERS),
            draws.choice([None, *range(-3, 9)]),
            weight,
        )
        for row_id, weight in enumerate([None, 0, 1, 2, -1, 2**31 - 1, -(2**31)] * 12)
    ]
    net_zero = [(100, 0, 50, -4), (101, 18, 50, 4), (102, 30, 50, 0)]
    reinserted = [(103, 0, 51, 3), (104, 17, 51, -3), (105, 30, 51, 2)]
    int64_limits = [
        (106, 1, 2**63 - 1, 1),
        (107, 1, -(2**63), 1),
        (108, 30, -(2**63), 0),
    ]
    return rows + rows[:9] + net_zero + reinserted + int64_limits


def _generate_item_probes(draws):
    items = [None, 42, 42, 7, 0, -5, 123456, 2**63 - 1, -(2**63)]
    batch_numbers = [-9, *BATCH_NUMBERS, 4, 5, 6, 12, 33, 34, 90]
    return [
        (row_id, draws.choice(batch_numbers), draws.choice(items))
        for row_id in range(120)
    ]


def _generate_point_lines(draws):
    def make_line():
        position = [draws.choice((-6, 6)) + draws.gauss(0, 2) for _ in range(3)]
        return ",".join(
            [*(f"{value:.4f}" for value in position), draws.choice("AAABC")]
        )

    lines = (
        EDGE_CASE_POINT_LINES
        + [make_line() for _ in range(80)]
        + ["0.1,0.2,0.3,A"] * 50
    )
    return [
        (row_id, f"part-{row_id % 3}.csv", line) for row_id, line in enumerate(lines)
    ]


def _generate_pickups(draws):
    def make_row(row_id, fleet, lat, lon, label):
        return (
            row_id,
            fleet,
            draws.choice(BATCH_NUMBERS),
            draws.choice([*TIMESTAMPS, None]),
            lat,
            lon,
            label,
        )

    fleets = ["big"] * 8 + ["Big", " big", "", None]
    random_positions = [
        (draws.gauss(36.25, 0.1), draws.gauss(-41.5, 0.1)) for _ in range(150)
    ]
    midpoints = [(36.25, -41.5)] * 8
    outliers = [(0.0, 0.0), (38.7, -39.0)]
    invalid_positions = [
        (None, -41.5),
        (math.nan, -41.5),
        (36.2, math.inf),
        (-math.inf, None),
    ]
    rows = [
        make_row(
            row_id, draws.choice(fleets), *position, draws.choice(EDGE_CASE_LABELS)
        )
        for row_id, position in enumerate(
            random_positions + midpoints + outliers + invalid_positions
        )
    ]
    colocated = [
        make_row(500 + n, "one spot", 36.1, -41.3, label)
        for n, label in enumerate("AAABB")
    ]
    small_fleets = [
        make_row(600, "alone", 36.3, -41.4, "B"),
        make_row(601, "no points", None, None, "A"),
    ]
    return rows + [rows[0]] * 80 + colocated + small_fleets


def _generate_rider_vectors(draws):
    vectors = [[draws.gauss(0, 1 + i % 3) for _ in range(32)] for i in range(90)]
    invalid_vectors = [None, [], [1.0] * 31, [1.0] * 33]
    invalid_vectors += [
        [1.0] * 31 + [last] for last in (None, math.nan, math.inf, -math.inf)
    ]
    vectors += [[0.0] * 32] * 3 + [vectors[0]] * 40 + invalid_vectors
    return [
        (row_id, vector, draws.choice(EDGE_CASE_LABELS))
        for row_id, vector in enumerate(vectors)
    ]


def _generate_customers(draws):
    nation_balances = [
        (None, 5.0),
        (3, math.nan),
        (3, 1000.0),
        (3, 1000.0),
        (4, None),
        (3, math.inf),
    ]
    nation_balances += [
        (draws.randrange(25), draws.uniform(-999, 9999)) for _ in range(30)
    ]
    segments = ["BUILDING", "building", "MACHINERY", None]
    return [
        (key, "made up", *fields, draws.choice(segments))
        for key, fields in enumerate(nation_balances)
    ]


def _generate_orders(draws):
    prices = [
        None,
        math.nan,
        math.inf,
        -5.0,
        *(draws.uniform(1, 9999) for _ in range(80)),
    ]
    customer_keys = [None, 999, *range(25), *[7] * 10]
    return [
        (key, draws.choice(customer_keys), "O", price)
        for key, price in enumerate(prices)
    ]


def _generate_line_items(draws):
    amounts = [(2.0, 1500.5)] * 2 + [
        (None, 1.0),
        (1.0, math.nan),
        (math.inf, 1.0),
        (0.0, -3.0),
    ]
    return [
        (1, 1, 1, 1, *amount, 0.0, 0.0, draws.choice(["A", None])) for amount in amounts
    ]
