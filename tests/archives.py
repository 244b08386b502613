"""Builders for small test archives. All stocks, names, prices and corrupted lines are synthetic."""

import json
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tapewatch.operators.quotes import NUMERIC_COLUMNS
from tapewatch.sources.archive import SCHEMAS

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}

START = datetime(2021, 1, 1)

# U+FF21 sorts before U+1F600 by code point, but after it in UTF-16.
STOCKS = [
    "AAA",
    "BBB",
    "CCC",
    "DDD",
    "EEE",
    "FFF",
    "LATE",
    "NEVER",
    "aaa",
    " AAA ",
    "A;B",
    "\uff21",
    "\U0001f600",
]


def write_archive(folder: Path, **tables: list[dict]) -> str:
    """Write all five archive tables as Parquet; omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for name, ddl in SCHEMAS.items():
        schema = pa.schema(
            [
                (column, ARROW_TYPES[dtype])
                for column, dtype in map(str.split, ddl.split(", "))
            ]
        )
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), schema),
            folder / f"{name}.parquet",
        )
    return str(folder)


def make_tick(
    stock: str, day: str | date, low: float = 9.0, high: float = 10.0, **overrides
) -> dict:
    day = date.fromisoformat(day) if isinstance(day, str) else day
    numeric_fields = dict(zip(NUMERIC_COLUMNS, (low, high, low, high, high, 100.0)))
    return {
        "feed_id": 0,
        "received_at": START,
        "trade_date": day,
        **numeric_fields,
        "stock": stock,
        **overrides,
    }


def assign_arrival_ids(rows: list[dict], id_column: str = "tick_id") -> list[dict]:
    return [{**row, id_column: 10 * i} for i, row in enumerate(rows, start=1)]


def quote_line(row: dict) -> str:
    return ",".join(
        [
            f"{row['trade_date']}T00:00:00.000Z",
            *[str(row[name]) for name in NUMERIC_COLUMNS],
            str(row["stock"]),
        ]
    )


def make_file_rows(
    file_name: str,
    lines: list[str | None],
    feed_id: int = 0,
    received_at: datetime = START,
) -> list[dict]:
    """Return the rows for a file containing a header followed by ``lines``."""
    metadata = {"file_name": file_name, "feed_id": feed_id, "received_at": received_at}
    return [
        {**metadata, "line_no": line_no, "line": line}
        for line_no, line in enumerate(["header", *lines], start=1)
    ]


def make_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Build shuffled tables with every kind of invalid data, skewed by stock, feed, file, key and timestamp."""
    rng = random.Random(seed)
    tables = {
        "ticks": assign_arrival_ids(_make_edge_case_ticks(rng)),
        "quote_lines": assign_arrival_ids(_make_edge_case_quote_lines(rng), "line_id"),
        "symbol_lines": assign_arrival_ids(
            _make_edge_case_symbol_lines(rng), "line_id"
        ),
        "monthly_records": _make_edge_case_records(rng, _make_monthly_record),
        "anomaly_records": _make_edge_case_records(rng, _make_anomaly_record),
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def _make_edge_case_ticks(chance: random.Random) -> list[dict]:
    date_ranges = {
        date(1959, 12, 29): 9,
        date(1969, 12, 28): 8,
        date(2021, 1, 20): 75,
        date(2022, 1, 15): 30,
    }
    days = [
        start + timedelta(days=offset)
        for start, num_days in date_ranges.items()
        for offset in range(num_days)
    ]
    ticks = []
    for day in days:
        arrival = max(START, datetime(day.year, day.month, day.day))
        anomalous_stocks = (
            chance.choice([["AAA", "BBB", "CCC"], ["DDD", "EEE", "FFF"]])
            if chance.random() < 0.3
            else []
        )
        for stock in [*chance.sample(STOCKS, 11), *["HOT"] * 6]:
            high = float(chance.randint(95, 105))
            low = (
                chance.choice([40.0, 55.0])
                if stock in anomalous_stocks
                else high - chance.randint(0, 6)
            )
            days_late = (
                chance.choice([1, 2, 3, 4, 9, 10, 11, 32])
                if chance.random() < 0.08
                else 0
            )
            row = make_tick(
                stock,
                day - timedelta(days=days_late),
                low,
                high,
                volume=100.0 * chance.randint(0, 5),
            )
            row["feed_id"] = chance.choice([0, 0, 0, 1, 2])
            # A long run of ticks shares the same arrival timestamp.
            is_stalled = date(2021, 2, 1) <= day < date(2021, 3, 15)
            row["received_at"] = (
                datetime(2021, 2, 1)
                if is_stalled
                else arrival + timedelta(hours=chance.choice([0, 6]))
            )
            ticks.append(_corrupt_row(chance, row) if chance.random() < 0.06 else row)
            if chance.random() < 0.03:
                ticks.append(
                    {**chance.choice(ticks), "received_at": row["received_at"]}
                )
    last_arrival = {"received_at": ticks[-1]["received_at"]}
    return [
        *ticks,
        make_tick("AAA", "1960-01-01", 1.0, 10.0, **last_arrival),
        make_tick("EDGE", days[-1], 60.0, 100.0, **last_arrival),
        make_tick("ZERO", days[-1], 0.0, 0.0, volume=0.0, **last_arrival),
        make_tick("ZERO", days[-1], -0.0, 0.0, volume=0.0, **last_arrival),
        *[
            make_tick("FLAT", day, 0.7, 1.0, feed_id=9, **last_arrival)
            for day in days[-25:]
        ],
        *[
            make_tick(
                "SPLIT", day, 19.0, 20.0, adj_close=10.0, feed_id=8, **last_arrival
            )
            for day in days[-6:-3]
        ],
        *[
            make_tick("SPLIT", day, 9.5, 10.0, feed_id=8, **last_arrival)
            for day in days[-3:]
        ],
    ]


def _corrupt_row(chance: random.Random, row: dict) -> dict:
    numeric_column = chance.choice(NUMERIC_COLUMNS)
    corruptions = [
        *[
            {numeric_column: value}
            for value in (None, float("nan"), float("inf"), -1.0, 0.0)
        ],
        {"stock": None},
        {"stock": ""},
        {"trade_date": None},
        {"adj_close": 0.0},
        {"adj_close": 30.0},
        {"high_price": 9900.0},
        {"high_price": 20.0},
        {"low_price": 10.0, "trade_date": row["trade_date"] - timedelta(days=2)},
    ]
    return {**row, **chance.choice(corruptions)}


BAD_QUOTE_LINES = {
    None: "no_match",
    "": "no_match",
    "date,open,high,low,close,adj_close,volume,stock": "no_match",
    "2020-01-02T,1,-2,3,4,5,6,AAA": "no_match",
    "2020-01-02T,1,2,1,,1,6,AAA": "no_match",
    "2020-01-02T,1,2,1,1e3,1,6,AAA": "no_match",
    "2020-01-02T,1,2,1,5.,1,6,AAA": "no_match",
    "2020-01-02T,1,2,\u0663,4,5,6,AAA": "no_match",
    "\ufeff2020-01-02T,1,2,3,4,5,6,AAA": "no_match",
    "2020-01-02 00:00,1,2,3,4,5,6,AAA": "no_match",
    "2020-01-02T,1,2,3,4,5,6,": "no_match",
    "2020-13-45T0,1,2,3,4,5,6,AAA": "bad_date",
    "2021-02-29T0,x,1,2,3,4,5,6,AAA": "bad_date",
    "2020-01-01Tz,note,1,2,3,4,5,6,AAA": "bad_number",
    "2020-01-02T,1,2,3,4,5,6,,": "empty_stock",
    "1900-01-01T,1,2,3,4,5,6,,AAA": "empty_stock",
    "1959-12-31T23:59:59-05:00,1,2,3,4,5,6,AAA": "before_1960",
}


def _make_edge_case_quote_lines(chance: random.Random) -> list[dict]:
    lines = [quote_line(row) for row in _make_edge_case_ticks(chance)]
    edge_case_lines = [
        "1960-01-01T,1,2,1,1,1,6,AAA,a note\u2028" + "\U0001f600" * 3000,
        '1960-01-02T,01,2.50,1,1,1,0,"AAA"',
        "1960-01-03T,1,2,3,4,5,6,7,8",
        *["1970-01-01T,1,9,1,1,1,6,HOT"] * 300,
    ]
    for line in [*BAD_QUOTE_LINES, *BAD_QUOTE_LINES, *edge_case_lines]:
        lines.insert(chance.randrange(len(lines)), line)
    bounds = [0, 150, 400, 1500, 1700, 2100, len(lines)]
    file_names = ["m.csv", "\U0001f600.csv", "big.csv", "\uff21.csv", "Z.csv", "a.csv"]
    rows = make_file_rows("header_only.csv", [])
    for i, file_name in enumerate(file_names):
        rows += make_file_rows(
            file_name, lines[bounds[i] : bounds[i + 1]], feed_id=i % 2
        )
    # In a file without a header, the first quote is dropped as if it were one.
    rows[1]["line"] = quote_line(make_tick("AAA", "2030-01-01"))
    return rows


def _make_edge_case_symbol_lines(chance: random.Random) -> list[dict]:
    listed_stocks = [
        stock
        for stock in [*STOCKS, "HOT", "EDGE", "ZERO", "FLAT"]
        if stock not in ("LATE", "NEVER", "aaa")
    ]
    initial_lines = [f"Y,{stock},{stock} Works,NORTH,N,100" for stock in listed_stocks]
    edge_case_lines = [
        None,
        "",
        "end of list",
        "Y,SHORT",
        "Y,THREE,",
        "Y,,No Symbol,NORTH,N,100",
        'Y,"",Quoted Empty,NORTH,N,100',
        'Y,"QQQ",Quoted Symbol,"",y,0000000100',
        'Y,AAA,"Acme, Inc. ""Prime""",SOUTH,Y,1',
        "Y,BBB,,,N,n/a",
        "Y,CCC,Semi; Colon,north,,999999999",
        'N,DDD,"Unclosed,NORTH,N,100',
        'N,EEE,In"side,NORTH,N,100',
        "N,FFF,Seven,NORTH,N,100,extra",
        "Y,BLANK1,  ,NORTH,N,100",
        "Y,BLANK2,  ,NORTH,N,100",
        "Y,NAMED1,Not Found,NORTH,N,100",
        "Y,NAMED2,Not Found,NORTH,N,100",
        'Y,LONG,"' + 'very ""long"", ' * 2000 + '",NORTH,N,100',
    ]
    chained_lines = [
        f"Y,LINK{(7 * i) % 23},Name {i + offset},NORTH,N,100"
        for i in range(23)
        for offset in (0, 1)
    ]
    renames = [f"Y,HOT,Hot {chance.choice('AB')},NORTH,Y,100" for _ in range(90)]
    lines_by_arrival = {
        START: initial_lines,
        datetime(2021, 2, 1): [*edge_case_lines, *renames[:30]],
        # Arrives exactly 720 hours after some of this stock's ticks.
        datetime(2021, 3, 3): ["Y,LATE,First,NORTH,N,100", "Y,LATE,Second,NORTH,N,100"],
        datetime(2021, 3, 28, 2, 30): [*chained_lines, *renames[30:60]],
        # An out-of-order file: its ids are higher than those of files with later timestamps.
        datetime(2021, 1, 25, 6): renames[60:],
        # A name history that is too long to fit in a single row.
        **{
            datetime(2021, 3, 16, 3) + timedelta(hours=12 * step): [renames[step]]
            for step in range(40)
        },
    }
    return [
        row
        for ts, lines in lines_by_arrival.items()
        for row in make_file_rows(f"{ts:%F}.csv", lines, received_at=ts)
    ]


def _make_monthly_record(chance: random.Random) -> tuple[str, dict]:
    stock, month = chance.choice(
        [
            ("HOT", "01"),
            (chance.choice(STOCKS), chance.choice(["01", "02", "12", "13"])),
        ]
    )
    name = chance.choice(['"Acme', '"Acme', "Semi; Colon", ""])
    metrics = {
        "close_avg": chance.random(),
        "low": chance.randint(1, 3),
        "high": 9.5,
        "volume_sum": 1e22,
    }
    metrics["volume_sum"] *= chance.randint(1, 3)
    dimensions = {"year": "2020", "month": month, "stock": stock, "stock_name": name}
    return f"2020-{month};{stock};{name}", {**metrics, **dimensions}


def _make_anomaly_record(chance: random.Random) -> tuple[str, dict]:
    stock = chance.choice(["HOT", chance.choice(STOCKS)])
    name = chance.choice(["Acme", "Semi; Colon", ""])
    start = chance.choice(
        [
            "2020-01-30",
            "2020-02-29",
            "2020-03-01",
            "2019-02-29",
            "2020-1-5",
            "2020-01-05T00:00",
        ]
    )
    end = chance.choice(["2020-03-03", "2020-03-04"])
    value = {
        "start_date": start,
        "end_date": end,
        "low": 1,
        "high": 2.5,
        "high_low_diff": chance.random(),
    }
    return f"{stock};{name};{start};{end}", {**value, "stock_name": name}


def _make_edge_case_records(chance: random.Random, make_record) -> list[dict]:
    rows = []
    for record_id in range(0, 1800, 3):
        key, value = make_record(chance)
        payload, field = json.dumps(value), chance.choice(list(value))
        if chance.random() < 0.4:
            invalid_values = [None, "1.5", "NaN", 2020, True, [1], {"low": 1}]
            payload = chance.choice(
                [
                    *[
                        json.dumps({**value, field: invalid_value})
                        for invalid_value in invalid_values
                    ],
                    json.dumps(
                        {
                            name: field_value
                            for name, field_value in value.items()
                            if name != field
                        }
                    ),
                    json.dumps({**value, "source": {"low": "x"}}, indent=2),
                    *[
                        None,
                        "",
                        "{}",
                        "null",
                        payload[:-1],
                        payload[:30],
                        f"[{payload}]",
                        payload + payload,
                        payload + " x",
                    ],
                    payload.replace('"', "'"),
                ]
            )
        if chance.random() < 0.05:
            key = chance.choice(
                [
                    None,
                    "",
                    key.split(";")[0],
                    "2020-01;AAA",
                    "AAA;2020-01-01;2020-01-04",
                ]
            )
        row = {
            "record_id": record_id,
            "published_at": START,
            "record_key": key,
            "record_value": payload,
        }
        rows += [row] * chance.choice([1, 1, 1, 2])
    return rows
