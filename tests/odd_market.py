"""A complete dataset of edge-case rows. All data, including the malformed text, is synthetic."""

import datetime as dt
import random
from pathlib import Path

import numpy as np

from barloom.queries.inputs import TABLE_SCHEMAS
from tests.builders import (
    INF,
    NAN,
    to_feed_rows,
    to_store_rows,
    make_bars,
    day,
    instant,
    make_random_walk,
    write_parquet_rows,
)

# Symbols that can break path handling, CSV parsing, type inference, case folding or UTF-16 ordering.
EDGE_CASE_SYMBOLS = (
    "",
    " LONG",
    "LONG ",
    "long",
    "É",
    "É",
    "ｚ",
    "\U0001f4c8",
    "A,B",
    'A"B',
    "A/B",
    "A=B",
    "A\\B",
    "A\nB",
    "A+B",
    "A*",
    "%41",
    "007",
    "7",
    "#X",
    "_U",
    "..",
    "null",
    "NaN",
)


def write_edge_case_dataset(data_dir: Path) -> None:
    """Write every table to ``data_dir`` as Parquet, with rows in random order."""
    tables = {
        "bar_feed": _make_bar_feed(),
        "bar_files": _make_bar_files(),
        "bar_store": _make_bar_store(),
        "constituents": _make_constituents(),
        "exchange_calendar": _make_exchange_calendar(),
        "forecast_log": _make_forecast_log(),
        "model_tensors": _make_model_tensors(),
        "run_configs": _make_run_configs(),
        "saliency_files": _make_saliency_files(),
        "saved_models": _make_saved_models(),
        "top_list": _make_top_list(),
        "trades": _make_trades(),
        "wide_downloads": _make_wide_downloads(),
    }
    for name, rows in tables.items():
        random.Random(0).shuffle(rows)
        write_parquet_rows(data_dir / f"{name}.parquet", rows, TABLE_SCHEMAS[name])


def _make_bar_store() -> list:
    dirty_bars = [
        list(bar) for bar in make_random_walk("HOLE", 420, "2019-11-01", seed=2)
    ]
    for index in (0, 1, *range(40, 75)):
        dirty_bars[index][5] = None if index % 2 else NAN
    dirty_bars[90][3], dirty_bars[91][4], dirty_bars[95][6], dirty_bars[100][5] = (
        INF,
        -INF,
        None,
        0.0,
    )
    dirty_bars[105][3:5] = 1.0, 90.0
    bars = [
        *make_random_walk("LONG", 620, "2019-10-01", seed=1),
        *dirty_bars[:200],
        *dirty_bars[203:],
        *make_random_walk("GONE", 200, "1999-09-01", seed=3),
        *make_random_walk("OLD", 30, "1969-12-15", seed=4),
        *make_random_walk("LATE", 130, "2021-06-01", seed=5),
        *make_random_walk("SIXTY", 60, "2021-06-01", seed=6),
        *make_random_walk("ONE", 61, "2021-06-01", seed=7),
        *make_random_walk("TWO", 62, "2020-10-08", seed=8),
        *make_bars("FLAT", [0.1] * 200, [0] * 200, "2020-07-01"),
        *make_bars("VOID", [None] * 25, [None] * 25),
        *make_bars("NEG", [-1.0, -2.5, 0.0, 3.0] * 8, [-5, 2**53 + 1, 7, None] * 8),
        *(
            bar
            for symbol in EDGE_CASE_SYMBOLS
            for bar in make_bars(symbol, [1 / 3, 1e-7, 1234567.125])
        ),
    ]
    store_rows = to_store_rows(bars)
    provisional_rows = [
        (instant("2020-03-02 23:59:59.999999"), "LONG", 1.0, 2.0, 0.5, 1.5, 10),
        (instant("2020-03-03 00:00:00"), "LONG", 9.0, 9.0, 9.0, 9.0, None),
        (instant("2020-03-07 05:00:00"), "LONG", 50.0, 51.0, 49.0, 50.5, 300),
        (instant("2020-03-07 06:00:00"), "LONG", 50.0, 51.0, 49.0, NAN, 300),
        (instant("2020-01-01 05:00:00"), "VOID", NAN, INF, None, -INF, None),
    ]
    return store_rows + store_rows[::9] + provisional_rows


def _make_bar_feed() -> list:
    recent_bars = make_random_walk("LONG", 40, "2022-01-21", seed=11)
    return [
        *to_feed_rows(recent_bars[:30], 1, "2022-03-03 15:00"),
        *to_feed_rows(
            make_random_walk("LONG", 40, "2022-01-21", seed=12), 2, "2022-03-17 15:00"
        ),
        *to_feed_rows(recent_bars[-5:], 2, "2022-03-17 15:00"),
        *to_feed_rows(
            make_bars("LONG", [None, NAN], start="2022-03-01"), 3, "2022-03-17 16:00"
        ),
        *to_feed_rows(
            [("LONG", day("2020-02-08"), 5.0, 6.0, 4.0, 5.0, 9)], 4, "2022-03-10 01:00"
        ),
        *to_feed_rows(
            make_bars("GONE", [7.0, 8.0], start="1999-08-02"), 5, "2022-03-11 01:00"
        ),
        *to_feed_rows(make_bars("VOID", [7.0]), 6, "2022-03-11 01:00"),
        *to_feed_rows(
            make_bars("FLAT", [0.1], [0], "2020-07-01"), 7, "2022-03-12 01:00"
        ),
        *to_feed_rows(
            make_bars("NEW", [1.0, INF, 3.0], start="2022-03-15"), 8, "2022-03-17 00:00"
        ),
        *to_feed_rows(
            make_bars("STRAY", [1.0, 2.0], start="2022-03-01"), 9, "2022-03-14 01:00"
        ),
        *to_feed_rows(make_bars("", [1.0], start="2022-03-01"), 10, "2022-03-14 01:00"),
        (11, instant("2022-03-16 01:00"), "LATE", *[None] * 8),
        *(
            (12, instant(date), symbol, instant(date), *[None] * 5, dividend, split)
            for symbol in ("HOLE", "NEG", "VOID", "NEVER")
            for date, dividend, split in (
                ("2020-01-04", 0.5, 2.0),
                ("2020-01-04", INF, 0.1),
                ("2020-01-08", 1.0, None),
                ("2020-02-03", 1e9, -2.0),
            )
        ),
    ]


def _make_exchange_calendar() -> list:
    days = (day("2020-01-01") + dt.timedelta(days=offset) for offset in range(700))
    return [(date, None, None) for date in days if date.weekday() < 5 or date.day == 7]


def _make_constituents() -> list:
    symbols = ("LONG", "LONG", "HOLE", "LATE", "NEW", "NEVER", None, *EDGE_CASE_SYMBOLS)
    company = 'Ñu "Mills",\nInc.\\'
    return [(symbol, company, None, "2020-01-01") for symbol in symbols] + [(None,) * 4]


def _make_top_list() -> list:
    weights = ("3.21%", " 1% ", "n/a", None, "1.%", ".5%", "-2%", "4", "٣%", "5%\n")
    symbols = ("LONG", "LONG", "OLD", "VOID", "NEG", "NEVER", None, *EDGE_CASE_SYMBOLS)
    return [
        (rank, 'A, "B"', weights[rank % len(weights)], symbol, None)
        for rank, symbol in enumerate(symbols, start=1)
    ]


def _make_trades() -> list:
    rng = random.Random(1)
    start_time = instant("2022-02-01 00:00")
    trades = []
    for trade_id in range(1_500):
        traded_at = start_time + dt.timedelta(minutes=30 * rng.randrange(48 * 30))
        delay = dt.timedelta(minutes=rng.choice([0, 0, 0, 1, 60, 90, 600, 3_000, -1]))
        price = rng.choice(
            [round(rng.uniform(9, 11), 1)] * 20 + [None, NAN, INF, 0.0, -1.0]
        )
        shares = rng.choice([100, 200, 2**40] * 6 + [None, 0, -5])
        symbol = rng.choice(["HOT"] * 6 + ["hot", "", "A,B"])
        trades.append(
            (trade_id - 700, symbol, traded_at, traded_at + delay, price, shares)
        )
    return trades + trades[::7]


def _make_wide_downloads() -> list:
    cells = [
        ("Open", "AAA", 1.0),
        ("Open", "AAA", 2.0),
        ("open", "AAA", 9.0),
        ("Close", "AAA", NAN),
        ("Volume", "AAA", -7.9),
        ("Volume", "BIG", 2.0**63),
        ("Volume", "MIN", -(2.0**63)),
        ("High", None, 1.0),
        ("Adj Close", "ADJ", 1.0),
        (None, "AAA", 1.0),
        ("Low", "", 0.0),
        ("Low", "INF", INF),
        None,
    ]
    cell_lists = (cells, cells[:1], [("Close", "AAA", 3.0)], [], None)
    return [
        (download_id, day("2022-01-03"), row_cells)
        for download_id in (1, 2)
        for row_cells in cell_lists[download_id - 1 :]
    ]


def _make_bar_files() -> list:
    header = "date,symbol,open,high,low,close,volume"
    lines = [
        header,
        "2021-01-04,AAA,1,2,0.5,1.5,100",
        "2021-01-04,AAA,1,2,0.5,1.5,100",
        "2021-01-05 21:00:00-05:00, AAA ,1e2,+2.,.5,-1.5E-1,5.0",
        "2021-01-06 00:30:00+01:00,AAA,NaN,inf,-INF,,nan",
        "2021-01-07,AAA,1,2,3,4,9223372036854775807",
        "2021-01-08,AAA,1,2,3,4,1.5e3",
        "2021-01-11,AAA,1,2,3,4,0.0",
        "",
        header,
        "2021-01-07,BAD,1,2,3,4,9223372036854775808",
        "2021-01-08,BAD,1,2,3,4,5.5",
        "2021-02-30,BAD,1,2,3,4,5",
        "2021-1-4,BAD,1,2,3,4,5",
        "2021-01-04 25:00:00+00:00,BAD,1,2,3,4,5",
        "2021-01-04,BAD,1d,2,3,4,5",
        "2021-01-04,BAD,0x1,2,3,4,5",
        "2021-01-04,BAD,1,2,3,Infinity,5",
        "2021-01-04, ,1,2,3,4,5",
        "2021-01-04,BAD,1,2,3,4",
        "2021-01-04,BAD,1,2,3,4,5,6",
    ]
    minimal_csv = f"{header}\n{lines[1]}\n"
    edge_case_paths = (
        "_a.csv",
        ".b.csv",
        "../c.csv",
        "/d.csv",
        "e//f.csv",
        "k=v/é +%41:[*].csv",
    )
    return [
        ("2021/a.csv", "\n".join(lines)),
        (
            "2021/crlf.csv",
            " Symbol ,Close,extra,DATE,close\r\nBBB,2,x,2021-01-04,3\r\n\r\n",
        ),
        ("no_symbol.csv", "date,close\n2021-01-04,1\n"),
        ("late_header.csv", f"\n{minimal_csv}"),
        ("empty.csv", ""),
        *((path, minimal_csv) for path in ("a.csv.tmp", "a.CSV", *edge_case_paths)),
    ]


def _make_saved_models() -> list:
    def make_model_row(symbol: str, units: int, **overrides) -> tuple:
        rng = np.random.default_rng(units)
        params = {
            "scale_min": [20.0, 20.0, 20.0, 20.0, 0.0],
            "scale_max": [90.0, 90.0, 90.0, 90.0, 1e6],
            "w_input": rng.normal(0, 0.4, (units, 5)).tolist(),
            "w_state": rng.normal(0, 0.4, (units, units)).tolist(),
            "bias": rng.normal(0, 0.1, units).tolist(),
            "w_out": rng.normal(0, 1, units).tolist(),
            "intercept": 0.1,
        }
        return (symbol, *(params | overrides).values())

    return [
        make_model_row("LONG", 3),
        make_model_row("ONE", 1),
        make_model_row("SIXTY", 2),
        make_model_row("NEG", 2),
        make_model_row("NEVER", 2),
        make_model_row("FLAT", 2, scale_min=[0.1] * 5, scale_max=[0.1] * 5),
        make_model_row("HOLE", 2, w_state=[[0.1, 0.2], [0.3]]),
        make_model_row("LATE", 2, w_input=[[0.1] * 5, None]),
        make_model_row("TWO", 2, bias=[0.1, None]),
        make_model_row("GONE", 2, w_out=[0.1, NAN]),
        make_model_row("OLD", 2, scale_max=None),
        make_model_row("VOID", 0),
        make_model_row("long", 2, intercept=INF),
    ]


def _make_run_configs() -> list:
    return [
        (1, "wide", 1, 32, 5, 200, ["open", None]),
        (2, "wide", 2, None, None, None, None),
        (3, ' a,"b" ', 1, 64, 9, None, []),
        (4, "idle", 1, 8, 1, 10, ["close"]),
    ]


def _make_forecast_log() -> list:
    rng = random.Random(2)
    target_dates = [
        day("2020-01-01") + dt.timedelta(days=offset) for offset in range(0, 240, 6)
    ]
    return [
        (
            run_id,
            symbol,
            target_date,
            rng.choice([rng.uniform(40, 60)] * 9 + [None, NAN, INF]),
            instant(f"2022-03-17 0{rng.randrange(4)}:00"),
        )
        for run_id in (1, 2, 3, -9)
        for symbol in ("LONG", "HOLE", "FLAT", "NEVER", "", "A,B")
        for target_date in target_dates * 2
    ] + [
        (1, "FLAT", target_date, 0.1, instant("2022-03-17 09:00"))
        for target_date in target_dates
    ]


def _make_model_tensors() -> list:
    tensors = (
        [[1.0, -2.0, 3.0], [NAN, 0.5], None, [None, INF, -4.0, 0.25]],
        [[0.5], [0.25]],
        [[], [-1.0, None]],
        [],
        None,
    )
    kinds = ("gradient", "Gradient", "feature_attention", "time_attention")
    rows = [
        (
            run_id,
            symbol,
            day("2022-01-03") + dt.timedelta(days=index // 2),
            kind,
            tensor,
        )
        for run_id, symbol, count in (
            (1, "AAA", 2),
            (1, "aaa", 5),
            (2, "AAA", 3),
            (-9, "", 1),
        )
        for kind in kinds
        for index, tensor in enumerate(tensors[:count])
    ]
    return [(tensor_id, *row) for tensor_id, row in enumerate(rows)]


def _make_saliency_files() -> list:
    feature_names = [f"f{index}" for index in range(23)]
    return [
        (
            "a_set_1/saliency_AAA.csv",
            "ticker,open,close\nAAA,0.5,1e-1\nAAA,1.5,nan\nAAA,9\n",
        ),
        ("a_set_1/saliency_BBB.csv", "close,open,ticker\r\n0.25,,BBB\r\n"),
        ("a_set_01/saliency_AAA.csv", "open, close,Ticker\n4, 1,2"),
        ("a_set_2/saliency_é x.csv", "open,close\n1e999,-2\n"),
        ("b_set_x_set_3/saliency_timely.csv", "open,close\n3,0x1\n"),
        (
            "plain/saliency_AAA.csv",
            f"{','.join(feature_names)}\n{','.join('1' for _ in feature_names)}\n",
        ),
        ("_hidden_set_1/saliency_AAA.csv", "open\n7\n"),
        ("a_set_1/saliency_time_AAA.csv", "time_saliency\n1\n\nnan\n2e0\n 3\n4,5\n6"),
        ("a_set_1/saliency_time_BBB.csv", "0.5\r\n3\r\n4\r\n"),
        ("a_set_1/saliency_time_CCC.csv", ""),
        ("a_set_1/deep/saliency_AAA.csv", "open\n9\n"),
        ("a_set_1/Saliency_AAA.csv", "open\n9\n"),
        ("a_set_1/saliency_AAA.csv.tmp", "open\n9\n"),
        ("saliency_AAA.csv", "open\n9\n"),
    ]
