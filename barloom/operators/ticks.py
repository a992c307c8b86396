"""Tick-level indicators for series that are too large for a single task.

Trades are range-partitioned into similarly sized blocks by symbol, time and trade id, so even a
heavily skewed symbol or timestamp is spread across the cluster. A parallel prefix scan then runs in
three steps:

1. Each block summarizes its last symbol as if that symbol's series started in the block.
2. The summaries, one per block, are merged in order to get each block's initial state.
3. Each block computes its indicators from that initial state.

The EMAs are linear in their state, so the merge is exact rather than a warm-up approximation.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from barloom.operators.bars import deduplicate_valid_trades
from barloom.operators.partitioning import range_partition_sorted
from barloom.operators.series import split_batch_by_symbol
from barloom.operators.smoothing import DEFAULT_MACD_SPANS, compute_ema
from barloom.schemas import DOUBLE, INT, LONG, STRING, TIMESTAMP, VECTOR, build_schema

SMA_PERIOD = 20

_TRADE_KEYS_SCHEMA = build_schema(trade_id=LONG, symbol=STRING, traded_at=TIMESTAMP)
TICK_INDICATORS_SCHEMA = build_schema(
    _TRADE_KEYS_SCHEMA, sma_20=DOUBLE, macd=DOUBLE, macd_signal=DOUBLE, obv=LONG
)

_BLOCK_SUMMARY_SCHEMA = build_schema(
    block=INT,
    symbol=STRING,
    n_trades=LONG,
    first_price=DOUBLE,
    first_shares=LONG,
    recent_prices=VECTOR,
    averages=VECTOR,
    obv=LONG,
)


class _IndicatorState(NamedTuple):
    """State needed to resume the indicators. ``averages`` holds the fast, slow and signal EMAs."""

    recent_prices: np.ndarray
    averages: np.ndarray
    obv: int


def compute_tick_indicators(trades_df: DataFrame) -> DataFrame:
    """Compute the SMA, MACD and on-balance volume for every valid trade, without daily resets."""
    blocks_df = range_partition_sorted(
        deduplicate_valid_trades(trades_df), ("symbol", "traded_at", "trade_id")
    )
    summaries_df = blocks_df.drop("trade_id", "traded_at").mapInArrow(
        _summarise_block, _BLOCK_SUMMARY_SCHEMA
    )
    # Safe to collect: one small row per block, regardless of the number of trades and symbols.
    initial_states = _compute_initial_states(summaries_df.collect())

    def scan_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_symbol, state = None, None
        for batch in batches:
            symbol_results = []
            for symbol, symbol_trades in split_batch_by_symbol(batch):
                if symbol != current_symbol:
                    current_symbol = symbol
                    state = initial_states.get((batch["block"][0].as_py(), symbol))
                columns, state = _advance_state(state, symbol_trades)
                symbol_results.append(columns)
            indicator_arrays = [
                pa.array(np.concatenate(chunks), from_pandas=True)
                for chunks in zip(*symbol_results)
            ]
            key_arrays = batch.select(_TRADE_KEYS_SCHEMA.names).columns
            yield pa.record_batch(
                [*key_arrays, *indicator_arrays], names=TICK_INDICATORS_SCHEMA.names
            )

    return blocks_df.mapInArrow(scan_block, TICK_INDICATORS_SCHEMA)


def _advance_state(
    state: _IndicatorState | None, trades: pa.RecordBatch
) -> tuple[list[np.ndarray], _IndicatorState]:
    """Return the indicator columns for consecutive trades and the state after the last trade."""
    prices = trades["price"].to_numpy()
    shares = trades["shares"].to_numpy()
    state = state or _IndicatorState(
        np.empty(0), np.array([prices[0], prices[0], 0.0]), 0
    )

    def resume_ema(ema_index: int, values: np.ndarray) -> np.ndarray:
        seeded = np.concatenate([[state.averages[ema_index]], values])
        return compute_ema(seeded, DEFAULT_MACD_SPANS.weights[ema_index])[1:]

    fast = resume_ema(0, prices)
    slow = resume_ema(1, prices)
    signal = resume_ema(2, fast - slow)

    price_history = np.concatenate([state.recent_prices, prices])
    padded = np.concatenate(
        [np.full(SMA_PERIOD - 1 - len(state.recent_prices), np.nan), price_history]
    )
    sma = np.convolve(padded, np.ones(SMA_PERIOD), "valid") / SMA_PERIOD
    directions = np.sign(
        np.diff(price_history, prepend=price_history[0])[-len(prices) :]
    ).astype(np.int64)
    obv = state.obv + np.cumsum(directions * shares)

    next_state = _IndicatorState(
        price_history[1 - SMA_PERIOD :],
        np.array([fast[-1], slow[-1], signal[-1]]),
        obv[-1],
    )
    return [sma, fast - slow, signal, obv], next_state


def _summarise_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    summary, state = {}, None
    for batch in batches:
        symbol, symbol_trades = split_batch_by_symbol(batch)[-1]
        if symbol != summary.get("symbol"):
            state = None
            summary = {
                "block": batch["block"][0].as_py(),
                "symbol": symbol,
                "n_trades": 0,
                "first_price": symbol_trades["price"][0].as_py(),
                "first_shares": symbol_trades["shares"][0].as_py(),
            }
        _, state = _advance_state(state, symbol_trades)
        summary["n_trades"] += symbol_trades.num_rows
    if summary:
        yield pa.RecordBatch.from_pylist(
            [summary | state._asdict()], to_arrow_schema(_BLOCK_SUMMARY_SCHEMA)
        )


def _compute_initial_states(summaries: list) -> dict[tuple[int, str], _IndicatorState]:
    """Map ``(block, symbol)`` to the symbol's state at the end of the previous block."""
    summaries = sorted(summaries, key=lambda summary: summary.block)
    initial_states = {}
    for summary, next_summary in zip(summaries, summaries[1:]):
        prev_state = initial_states.get((summary.block, summary.symbol))
        initial_states[next_summary.block, summary.symbol] = _merge_block_state(
            prev_state, summary
        )
    return initial_states


def _merge_block_state(prev_state: _IndicatorState | None, summary) -> _IndicatorState:
    """Merge the state preceding a block with its summary, which assumed no prior trades."""
    local_state = _IndicatorState(
        np.array(summary.recent_prices), np.array(summary.averages), summary.obv
    )
    if prev_state is None:
        return local_state
    fast_alpha, slow_alpha, signal_alpha = DEFAULT_MACD_SPANS.weights
    # Propagates an offset in the three EMAs from one trade to the next.
    transition_matrix = np.array(
        [
            [1 - fast_alpha, 0, 0],
            [0, 1 - slow_alpha, 0],
            [
                signal_alpha * (1 - fast_alpha),
                -signal_alpha * (1 - slow_alpha),
                1 - signal_alpha,
            ],
        ]
    )
    seed_offset = prev_state.averages - [summary.first_price, summary.first_price, 0.0]
    first_direction = int(np.sign(summary.first_price - prev_state.recent_prices[-1]))
    return _IndicatorState(
        np.concatenate([prev_state.recent_prices, local_state.recent_prices])[
            1 - SMA_PERIOD :
        ],
        local_state.averages
        + np.linalg.matrix_power(transition_matrix, summary.n_trades) @ seed_offset,
        prev_state.obv + first_direction * summary.first_shares + local_state.obv,
    )
