"""Table schemas and column sets shared across jobs."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampType()
VECTOR = ArrayType(DOUBLE)
MATRIX = ArrayType(VECTOR)


def build_schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas`` followed by the nullable ``columns``."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


KEY_COLUMNS = ("symbol", "date")
PRICE_COLUMNS = ("open", "high", "low", "close")
OHLCV_COLUMNS = (*PRICE_COLUMNS, "volume")

_OHLCV_SCHEMA = build_schema(
    open=DOUBLE, high=DOUBLE, low=DOUBLE, close=DOUBLE, volume=LONG
)

SYMBOLS_SCHEMA = build_schema(symbol=STRING)
DAILY_BARS_SCHEMA = build_schema(build_schema(symbol=STRING, date=DATE), _OHLCV_SCHEMA)
BAR_STORE_SCHEMA = build_schema(
    build_schema(date=TIMESTAMP, symbol=STRING), _OHLCV_SCHEMA
)

# Appended rows include lineage columns, which read as null in files written by other tools.
BAR_STORE_LINEAGE_SCHEMA = build_schema(
    BAR_STORE_SCHEMA, fetched_at=TIMESTAMP, run_date=DATE
)

BAR_FEED_SCHEMA = build_schema(
    build_schema(fetch_id=LONG, fetched_at=TIMESTAMP, symbol=STRING, date=TIMESTAMP),
    _OHLCV_SCHEMA,
    dividends=DOUBLE,
    stock_splits=DOUBLE,
)
TRADES_SCHEMA = build_schema(
    trade_id=LONG,
    symbol=STRING,
    traded_at=TIMESTAMP,
    reported_at=TIMESTAMP,
    price=DOUBLE,
    shares=LONG,
)
WIDE_DOWNLOADS_SCHEMA = build_schema(
    download_id=LONG,
    date=DATE,
    cells=ArrayType(build_schema(field=STRING, ticker=STRING, amount=DOUBLE)),
)
CONSTITUENTS_SCHEMA = build_schema(
    symbol=STRING, company=STRING, sector=STRING, date_added=STRING
)
TOP_LIST_SCHEMA = build_schema(
    list_rank=LONG, stock=STRING, index_weight=STRING, symbol=STRING, note=STRING
)
EXCHANGE_CALENDAR_SCHEMA = build_schema(
    date=DATE, opens_at=TIMESTAMP, closes_at=TIMESTAMP
)
FILE_ARCHIVE_SCHEMA = build_schema(file_path=STRING, body=STRING)
SAVED_NETWORKS_SCHEMA = build_schema(
    symbol=STRING,
    scale_min=VECTOR,
    scale_max=VECTOR,
    w_input=MATRIX,
    w_state=MATRIX,
    bias=VECTOR,
    w_out=VECTOR,
    intercept=DOUBLE,
)
RUN_CONFIGS_SCHEMA = build_schema(
    run_id=LONG,
    model_type=STRING,
    hyperparam_set=INT,
    batch_size=INT,
    epochs=INT,
    walkforward_retrain_step=INT,
    features=ArrayType(STRING),
)
FORECAST_LOG_SCHEMA = build_schema(
    run_id=LONG, symbol=STRING, target_date=DATE, predicted=DOUBLE, logged_at=TIMESTAMP
)
MODEL_TENSORS_SCHEMA = build_schema(
    tensor_id=LONG,
    run_id=LONG,
    symbol=STRING,
    target_date=DATE,
    kind=STRING,
    cells=ArrayType(ArrayType(FloatType())),
)

PANEL_SCHEMA = build_schema(
    DAILY_BARS_SCHEMA,
    sma_20=DOUBLE,
    rsi_14=DOUBLE,
    macd=DOUBLE,
    macd_signal=DOUBLE,
    macd_hist=DOUBLE,
    bb_upper=DOUBLE,
    bb_lower=DOUBLE,
    atr_14=DOUBLE,
    obv=LONG,
    close_lag_1=DOUBLE,
    close_lag_2=DOUBLE,
    close_lag_3=DOUBLE,
    close_lag_5=DOUBLE,
    volume_lag_1=LONG,
    volume_lag_3=LONG,
    daily_return=DOUBLE,
    volatility_20=DOUBLE,
    high_low_range=DOUBLE,
    open_close_range=DOUBLE,
    macd_hist_slope=DOUBLE,
)
PANEL_NUMERIC_COLUMNS = tuple(
    name for name in PANEL_SCHEMA.names if name not in KEY_COLUMNS
)
INDICATOR_COLUMNS = tuple(
    name for name in PANEL_NUMERIC_COLUMNS if name not in OHLCV_COLUMNS
)

# Incremental updates also need the two EMAs from which the MACD line is computed.
INCREMENTAL_PANEL_SCHEMA = build_schema(PANEL_SCHEMA, ema_12=DOUBLE, ema_26=DOUBLE)

# Panel columns used as input features by the forecasting models.
MODEL_FEATURES = ("close", *INDICATOR_COLUMNS)

# Panel columns that track the price level.
PRICE_LEVEL_COLUMNS = (
    *PRICE_COLUMNS,
    "sma_20",
    "bb_upper",
    "bb_lower",
    "close_lag_1",
    "close_lag_2",
    "close_lag_3",
    "close_lag_5",
)
