"""Declared schemas of the sources and of the typed warehouse targets."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

PRICE = DecimalType(18, 8)
WIDE = DecimalType(38, 8)
WHOLE = DecimalType(38, 0)


def struct(*fields: tuple[str, DataType]) -> StructType:
    """A nullable struct type from (name, type) pairs."""
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


STOCK_HISTORY = struct(
    ("symbol", StringType()),
    ("date", DateType()),
    ("open", PRICE),
    ("high", PRICE),
    ("low", PRICE),
    ("close", PRICE),
    ("volume", WIDE),
    ("adjclose", WIDE),
    ("ingested_at", TimestampNTZType()),
)

SYMBOLS = struct(("symbol", StringType()), ("name", StringType()), ("exchange", StringType()))

SYMBOL_EXTRACTS = struct(*[(f.name, f.dataType) for f in SYMBOLS], ("extracted_at", TimestampNTZType()))

COMPANY_PROFILE = struct(
    ("symbol", StringType()),
    ("companyname", StringType()),
    ("industry", StringType()),
    ("website", StringType()),
    ("description", StringType()),
    ("ceo", StringType()),
    ("sector", StringType()),
    ("price", PRICE),
    ("beta", PRICE),
    ("volavg", WHOLE),
    ("mktcap", WHOLE),
    ("lastdiv", PRICE),
    ("range", StringType()),
    ("changes", PRICE),
    ("dcfdiff", PRICE),
    ("dcf", PRICE),
)

PROFILE_EXTRACTS = struct(
    *[(f.name, f.dataType) for f in COMPANY_PROFILE], ("extracted_at", TimestampNTZType())
)

SOURCE_SCHEMAS = {
    "stock_history": STOCK_HISTORY,
    "symbols": SYMBOLS,
    "symbol_extracts": SYMBOL_EXTRACTS,
    "company_profile": COMPANY_PROFILE,
    "profile_extracts": PROFILE_EXTRACTS,
}

#: The six descriptive profile columns whose changes open a new company version.
TRACKED_PROFILE_COLUMNS = ["companyname", "industry", "website", "description", "ceo", "sector"]

#: Bar measures, in the order the staged bars list them.
BAR_MEASURES = ["open", "high", "low", "close", "adjclose", "volume"]

#: Declared text limits of the typed targets, in characters.
TEXT_LIMITS = {
    "symbol": 16,
    "name": 256,
    "exchange": 64,
    "companyname": 512,
    "company_name": 512,
    "industry": 64,
    "website": 64,
    "ceo": 64,
    "sector": 64,
    "range": 64,
    "description": 2048,
}

# ---------------------------------------------------------------- incremental targets

DIM_COMPANY = struct(
    ("company_id", StringType()),
    ("symbol", StringType()),
    ("company_name", StringType()),
    ("industry", StringType()),
    ("website", StringType()),
    ("description", StringType()),
    ("ceo", StringType()),
    ("sector", StringType()),
    ("is_current", BooleanType()),
    ("effective_date", TimestampNTZType()),
    ("end_date", TimestampNTZType()),
)

DIM_SYMBOL = SYMBOLS

DIM_DATE = struct(
    ("date_key", IntegerType()),
    ("full_date", DateType()),
    ("day_of_week", IntegerType()),
    ("day_of_week_name", StringType()),
    ("day_of_month", IntegerType()),
    ("day_of_year", IntegerType()),
    ("week_of_year", IntegerType()),
    ("month_number", IntegerType()),
    ("month_name", StringType()),
    ("quarter", IntegerType()),
    ("year", IntegerType()),
    ("is_trading_day", BooleanType()),
)

FACT_INCREMENTAL = struct(
    ("fact_id", LongType()),
    ("company_id", StringType()),
    ("symbol", StringType()),
    ("date_key", IntegerType()),
    ("open", PRICE),
    ("high", PRICE),
    ("low", PRICE),
    ("close", PRICE),
    ("volume", WIDE),
    ("adjclose", WIDE),
    ("daily_change", PRICE),
    ("daily_change_pct", PRICE),
    ("moving_avg_7_day", PRICE),
    ("moving_avg_30_day", PRICE),
    ("moving_avg_90_day", PRICE),
    ("beta", PRICE),
    ("mktcap", WHOLE),
    ("lastdiv", PRICE),
    ("range", StringType()),
    ("dcf", PRICE),
    ("dcfdiff", PRICE),
    ("load_time", TimestampNTZType()),
)

#: Fact columns the merge compares and overwrites (all but id, keys and load time).
FACT_MERGED_COLUMNS = [
    f.name for f in FACT_INCREMENTAL if f.name not in ("fact_id", "symbol", "date_key", "load_time")
]

INCREMENTAL_TARGETS = {
    "dim_company": DIM_COMPANY,
    "dim_symbol": DIM_SYMBOL,
    "dim_date": DIM_DATE,
    "fact": FACT_INCREMENTAL,
}

#: Table names the post-load audits report, per target.
AUDIT_TABLE_NAMES = {
    "dim_company": "DIM_COMPANY_PROFILE_3",
    "dim_symbol": "DIM_SYMBOL_3",
    "dim_date": "DIM_DATE_3",
    "fact": "FACT_STOCK_HISTORY_3",
}
