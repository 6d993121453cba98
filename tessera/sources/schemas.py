"""Explicit schemas and declared keys of the input tables.

Reads never infer types. Each key column carries ``{"key": True}`` in its
field metadata and each version column ``{"version": True}``; Spark keeps
field metadata in the Parquet footer, so a written table describes its own
key and version.
"""

from __future__ import annotations

from pyspark.sql import types as T

KEY = "key"
VERSION = "version"

RETURN_WINDOWS = (5, 20, 60, 120, 240, 720)


def _fields(spec: list[tuple[str, T.DataType]], key=(), version=()) -> T.StructType:
    out = []
    for name, dtype in spec:
        meta = {}
        if name in key:
            meta[KEY] = True
        if name in version:
            meta[VERSION] = True
        out.append(T.StructField(name, dtype, True, meta))
    return T.StructType(out)


PRICE_COLUMNS = [
    ("trade_date", T.DateType()),
    ("symbol", T.StringType()),
    ("open", T.DoubleType()),
    ("high", T.DoubleType()),
    ("low", T.DoubleType()),
    ("close", T.DoubleType()),
    ("change", T.DoubleType()),
    ("return_pct", T.DoubleType()),
    ("volume", T.LongType()),
    ("traded_value", T.LongType()),
    ("market_cap", T.LongType()),
]
PRICE_NAMES = [name for name, _ in PRICE_COLUMNS]

MARKET_INDEX = _fields(
    [
        ("trade_date", T.DateType()),
        ("index_family", T.StringType()),
        ("index_name", T.StringType()),
        ("close", T.DoubleType()),
        ("volume", T.LongType()),
        ("market_cap", T.LongType()),
        ("traded_value", T.LongType()),
        ("return_pct", T.DoubleType()),
    ]
    + [(f"return_{n}", T.DoubleType()) for n in RETURN_WINDOWS],
    key=("trade_date", "index_name"),
)

LISTINGS = _fields(
    [
        ("trade_date", T.DateType()),
        ("symbol", T.StringType()),
        ("name", T.StringType()),
        ("market", T.StringType()),
        ("security_type", T.StringType()),
        ("share_class", T.StringType()),
        ("segment", T.StringType()),
        ("listing_date", T.DateType()),
        ("par_value", T.StringType()),
        ("listed_shares", T.LongType()),
    ],
    key=("trade_date", "symbol"),
)

PRICES = _fields(PRICE_COLUMNS, key=("trade_date", "symbol"))

PRICE_REVISIONS = _fields(
    [("revision_id", T.LongType()), ("ingested_at", T.TimestampType())] + PRICE_COLUMNS,
    key=("trade_date", "symbol"),
    version=("ingested_at", "revision_id"),
)

FILING_KEY = (
    "_ts",
    "corp_code",
    "receipt_no",
    "fiscal_year",
    "report_code",
    "consolidation",
    "statement",
    "account_id",
    "account_name",
    "account_detail",
)

FILINGS = _fields(
    [
        ("_ts", T.TimestampType()),
        ("corp_code", T.StringType()),
        ("receipt_no", T.StringType()),
        ("fiscal_year", T.StringType()),
        ("report_code", T.StringType()),
        ("consolidation", T.StringType()),
        ("statement", T.StringType()),
        ("account_id", T.StringType()),
        ("account_name", T.StringType()),
        ("account_detail", T.StringType()),
        ("sort_order", T.IntegerType()),
        ("current_amount", T.StringType()),
        ("prior_amount", T.StringType()),
        ("currency", T.StringType()),
    ],
    key=FILING_KEY,
)

METER_CHANNELS = ("hv_load", "hv_reactive", "mv_load", "mv_reactive", "lv_load", "lv_reactive", "oil_temp")
METER_TARGET = "oil_temp"

METER_SERIES = _fields(
    [("series_id", T.StringType()), ("ts", T.TimestampNTZType())]
    + [(c, T.DoubleType()) for c in METER_CHANNELS],
    key=("series_id", "ts"),
)

INPUT_SCHEMAS: dict[str, T.StructType] = {
    "market_index": MARKET_INDEX,
    "listings": LISTINGS,
    "prices": PRICES,
    "price_revisions": PRICE_REVISIONS,
    "filings": FILINGS,
    "meter_series": METER_SERIES,
}


def key_columns(schema: T.StructType) -> list[str]:
    """Columns flagged as key in the field metadata, in table order."""
    return [f.name for f in schema.fields if f.metadata.get(KEY)]


def version_columns(schema: T.StructType) -> list[str]:
    """Columns flagged as version in the field metadata, in table order."""
    return [f.name for f in schema.fields if f.metadata.get(VERSION)]


def with_roles(schema: T.StructType, key=(), version=()) -> T.StructType:
    """A copy of ``schema`` whose metadata flags exactly ``key`` and ``version``."""
    fields = []
    for f in schema.fields:
        meta = {k: v for k, v in f.metadata.items() if k not in (KEY, VERSION)}
        if f.name in key:
            meta[KEY] = True
        if f.name in version:
            meta[VERSION] = True
        fields.append(T.StructField(f.name, f.dataType, f.nullable, meta))
    return T.StructType(fields)
