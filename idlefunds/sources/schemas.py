"""Declared schemas of the tables the library reads.

Reading with a declared schema (instead of inferring one) keeps every job's
types stable across deliveries and makes a missing or retyped column fail
fast, before any work is done.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(19, 2)
MONEY_SUM = T.DecimalType(29, 2)

# Daily balance snapshot: one row per account per snapshot date, as delivered.
SNAPSHOT = T.StructType(
    [
        T.StructField("fox_id", T.LongType(), True),
        T.StructField("balance_date", T.DateType(), True),
        T.StructField("max_transaction_created_at", T.TimestampNTZType(), True),
        T.StructField("days_inactive", T.IntegerType(), True),
        T.StructField("balance", MONEY, True),
        T.StructField("loaded_at", T.TimestampNTZType(), True),
    ]
)

# Snapshot derived from the ledger (no load time: it is computed, not delivered).
DERIVED_SNAPSHOT = T.StructType([f for f in SNAPSHOT.fields if f.name != "loaded_at"])

# Raw ledger feed: one row per delivery of a ledger event.
LEDGER = T.StructType(
    [
        T.StructField("transaction_id", T.LongType(), True),
        T.StructField("fox_id", T.LongType(), True),
        T.StructField("created_at", T.TimestampNTZType(), True),
        T.StructField("amount", MONEY, True),
        T.StructField("transaction_type", T.StringType(), True),
        T.StructField("status", T.StringType(), True),
        T.StructField("channel", T.StringType(), True),
        T.StructField("description", T.StringType(), True),
        T.StructField("ingested_at", T.TimestampNTZType(), True),
    ]
)

# Account register: one row per account.
ACCOUNTS = T.StructType(
    [
        T.StructField("fox_id", T.LongType(), True),
        T.StructField("created_at", T.TimestampNTZType(), True),
        T.StructField("account_kind", T.StringType(), True),
        T.StructField("account_status", T.StringType(), True),
        T.StructField("closed_at", T.TimestampNTZType(), True),
        T.StructField("home_region", T.StringType(), True),
    ]
)

# Configurable inactivity band sets.
BAND_SETS = T.StructType(
    [
        T.StructField("band_set", T.StringType(), True),
        T.StructField("band_label", T.StringType(), True),
        T.StructField("min_days", T.IntegerType(), True),
        T.StructField("max_days", T.IntegerType(), True),
        T.StructField("band_order", T.IntegerType(), True),
    ]
)

# Published results.
DATED_REPORT = T.StructType(
    [
        T.StructField("balance_date", T.DateType(), True),
        T.StructField("categoria", T.StringType(), True),
        T.StructField("total_usuarios", T.LongType(), True),
        T.StructField("usuarios_com_saldo", T.LongType(), True),
        T.StructField("saldo_total", T.LongType(), True),
        T.StructField("saldo_medio", MONEY, True),
    ]
)
DAILY_TOTALS = T.StructType(
    [
        T.StructField("created_date", T.DateType(), True),
        T.StructField("transaction_type", T.StringType(), True),
        T.StructField("transactions", T.LongType(), True),
        T.StructField("accounts", T.LongType(), True),
        T.StructField("credit_total", MONEY_SUM, True),
        T.StructField("debit_total", MONEY_SUM, True),
        T.StructField("net_total", MONEY_SUM, True),
    ]
)
LAST_ACTIVITY = T.StructType(
    [
        T.StructField("fox_id", T.LongType(), True),
        T.StructField("last_transaction_at", T.TimestampNTZType(), True),
        T.StructField("posted_count", T.LongType(), True),
        T.StructField("posted_balance", MONEY_SUM, True),
    ]
)
WAKEUPS = T.StructType(
    [
        T.StructField("transaction_id", T.LongType(), True),
        T.StructField("fox_id", T.LongType(), True),
        T.StructField("created_at", T.TimestampNTZType(), True),
        T.StructField("quiet_days", T.IntegerType(), True),
        T.StructField("transaction_type", T.StringType(), True),
        T.StructField("channel", T.StringType(), True),
        T.StructField("amount", MONEY, True),
        T.StructField("balance_before", MONEY_SUM, True),
    ]
)
