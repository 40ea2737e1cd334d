"""The windowed read equals deduplicating the whole feed and then filtering."""

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from bankspark.operators.dedupe import analysis_transactions, transactions_in_window
from bankspark.operators.facts import transactions_in_range
from bankspark.sources import schemas
from bankspark.sources.tables import RawTables

AS_OF = dt.datetime(2025, 12, 31, 23, 59, 59)


def _brute(raw, lo_day, hi_ts):
    t = analysis_transactions(raw)
    return t.filter((F.col("transaction_date") >= F.lit(lo_day)) & (F.col("transaction_timestamp") <= F.lit(hi_ts)))


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_copies_that_move_across_the_window_edge(spark):
    # Made-up copies of transactions for the test.
    def row(tid, ts, loaded, amount="1.00", desc="x"):
        return (tid, "C1", "A1", ts, "Debit", Decimal(amount), "Gas", desc, "ATM", loaded)

    inside, outside = dt.datetime(2025, 12, 30, 10), dt.datetime(2025, 11, 1, 10)
    rows = [
        row("T1", inside, dt.datetime(2025, 12, 30, 11)),                       # single, inside
        row("T2", outside, dt.datetime(2025, 11, 1, 11)),                       # single, outside
        row("T3", inside, dt.datetime(2025, 12, 30, 11)),                       # moved out by a later copy
        row("T3", outside, dt.datetime(2025, 12, 31, 9)),
        row("T4", outside, dt.datetime(2025, 11, 1, 11)),                       # moved in by a later copy
        row("T4", inside, dt.datetime(2025, 12, 31, 9)),
        row("T5", inside, dt.datetime(2025, 12, 30, 11), desc="a"),             # same load time: greatest wins
        row("T5", outside, dt.datetime(2025, 12, 30, 11), desc="b"),
        row("T6", inside, dt.datetime(2025, 12, 30, 11)),                       # exact copies inside
        row("T6", inside, dt.datetime(2025, 12, 30, 11)),
        row("T7", inside, dt.datetime(2025, 12, 30, 11), amount="2.00"),        # copies inside, later wins
        row("T7", inside + dt.timedelta(hours=1), dt.datetime(2025, 12, 30, 12), amount="3.00"),
    ]
    raw = spark.createDataFrame(rows, schemas.BANK_TRANSACTIONS)
    lo = dt.date(2025, 12, 1)
    got = transactions_in_window(raw, first_day=lo, as_of=AS_OF)
    assert _same(got, _brute(raw, lo, AS_OF))
    # T5's copies tie on load time; the greater row (the later date) is the one inside.
    assert sorted(r["transaction_id"] for r in got.collect()) == ["T1", "T4", "T5", "T6", "T7"]
    assert got.filter(F.col("transaction_id") == "T7").collect()[0]["amount"] == Decimal("3.00")


def test_a_window_is_shuffled_whole_just_once(spark):
    when = dt.datetime(2025, 12, 30, 10)
    # A made-up transaction for the test.
    raw = spark.createDataFrame([("T1", "C1", "A1", when, "Debit", Decimal("1.00"), "Gas", "x", "ATM", when)],
                                schemas.BANK_TRANSACTIONS)
    plan = transactions_in_window(raw, first_day=dt.date(2025, 12, 1), as_of=AS_OF)._jdf.queryExecution().executedPlan()
    assert plan.toString().count("REPARTITION_BY_NUM") == 1


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_windows_match_whole_feed_dedupe(spark, data_root, scale):
    raw = RawTables(spark, os.path.join(data_root, scale)).bank_transactions
    for days in (1, 7, 90, 365):
        lo = (AS_OF - dt.timedelta(days=days)).date()
        assert _same(transactions_in_window(raw, first_day=lo, as_of=AS_OF), _brute(raw, lo, AS_OF)), days
    lo, hi = dt.date(2025, 3, 1), dt.date(2025, 3, 31)
    full = analysis_transactions(raw).filter(F.col("transaction_date").between(F.lit(lo), F.lit(hi)))
    assert _same(transactions_in_range(raw, lo, hi), full)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_latest_columns_match_whole_feed_dedupe(spark, data_root, scale):
    from bankspark.operators.dedupe import latest_columns

    raw = RawTables(spark, os.path.join(data_root, scale)).bank_transactions
    got = latest_columns(raw, ["customer_id", "transaction_date"])
    want = analysis_transactions(raw).select("transaction_id", "customer_id",
                                             F.col("transaction_timestamp").alias("transaction_date"))
    assert _same(got, want)
