"""Nightly loads into one set of marts, late rows, the marts summary and the approximate trends."""

import datetime as dt

from pyspark.sql import functions as F

from bankspark.operators import facts as fct
from bankspark.plans import operations as op
from bankspark.plans.context import Marts
from bankspark.sources.tables import table_path

DAY = dt.date(2025, 12, 31)


def _log(df):
    return {r["step_name"]: r for r in df.collect()}


def test_nightly_loads_share_marts_and_survive_a_failing_step(spark, tiny, tmp_path, monkeypatch):
    marts = str(tmp_path / "marts")
    first = _log(op.daily_load(spark, tiny, dt.date(2025, 12, 30), marts_dir=marts))
    before = spark.read.option("basePath", f"{marts}/fact_transactions").parquet(f"{marts}/fact_transactions/load=*").count()
    assert first["Transaction Facts"]["records_processed"] == before > 0

    def broken(*_args):
        raise RuntimeError("no lookups tonight " + "x" * 3000)

    with monkeypatch.context() as patch:
        patch.setattr(op, "write_lookups", broken)
        second = _log(op.daily_load(spark, tiny, DAY, marts_dir=marts))
    failed = second.pop("Populate Dimensions")
    assert failed["status"] == "FAILED" and failed["error_message"].endswith("x" * 3000)
    assert {s["status"] for s in second.values()} == {"SUCCESS"}
    facts = spark.read.option("basePath", f"{marts}/fact_transactions").parquet(f"{marts}/fact_transactions/load=*")
    assert facts.count() == before + second["Transaction Facts"]["records_processed"] > before
    assert facts.select("transaction_id").distinct().count() == facts.count()
    again = _log(op.daily_load(spark, tiny, DAY, marts_dir=marts))
    assert again["Transaction Facts"]["records_processed"] == 0
    assert again["Daily Summaries"]["records_processed"] == second["Daily Summaries"]["records_processed"]


def test_late_rows_reach_their_day(spark, tiny):
    raw = spark.read.parquet(table_path(tiny, "bank_transactions"))
    first = raw.groupBy("transaction_id").agg(F.to_date(F.min("loaded_at")).alias("day"), F.count_distinct(
        F.to_date("transaction_date")).alias("dates"), F.max(F.to_date("transaction_date")).alias("dated"))
    # The day with the most late rows, among transactions whose copies agree on the date.
    day = first.where("dates = 1 and dated < day").groupBy("day").count().orderBy(F.desc("count"), "day").first()["day"]
    want = {(r["transaction_id"], r["dated"]) for r in first.where("dates = 1 and dated < day").where(F.col("day") == day).collect()}
    late = fct.late_arrivals(raw, day)
    assert want and want <= {tuple(r) for r in late.collect()}
    got = {r["summary_date"]: r for r in op.late_row_restatement(spark, tiny, day).collect()}
    assert sum(r["late_rows"] for r in got.values()) == late.count()
    facts = Marts(spark, tiny).facts
    customers = {r[0]: r[1] for r in facts.groupBy("transaction_date").agg(F.count_distinct("customer_id")).collect()}
    assert {d: r["summary_rows"] for d, r in got.items()} == {d: customers[d] for d in got}


def test_marts_left_without_some_transactions(spark, tiny):
    left = spark.read.parquet(table_path(tiny, "bank_transactions")).select("transaction_id").orderBy("transaction_id").limit(3)
    run = op.backfill_marts(Marts(spark, tiny), leave_out=left)
    assert run.facts.join(left, "transaction_id").count() == 0
    assert run.facts.count() == run.facts_loaded > 0


def test_marts_summary_counts(spark, tiny):
    start = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)
    got = {r["table_name"]: r for r in op.marts_summary(spark, tiny).collect()}
    m = Marts(spark, tiny)
    facts, dim = m.facts.select("transaction_id", "customer_id", "transaction_date"), m.customer_dim
    people = facts.select("customer_id").distinct().count()
    want = {"Customer Dimension": (dim.count(), dim.count()), "Transaction Facts": (facts.count(), people),
            "Daily Summaries": (facts.select("customer_id", "transaction_date").distinct().count(), people),
            "Date Dimension": (m.calendar.count(), m.calendar.count())}
    assert {k: (r["record_count"], r["unique_keys"]) for k, r in got.items()} == want
    assert got.pop("Date Dimension")["last_updated"] == dt.datetime(2029, 12, 31)
    assert all(r["last_updated"] >= start for r in got.values())


def test_approximate_trends_keep_their_bounds(spark, tiny):
    keys = ["archive_year", "archive_month", "transaction_type", "merchant_category"]
    exact = {tuple(r[k] for k in keys): r for r in op.transaction_trends(spark, tiny).collect()}
    near = {tuple(r[k] for k in keys): r for r in op.transaction_trends_approx(spark, tiny).collect()}
    assert exact.keys() == near.keys()
    for key, e in exact.items():
        n = near[key]
        assert (n["transaction_count"], n["total_amount"]) == (e["transaction_count"], e["total_amount"])
        assert (n["median_amount"] is None) == (e["median_amount"] is None)
        assert abs(n["unique_customers"] - e["unique_customers"]) <= 0.05 * e["unique_customers"]
        if e["transaction_count"] == 1 and e["median_amount"] is not None:
            assert n["median_amount"] == float(e["median_amount"])
