"""Facts, idempotent loads, summaries, restatement and the mart checks."""

import datetime as dt
import re
from decimal import Decimal

from pyspark.sql import functions as F

from bankspark.operators import facts as fct
from bankspark.operators import quality
from bankspark.operators.dedupe import analysis_transactions
from bankspark.plans import operations as op
from bankspark.plans import transactions as tx
from bankspark.plans.context import Marts


def test_fact_keys_and_amount_split(spark, tiny):
    m = Marts(spark, tiny)
    facts = m.facts.cache()
    ids = m.raw.bank_transactions.filter(F.col("transaction_date").isNotNull()) \
        .select("transaction_id").distinct().count()
    assert facts.count() == ids == facts.select("transaction_id").distinct().count()
    bad = facts.filter((F.col("transaction_amount") > 0) & (F.col("credit_amount") != F.col("transaction_amount"))
                       | (F.col("transaction_amount") < 0) & (F.col("debit_amount") != -F.col("transaction_amount"))
                       | (F.col("transaction_amount") == 0) & (F.col("is_credit") | F.col("is_debit")))
    assert bad.count() == 0
    raw_cat = m.txns.select("transaction_id", "merchant_category", "channel")
    keyed = facts.join(raw_cat, "transaction_id")
    assert keyed.filter((F.col("merchant_key") == -1) == F.col("merchant_category").isin(
        "Grocery", "Gas", "Restaurant", "Retail", "Healthcare", "Entertainment", "ATM", "Online",
        "Transfer", "Payment", "Cash Advance", "Gaming", "Crypto")).count() == 0
    assert keyed.filter((F.col("channel_key") == -1) == F.col("channel").isin(
        "ATM", "Online", "Mobile", "Branch", "Phone", "Call Center")).count() == 0
    assert facts.filter(F.col("risk_score") != F.least(F.lit(100), (F.col("fraud_score") * 10).cast("int"))).count() == 0
    facts.unpersist()


def test_facts_follow_from_their_sources(spark):
    # Made-up facts for the test.
    rows = [(1, 2, 3, 4, "TXN_000000000001", "C1", "A1", dt.date(2025, 3, 1), dt.datetime(2025, 3, 1, 10, 20), "Debit",
             Decimal("-12000.00"), 30, Decimal("3.00"), False, "rent"),
            (-1, -1, -1, -1, "TXN_000000000002", "C2", None, dt.date(2025, 4, 1), dt.datetime(2025, 4, 1), None,
             None, 0, Decimal("0.00"), False, None)]
    empty = spark.createDataFrame([], fct.FACT_SCHEMA)
    facts = fct.complete_facts(spark.createDataFrame(rows, empty.select(*fct.FACT_SOURCES).schema))
    assert facts.dtypes == empty.dtypes
    first, second = facts.orderBy("transaction_id").collect()
    assert (first["debit_amount"], first["credit_amount"], first["is_large_transaction"]) == (Decimal("12000.00"), 0, True)
    assert (first["date_key"], first["merchant_name"], second["is_debit"]) == (20250301, "rent", False)


def test_balances_find_the_key_of_their_owner(spark):
    # Made-up facts, accounts and customers for the test.
    facts = spark.createDataFrame([("A1", dt.date(2025, 3, d), Decimal(c), Decimal("1.00")) for d, c in ((1, "5.00"), (2, "0.00"))]
                                  + [("A2", dt.date(2025, 3, 1), Decimal("2.00"), Decimal("0.00"))],
                                  "account_id string, transaction_date date, credit_amount decimal(15,2), debit_amount decimal(15,2)")
    accounts = spark.createDataFrame([("A1", 11, "C1", Decimal("10.00"))],
                                     "account_id string, account_key long, customer_id string, credit_limit decimal(15,2)")
    customers = spark.createDataFrame([("C1", 21, True), ("C1", 20, False)], "customer_id string, customer_key long, is_current boolean")
    daily = fct.account_balance_daily(facts, accounts, customers)
    assert sorted((r["account_key"], r["customer_key"], r["closing_balance"]) for r in daily.collect()) == [
        (-1, -1, Decimal("2.00")), (11, 21, Decimal("3.00")), (11, 21, Decimal("4.00"))]
    joins = [line for line in daily._jdf.queryExecution().executedPlan().toString().splitlines() if "Join [" in line]
    assert "[account_id" in joins[0]


def test_loads_are_idempotent_and_summaries_add_up(spark, tiny, tmp_path):
    m = Marts(spark, tiny)
    path = str(tmp_path / "facts")
    _first, n1 = tx.append_facts(None, m.facts_for(None, dt.date(2025, 6, 30)), path)
    _again, n2 = tx.append_facts(f"{path}/load=*", m.facts_for(None, dt.date(2025, 6, 30)), path)
    _rest, n3 = tx.append_facts(f"{path}/load=*", m.facts_for(dt.date(2025, 7, 1), None), path)
    table = tx.read_fact_table(spark, path)
    assert n2 == 0 and n1 + n3 == table.count() == table.select("transaction_id").distinct().count()
    assert table.exceptAll(m.facts).count() == 0
    summary = fct.customer_daily_summary(table)
    s = summary.agg(F.sum("transaction_count"), F.sum("net_transaction_amount")).collect()[0]
    f = table.agg(F.count(F.lit(1)), F.sum("transaction_amount")).collect()[0]
    assert s[0] == f[0] and s[1] == f[1]
    # restating a day twice gives the same rows; an empty day is cleared
    root = str(tmp_path / "summary")
    tx.write_summary(summary, root)
    day = table.select(F.max("transaction_date")).collect()[0][0]
    once = tx.restate_day(table, root, day).collect()
    twice = tx.restate_day(table, root, day).collect()
    assert sorted(once) == sorted(twice) and len(once) > 0
    emptied = tx.restate_day(table.filter(F.col("transaction_date") != day), root, day)
    assert emptied.count() == 0
    assert tx.read_summary(spark, root).filter(F.col("summary_date") != day).count() == \
        summary.filter(F.col("summary_date") != day).count()


def test_checks_catch_planted_faults(spark, tiny):
    m = Marts(spark, tiny)
    dim = m.customer_dim.cache()
    one = dim.limit(1)
    dup = dim.unionByName(one)
    overlap = dim.unionByName(one.withColumn("customer_key", F.lit(-5)))
    assert quality.check_dimension_duplicates(dim).collect()[0][0] == 0
    assert quality.check_dimension_duplicates(dup).collect()[0][0] == 1
    assert quality.check_version_overlaps(dim).collect()[0][0] == 0
    assert quality.check_version_overlaps(overlap).collect()[0][0] == 2
    facts = m.facts
    orphan = facts.limit(1).withColumn("customer_key", F.lit(123))
    assert quality.check_fact_orphans(facts, dim).collect()[0][0] == 0
    assert quality.check_fact_orphans(facts.unionByName(orphan), dim).collect()[0][0] == 1
    bad = facts.limit(1).withColumn("transaction_amount", F.lit(None).cast("decimal(15,2)"))
    base = quality.check_fact_amounts(facts).collect()[0][0]
    assert quality.check_fact_amounts(facts.unionByName(bad)).collect()[0][0] == base + 1
    rows = {r["check_type"]: r for r in quality.validate_marts(dup, facts).collect()}
    assert rows["Duplicate Check"]["check_result"] == "FAIL"
    assert rows["Orphan Records"]["check_result"] == "PASS"
    dim.unpersist()


def test_reconciliation_of_an_empty_day(spark, tiny):
    m = Marts(spark, tiny)
    rows = {r["source_layer"]: r for r in quality.reconcile_transaction_counts(
        m.raw.bank_transactions, m.facts, dt.date(2019, 1, 1)).collect()}
    assert rows["RAW_LAYER"]["transaction_count"] == 0 and rows["RAW_LAYER"]["total_amount"] is None
    assert rows["MARTS_LAYER"]["variance_amount"] is None and rows["MARTS_LAYER"]["variance_count"] == 0


def test_balances_running_sum(spark, tiny):
    m = Marts(spark, tiny)
    bal = fct.account_balance_daily(m.facts, m.account_dim, m.customer_dim)
    last = bal.groupBy("account_id").agg(F.max_by("closing_balance", "balance_date").alias("c"))
    net = m.facts.filter(F.col("account_id").isNotNull()).groupBy("account_id").agg(
        (F.sum("credit_amount") - F.sum("debit_amount")).alias("n"))
    assert last.join(net, "account_id").filter(F.col("c") != F.col("n")).count() == 0
    assert bal.filter(F.col("opening_balance") + F.col("daily_credits") - F.col("daily_debits")
                      != F.col("closing_balance")).count() == 0


def test_daily_load_log(spark, tiny):
    log = {r["step_name"]: r for r in op.daily_load(spark, tiny, dt.date(2025, 12, 31)).collect()}
    assert list(sorted(log)) == ["Customer Dimension", "Daily Summaries", "Data Quality Validation",
                                 "Populate Dimensions", "Transaction Facts"]
    assert log["Transaction Facts"]["status"] == "SUCCESS"
    assert log["Populate Dimensions"]["error_message"] is None
    assert log["Daily Summaries"]["records_processed"] >= 0


def test_facts_deduplicate_transactions_once(spark, tiny):
    m = Marts(spark, tiny)
    parts = (m.customer_dim, m.account_dim, m.merchants, m.channels, m.anomalies)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        facts = fct.transaction_facts(analysis_transactions(m.raw.bank_transactions), *parts)
        plan = facts._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert len(re.findall(r"partial_max\(struct\(loaded_at, [^)]*merchant_category", plan)) == 1
