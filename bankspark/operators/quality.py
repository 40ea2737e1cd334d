"""Mart checks, validation and reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bankspark.functions.columns import as_date, date_lit


def check_dimension_duplicates(dim: DataFrame) -> DataFrame:
    """Rows minus distinct (customer_id, effective_date) pairs."""
    pairs = dim.groupBy("customer_id", "effective_date").agg(F.count(F.lit(1)).alias("n"))
    return pairs.agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("long").alias("duplicate_count"))


def check_version_overlaps(dim: DataFrame) -> DataFrame:
    """Ordered pairs of current versions of one customer, with different keys,
    whose closed date ranges overlap.

    No pair is materialised. For a version a, the versions b of its customer
    with b.eff <= a.exp and b.exp >= a.eff number
    #(b.eff <= a.exp) - #(b.exp < a.eff) when ranges are well formed, and both
    counts are running counts over a sorted stream of range ends. Pairs that
    share a key are counted the same way per (customer, key) and removed.
    Versions whose effective date lies after their expiration date are counted
    by a direct comparison inside their customer's bounded version list.
    """
    cur = dim.filter(F.col("is_current")).select("customer_id", "customer_key",
                                                 "effective_date", "expiration_date")
    good = cur.filter(F.col("effective_date") <= F.col("expiration_date"))
    return _overlap_count(good, cur)


def _overlap_count(good: DataFrame, cur: DataFrame) -> DataFrame:
    by_customer = _overlap_pairs(good, ["customer_id"])
    by_key = _overlap_pairs(good, ["customer_id", "customer_key"])
    # A malformed version a (eff > exp) overlaps a well-formed b exactly when
    # b covers [a.exp, a.eff]; count those pairs in both orders.
    bad = cur.filter(F.col("effective_date") > F.col("expiration_date")).alias("a")
    g = good.alias("b")
    cross = bad.join(g, (F.col("a.customer_id") == F.col("b.customer_id"))
                     & (F.col("a.customer_key") != F.col("b.customer_key"))
                     & (F.col("b.effective_date") <= F.col("a.expiration_date"))
                     & (F.col("a.effective_date") <= F.col("b.expiration_date")), "inner") \
        .agg((F.count(F.lit(1)) * 2).alias("n"))
    parts = by_customer.unionByName(by_key.select((-F.col("n")).alias("n"))).unionByName(cross)
    return parts.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("overlapping_count"))


def _overlap_pairs(good: DataFrame, group: list[str]) -> DataFrame:
    """Sum over versions a of #{b in a's group: b.eff <= a.exp and b.exp >= a.eff},
    a = b included, for well-formed ranges; one row with column n."""
    starts = good.select(*group, F.col("effective_date").alias("_x"), F.lit(0).alias("_kind"),
                         F.lit(1).alias("_s"), F.lit(0).alias("_e"), F.lit(0).alias("_q"))
    ends = good.select(*group, F.col("expiration_date").alias("_x"), F.lit(0).alias("_kind"),
                       F.lit(0).alias("_s"), F.lit(1).alias("_e"), F.lit(0).alias("_q"))
    # Probe at a.exp after starts at the same date (b.eff <= a.exp), and probe
    # at a.eff before ends at the same date (b.exp < a.eff).
    probe_exp = good.select(*group, F.col("expiration_date").alias("_x"), F.lit(1).alias("_kind"),
                            F.lit(0).alias("_s"), F.lit(0).alias("_e"), F.lit(1).alias("_q"))
    probe_eff = good.select(*group, F.col("effective_date").alias("_x"), F.lit(-1).alias("_kind"),
                            F.lit(0).alias("_s"), F.lit(0).alias("_e"), F.lit(-1).alias("_q"))
    ev = starts.unionByName(ends).unionByName(probe_exp).unionByName(probe_eff)
    w = Window.partitionBy(*group).orderBy("_x", "_kind") \
        .rangeBetween(Window.unboundedPreceding, Window.currentRow)
    ev = ev.select("_q", F.sum("_s").over(w).alias("_ns"), F.sum("_e").over(w).alias("_ne"))
    contrib = F.when(F.col("_q") == 1, F.col("_ns")).when(F.col("_q") == -1, -F.col("_ne")).otherwise(0)
    return ev.agg(F.coalesce(F.sum(contrib), F.lit(0)).alias("n"))


def check_fact_orphans(facts: DataFrame, dim: DataFrame) -> DataFrame:
    """Facts whose customer key is neither -1 nor any version's key; a null key
    is an orphan."""
    keys = dim.select("customer_key").filter(F.col("customer_key").isNotNull()).distinct()
    f = facts.filter(F.col("customer_key").isNull() | (F.col("customer_key") != -1)) \
        .groupBy("customer_key").agg(F.count(F.lit(1)).alias("_n"))
    return f.join(keys, "customer_key", "left_anti").agg(F.coalesce(F.sum("_n"), F.lit(0)).alias("orphan_count"))


def check_fact_amounts(facts: DataFrame) -> DataFrame:
    a = F.col("transaction_amount")
    bad = a.isNull() | (F.abs(a) > 1000000) | ((F.col("credit_amount") > 0) & (F.col("debit_amount") > 0))
    return facts.agg(F.count_if(bad).alias("invalid_amounts"))


CHECKS = [
    ("DIM_CUSTOMER", "Duplicate Check", "Found duplicate customer records", "No duplicates found"),
    ("DIM_CUSTOMER", "SCD Integrity", "Found overlapping SCD records", "SCD integrity maintained"),
    ("FACT_TRANSACTIONS_DAILY", "Orphan Records", "Found transactions without customer dimension",
     "All transactions have valid customers"),
    ("FACT_TRANSACTIONS_DAILY", "Amount Validation", "Found transactions with invalid amounts",
     "All amounts are valid"),
]


def validate_marts(dim: DataFrame, facts: DataFrame) -> DataFrame:
    """The four checks as PASS / FAIL rows."""
    counts = [check_dimension_duplicates(dim), check_version_overlaps(dim),
              check_fact_orphans(facts, dim), check_fact_amounts(facts)]
    rows = None
    for (table, check, fail, ok), c in zip(CHECKS, counts):
        n = F.col(c.columns[0]).cast("long")
        r = c.select(F.lit(table).alias("table_name"), F.lit(check).alias("check_type"),
                     F.when(n > 0, "FAIL").otherwise("PASS").alias("check_result"),
                     n.alias("record_count"),
                     F.when(n > 0, fail).otherwise(ok).alias("issue_description"))
        rows = r if rows is None else rows.unionByName(r)
    return rows


def reconcile_transaction_counts(raw: DataFrame, facts: DataFrame, day) -> DataFrame:
    """Raw rows of ``day`` (copies included) against its facts, with
    raw-minus-marts variances on both rows. An empty side has a null total."""
    d = date_lit(as_date(day))
    raw_side = raw.filter((F.col("transaction_date") >= d.cast("timestamp_ntz"))
                          & (F.col("transaction_date") < F.date_add(d, 1).cast("timestamp_ntz"))) \
        .agg(F.count(F.lit(1)).alias("transaction_count"),
             F.sum("amount").cast("decimal(25,2)").alias("total_amount")) \
        .select(F.lit("RAW_LAYER").alias("source_layer"), "*")
    mart_side = facts.filter(F.col("transaction_date") == d) \
        .agg(F.count(F.lit(1)).alias("transaction_count"),
             F.sum("transaction_amount").cast("decimal(25,2)").alias("total_amount")) \
        .select(F.lit("MARTS_LAYER").alias("source_layer"), "*")
    both = raw_side.unionByName(mart_side)
    w = Window.partitionBy()
    raw_n = F.max(F.when(F.col("source_layer") == "RAW_LAYER", F.col("transaction_count"))).over(w)
    mart_n = F.max(F.when(F.col("source_layer") == "MARTS_LAYER", F.col("transaction_count"))).over(w)
    raw_t = F.max(F.when(F.col("source_layer") == "RAW_LAYER", F.col("total_amount"))).over(w)
    mart_t = F.max(F.when(F.col("source_layer") == "MARTS_LAYER", F.col("total_amount"))).over(w)
    return both.select("source_layer", "transaction_count", "total_amount",
                       (raw_n - mart_n).cast("long").alias("variance_count"),
                       (raw_t - mart_t).cast("decimal(26,2)").alias("variance_amount"))
