"""Mart checks, reports and the end-to-end load jobs."""

from __future__ import annotations

import datetime as _dt
import time
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bankspark.functions.columns import as_date, as_timestamp
from bankspark.operators import dimensions as dims
from bankspark.operators import facts as fct
from bankspark.operators import quality, reports
from bankspark.operators.archive import cluster_transactions as clustered_rows
from bankspark.plans.context import DEFAULT_AS_OF, DEFAULT_DAY, Marts, read_table, write_and_read
from bankspark.plans.customers import merge_customer_dimension
from bankspark.plans.transactions import (
    append_facts, by_partition, read_fact_table, read_summary, restate_day,
    stored_facts, write_summary,
)
from bankspark.sources.tables import is_complete

# ----------------------------------------------------------------- checks


def _stored_dim(m: Marts) -> DataFrame:
    return write_and_read(m.customer_dim, m.scratch("dim_customer"))


def check_dimension_duplicates(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return quality.check_dimension_duplicates(Marts(spark, tables_dir, as_of).customer_dim)


def check_version_overlaps(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return quality.check_version_overlaps(Marts(spark, tables_dir, as_of).customer_dim)


def check_fact_orphans(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF,
                       marts_dir: str | None = None) -> DataFrame:
    m = Marts(spark, tables_dir, as_of, marts_dir)
    return quality.check_fact_orphans(stored_facts(m), m.customer_dim)


def check_fact_amounts(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF,
                       marts_dir: str | None = None) -> DataFrame:
    return quality.check_fact_amounts(stored_facts(Marts(spark, tables_dir, as_of, marts_dir)))


def validate_marts(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF,
                   marts_dir: str | None = None) -> DataFrame:
    m = Marts(spark, tables_dir, as_of, marts_dir)
    return quality.validate_marts(_stored_dim(m), stored_facts(m))


def reconcile_transaction_counts(spark: SparkSession, tables_dir: str, day=DEFAULT_DAY,
                                 as_of=DEFAULT_AS_OF,
                                 marts_dir: str | None = None) -> DataFrame:
    m = Marts(spark, tables_dir, as_of, marts_dir)
    return quality.reconcile_transaction_counts(m.raw.bank_transactions, stored_facts(m, day, day), day)


def table_write_time(spark: SparkSession, path: str) -> DataFrame:
    """Latest modification time of a table's files. They are listed, not read."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True) \
        .option("pathGlobFilter", "*.parquet").load(path)
    return files.agg(F.max("modificationTime").cast("timestamp_ntz").alias("last_updated"))


def marts_summary_of(spark: SparkSession, dim_path: str, facts: DataFrame, facts_path: str,
                     summary_path: str, calendar: DataFrame) -> DataFrame:
    """Rows, distinct keys and latest update of four marts."""
    dim = spark.read.parquet(dim_path).filter(F.col("is_current"))
    summary = read_summary(spark, summary_path)

    def part(name: str, df: DataFrame, key: str, updated: DataFrame) -> DataFrame:
        counts = df.agg(F.count(F.lit(1)).alias("record_count"),
                        F.count_distinct(key).alias("unique_keys"))
        return counts.unionByName(updated, allowMissingColumns=True).agg(
            F.lit(name).alias("table_name"), F.max("record_count").alias("record_count"),
            F.max("unique_keys").alias("unique_keys"), F.max("last_updated").alias("last_updated"))

    parts = [
        part("Customer Dimension", dim, "customer_id", table_write_time(spark, dim_path)),
        part("Transaction Facts", facts, "customer_id", table_write_time(spark, facts_path)),
        part("Daily Summaries", summary, "customer_id", table_write_time(spark, summary_path)),
        part("Date Dimension", calendar, "date_actual",
             calendar.agg(F.max("date_actual").cast("timestamp_ntz").alias("last_updated"))),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def marts_summary(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    run = backfill_marts(Marts(spark, tables_dir, as_of))
    return marts_summary_of(spark, run.dim_path, run.facts, run.facts_path, run.summary_path,
                            run.calendar)


# ---------------------------------------------------------------- reports

def _archived(m: Marts) -> DataFrame:
    """The archive's rows without their customer columns, which trends do not use."""
    return fct.transactions_in_range(m.raw.bank_transactions, None, None) \
        .withColumn("transaction_date", F.col("transaction_timestamp")) \
        .withColumn("archive_year", F.year("transaction_timestamp")) \
        .withColumn("archive_month", F.month("transaction_timestamp"))


def transaction_trends(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    m = Marts(spark, tables_dir, as_of)
    return reports.transaction_trends(_archived(m), as_of)


def transaction_trends_approx(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    m = Marts(spark, tables_dir, as_of)
    return reports.transaction_trends_approx(_archived(m), as_of)


def performance_metrics(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return reports.performance_metrics(Marts(spark, tables_dir, as_of).raw.query_log, as_of)


def operational_dashboard(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    m = Marts(spark, tables_dir, as_of)
    return reports.operational_dashboard(m.staged, m.profile, m.anomalies, m.raw.query_log,
                                         m.raw.warehouse_metering, m.as_of)


def platform_health_check(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    m = Marts(spark, tables_dir, as_of)
    loads = m.raw.customer_profiles.select("loaded_at").unionByName(
        m.raw.customer_changes.select("loaded_at"))
    return reports.platform_health_check(m.staged, loads, m.raw.query_log, m.as_of)


def monthly_volume_by_region_channel(spark: SparkSession, tables_dir: str,
                                     as_of=DEFAULT_AS_OF,
                                     marts_dir: str | None = None) -> DataFrame:
    m = Marts(spark, tables_dir, as_of, marts_dir)
    return reports.monthly_volume_by_region_channel(stored_facts(m), m.customer_dim, m.channels)


def fiscal_business_day_volume(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF,
                               marts_dir: str | None = None) -> DataFrame:
    m = Marts(spark, tables_dir, as_of, marts_dir)
    return reports.fiscal_business_day_volume(stored_facts(m), m.calendar)


def high_risk_category_spend(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF,
                             marts_dir: str | None = None) -> DataFrame:
    m = Marts(spark, tables_dir, as_of, marts_dir)
    facts = stored_facts(m, as_date(as_of) - _dt.timedelta(days=90))
    return reports.high_risk_category_spend(facts, m.merchants, m.as_of)


def warehouse_credit_usage(spark: SparkSession, tables_dir: str, monthly_budget: float = 100.0) -> DataFrame:
    return reports.warehouse_credit_usage(Marts(spark, tables_dir).raw.warehouse_metering, monthly_budget)


def customer_insights(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    m = Marts(spark, tables_dir, as_of)
    return reports.customer_insights(m.profile, m.as_of)


def summary_report(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    m = Marts(spark, tables_dir, as_of)
    return reports.summary_report(m.staged, clustered_rows(m.raw.bank_transactions), m.profile,
                                  m.anomalies)


# ------------------------------------------------------------------- jobs

@dataclass
class MartsRun:
    """Where one build of the marts wrote its tables."""
    root: str
    dim_path: str
    facts_path: str
    summary_path: str
    facts: DataFrame
    calendar: DataFrame
    facts_loaded: int = 0
    counts: dict = field(default_factory=dict)


def write_lookups(m: Marts, root: str) -> DataFrame:
    """Write the four lookup dimensions, replacing earlier copies; returns the calendar."""
    write_and_read(m.merchants, f"{root}/dim_merchant")
    write_and_read(m.channels, f"{root}/dim_channel")
    write_and_read(dims.time_of_day_dimension(m.spark), f"{root}/dim_time_of_day")
    return write_and_read(m.calendar, f"{root}/dim_date")


def backfill_marts(m: Marts, root: str | None = None, leave_out: DataFrame | None = None) -> MartsRun:
    """Build lookups, the customer dimension from empty, facts for every date
    and the daily summary for every date, each in one pass. Transactions whose
    id is in ``leave_out`` stay for a later load."""
    root = root or m.scratch("marts")
    calendar = write_lookups(m, root)
    dim_path = f"{root}/dim_customer/state={_dt.datetime.now().strftime('%Y%m%dT%H%M%S%f')}"
    dim, counts = merge_customer_dimension(dims.empty_customer_dimension(m.spark), m.snapshot,
                                           m.as_of, dim_path)
    facts_path = f"{root}/fact_transactions"
    raw = m.raw.bank_transactions
    if leave_out is not None:
        raw = raw.join(leave_out.select("transaction_id"), "transaction_id", "left_anti")
    facts = fct.transaction_facts(fct.transactions_in_range(raw), dim, m.account_dim, m.merchants, m.channels, m.anomalies)
    _, n = append_facts(None, facts, facts_path)
    all_facts = read_fact_table(m.spark, facts_path)
    summary_path = f"{root}/fact_customer_daily"
    write_summary(fct.customer_daily_summary(all_facts), summary_path)
    return MartsRun(root, dim_path, facts_path, summary_path, all_facts, calendar, n, counts)


def marts_backfill(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """One-row report of a full backfill of the marts."""
    m = Marts(spark, tables_dir, as_of)
    run = backfill_marts(m)
    dim = spark.read.parquet(run.dim_path)
    current = dim.agg(F.count_if(F.col("is_current")).alias("current_customers"))
    loaded = run.facts.agg(F.count(F.lit(1)).alias("facts_loaded"))
    dates = m.raw.bank_transactions.agg(F.to_date(F.min("transaction_date")).alias("first_date"),
                                        F.to_date(F.max("transaction_date")).alias("last_date"))
    from bankspark.operators.risk import fold_single_rows

    return fold_single_rows(current, loaded, dates)


STEP_LOG_SCHEMA = T.StructType([
    T.StructField("step_name", T.StringType()), T.StructField("status", T.StringType()),
    T.StructField("duration_seconds", T.LongType()), T.StructField("records_processed", T.LongType()),
    T.StructField("error_message", T.StringType()),
])


def run_daily_load(m: Marts, root: str, day) -> list[tuple]:
    """The nightly load of ``day`` into the marts under ``root``.

    Steps run in order; a failing step is logged with its error and later
    steps still run. Each table state goes to a new folder, so a rerun never
    overwrites a table it reads. Returns the step log rows.
    """
    spark = m.spark
    d = as_date(day)
    log: list[tuple] = []
    state: dict = {}

    def step(name: str, fn):
        t0 = time.monotonic()
        try:
            n, problem = fn()
            status, err = ("FAILED", problem) if problem else ("SUCCESS", None)
        except Exception as exc:  # a failed step is reported, not raised
            n, status, err = 0, "FAILED", f"{type(exc).__name__}: {exc}"
        log.append((name, status, int(round(time.monotonic() - t0)), int(n), err))

    def lookups():
        write_lookups(m, root)
        return 0, None

    def customers():
        dim_root = f"{root}/dim_customer"
        states = sorted(s for s in _subdirs(spark, dim_root) if is_complete(spark, f"{dim_root}/{s}"))
        like = dims.empty_customer_dimension(spark)
        current = read_table(spark, f"{dim_root}/{states[-1]}", like) if states else like
        path = f"{dim_root}/state={_dt.datetime.now().strftime('%Y%m%dT%H%M%S%f')}"
        dim, counts = merge_customer_dimension(current, m.snapshot, m.as_of, path)
        state["dim"] = dim
        return 0, None

    def load_facts():
        dim = state.get("dim")
        if dim is None:
            raise RuntimeError("no customer dimension")
        facts_path = f"{root}/fact_transactions"
        existing = f"{facts_path}/load=*" if _subdirs(spark, facts_path) else None
        txns = fct.transactions_in_range(m.raw.bank_transactions, d, d)
        facts = fct.transaction_facts(txns, dim, m.account_dim, m.merchants, m.channels, m.anomalies)
        _, n = append_facts(existing, facts, facts_path)
        state["facts"] = read_fact_table(spark, facts_path)
        state["facts of the day"] = read_fact_table(spark, facts_path, d, d)
        return n, None

    def summaries():
        facts = state.get("facts of the day")
        if facts is None:
            raise RuntimeError("no fact table")
        rows = restate_day(facts, f"{root}/fact_customer_daily", d)
        return rows.count(), None

    def checks():
        dim, facts = state.get("dim"), state.get("facts")
        if dim is None or facts is None:
            raise RuntimeError("marts incomplete")
        v = quality.validate_marts(dim, facts).collect()
        r = quality.reconcile_transaction_counts(m.raw.bank_transactions, state["facts of the day"], d).collect()
        problems = [f"{x['table_name']} {x['check_type']}: {x['record_count']}" for x in v
                    if x["check_result"] == "FAIL"]
        raw_row = [x for x in r if x["source_layer"] == "RAW_LAYER"][0]
        if (raw_row["variance_count"] or 0) != 0 or (raw_row["variance_amount"] or 0) != 0:
            problems.append(f"reconciliation variance: {raw_row['variance_count']} rows, "
                            f"{raw_row['variance_amount']} amount")
        return 0, "; ".join(problems) or None

    step("Populate Dimensions", lookups)
    step("Customer Dimension", customers)
    step("Transaction Facts", load_facts)
    step("Daily Summaries", summaries)
    step("Data Quality Validation", checks)
    return sorted(log)


def _subdirs(spark: SparkSession, path: str) -> list[str]:
    from bankspark.sources.tables import list_dirs

    return list_dirs(spark, path)


def daily_load(spark: SparkSession, tables_dir: str, day=DEFAULT_DAY, as_of=None,
               marts_dir: str | None = None) -> DataFrame:
    """The nightly load of one day into the marts in ``marts_dir``, by default
    fresh ones; returns the step log."""
    d = as_date(day)
    as_of = as_timestamp(as_of) if as_of is not None else _dt.datetime(d.year, d.month, d.day, 23, 59, 59)
    m = Marts(spark, tables_dir, as_of)
    rows = run_daily_load(m, marts_dir.rstrip("/") if marts_dir else m.scratch("marts"), d)
    return spark.createDataFrame(rows, STEP_LOG_SCHEMA)


def late_row_restatement(spark: SparkSession, tables_dir: str, load_day=DEFAULT_DAY,
                         as_of=DEFAULT_AS_OF) -> DataFrame:
    """Restate the summaries of the days that received late rows on ``load_day``.

    The marts start out without the late rows. Their facts are appended
    idempotently (ids already loaded are skipped)
    and all affected days are restated in one write that overwrites just their
    partitions; each of them holds at least its late facts, so none is empty.
    """
    m = Marts(spark, tables_dir, as_of)
    m.account_dim = write_and_read(m.account_dim, m.scratch("dim_account"))
    late = write_and_read(fct.late_arrivals(m.raw.bank_transactions, load_day), m.scratch("late_transactions"))
    run = backfill_marts(m, leave_out=late)
    txns = fct.transactions_in_range(m.raw.bank_transactions.join(
        late.select("transaction_id"), "transaction_id", "left_semi"))
    late_facts = fct.transaction_facts(txns, spark.read.parquet(run.dim_path), m.account_dim,
                                       m.merchants, m.channels, m.anomalies)
    append_facts(f"{run.facts_path}/load=*", late_facts, run.facts_path)
    facts = read_fact_table(spark, run.facts_path)
    days = late.select(F.col("transaction_date")).distinct()
    restated = fct.customer_daily_summary(facts.join(days, "transaction_date", "left_semi"))
    by_partition(restated, "summary_date", "customer_key").write.mode("overwrite") \
        .option("partitionOverwriteMode", "dynamic") \
        .partitionBy("summary_date").parquet(run.summary_path)
    summary = read_summary(spark, run.summary_path).join(
        days.withColumnRenamed("transaction_date", "summary_date"), "summary_date", "left_semi")
    per_day = late.groupBy(F.col("transaction_date").alias("summary_date")) \
        .agg(F.count_distinct("transaction_id").alias("late_rows"))
    rows = summary.groupBy("summary_date").agg(F.count(F.lit(1)).alias("summary_rows"))
    return per_day.join(rows, "summary_date", "left").select(
        "summary_date", F.col("late_rows").cast("long"),
        F.coalesce(F.col("summary_rows"), F.lit(0)).cast("long").alias("summary_rows"))


def customer_access_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.customer_access_audit(Marts(spark, tables_dir).raw.query_log)
