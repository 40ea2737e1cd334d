"""Transaction jobs: facts, summaries, balances, layout, archive, fraud and risk."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from bankspark.functions.columns import as_date, date_lit
from bankspark.operators import archive as arc
from bankspark.operators import facts as fct
from bankspark.operators import fraud, risk, segments as seg
from bankspark.plans.context import DEFAULT_AS_OF, DEFAULT_DAY, Marts, read_table, store_counts, write_and_read
from bankspark.sources.tables import is_complete, list_dirs

LOADED_FACT_COLUMNS = [
    "transaction_key", "customer_key", "transaction_id", "customer_id", "transaction_date",
    "transaction_amount", "credit_amount", "debit_amount", "risk_score", "fraud_score",
    "is_flagged_transaction",
]
RESTATED_COLUMNS = [
    "customer_key", "date_key", "customer_id", "summary_date", "transaction_count",
    "total_credit_amount", "total_debit_amount", "net_transaction_amount", "max_transaction_amount",
]


# ------------------------------------------------------------------ facts

def transaction_facts(spark: SparkSession, tables_dir: str, start=None, end=None,
                      as_of=DEFAULT_AS_OF) -> DataFrame:
    return Marts(spark, tables_dir, as_of).facts_for(start, end)


def append_facts(existing_path: str | None, facts: DataFrame, path: str) -> tuple[DataFrame, int]:
    """Append the facts not yet in the table at ``existing_path`` to ``path``
    (the same table, or a new one on a first run); returns the appended rows
    as written and their count.

    A load is stored by month and sorted by day, so reads of a date range open
    only its months. Rows of a month meet in one task, or in several if they are many.
    Columns that follow from others are worked out after that shuffle.
    """
    spark = facts.sparkSession
    existing = read_fact_table(spark, existing_path.removesuffix("/load=*")) if existing_path else None
    others = [c for c in facts.columns if c not in fct.FACT_COLUMNS]
    by_month = fct.new_facts(existing, facts).select(*fct.FACT_SOURCES, *others) \
        .withColumn("transaction_month", F.trunc("transaction_date", "month")) \
        .hint("rebalance", F.col("transaction_month")) \
        .sortWithinPartitions("transaction_month", "transaction_date")
    batch = f"{path}/load={_token()}"
    fct.complete_facts(by_month, *others, "transaction_month") \
        .write.mode("errorifexists").partitionBy("transaction_month").parquet(batch)
    appended = read_table(spark, batch, facts)
    return appended, appended.count()


def _token() -> str:
    import uuid

    return uuid.uuid4().hex[:12]


def read_fact_table(spark: SparkSession, path: str, start=None, end=None) -> DataFrame:
    """All loads of a fact table (one sub-folder per load), or just a date range of them."""
    facts = spark.read.schema(f"{fct.FACT_SCHEMA}, transaction_month date") \
        .option("basePath", path).parquet(f"{path}/load=*")
    if start is not None:
        first = date_lit(as_date(start))
        facts = facts.filter((F.col("transaction_month") >= F.trunc(first, "month")) & (F.col("transaction_date") >= first))
    if end is not None:
        last = date_lit(as_date(end))
        facts = facts.filter((F.col("transaction_month") <= last) & (F.col("transaction_date") <= last))
    return facts.select(*fct.FACT_COLUMNS)


def load_transaction_facts(spark: SparkSession, tables_dir: str, start=None, end=None,
                           as_of=DEFAULT_AS_OF, folder: str | None = None) -> DataFrame:
    """Append a range of facts to the fact table in ``folder``, by default a fresh one.

    The result is the rows this run appended; their number goes to the folder's ``load_report``.
    """
    m = Marts(spark, tables_dir, as_of)
    folder = folder or m.scratch("fact-load")
    path = f"{folder}/fact_transactions"
    appended, n = append_facts(f"{path}/load=*" if list_dirs(spark, path) else None, m.facts_for(start, end), path)
    store_counts(spark, "load_transaction_facts", as_of, {"facts_appended": n}, folder)
    return appended.select(*LOADED_FACT_COLUMNS)


def stored_facts(m: Marts, start=None, end=None) -> DataFrame:
    """Facts of a date range, by default of all dates.

    They come from the fact table in ``m.marts_dir`` if one is stored there.
    Otherwise just the range is built and written once, into that folder or a
    fresh one; a partial range is never left where a full table is expected.
    """
    return read_fact_table(m.spark, _fact_folder(m, start, end), start, end)


def _fact_folder(m: Marts, start=None, end=None) -> str:
    whole = start is None and end is None
    path = f"{m.marts_dir}/fact_transactions" if m.marts_dir else None
    if not (path and list_dirs(m.spark, path)):
        path = path if path and whole else m.scratch("fact_transactions")
        append_facts(None, m.facts_for(start, end), path)
    return path


def customer_daily_summary(spark: SparkSession, tables_dir: str, start=None, end=None,
                           as_of=DEFAULT_AS_OF, marts_dir: str | None = None) -> DataFrame:
    m = Marts(spark, tables_dir, as_of, marts_dir)
    return fct.customer_daily_summary(stored_facts(m, start, end), start, end)


def restate_day(facts: DataFrame, summary_root: str, day) -> DataFrame:
    """Replace the stored summary partition of ``day`` with a fresh summary of
    that day; an empty day leaves an empty partition. Returns its rows."""
    d = as_date(day)
    rows = fct.customer_daily_summary(facts, d, d)
    part = f"{summary_root.rstrip('/')}/summary_date={d.isoformat()}"
    rows.drop("summary_date").write.mode("overwrite").parquet(part)
    return read_summary(facts.sparkSession, summary_root).filter(F.col("summary_date") == date_lit(d))


def read_summary(spark: SparkSession, summary_root: str) -> DataFrame:
    return spark.read.schema(fct.SUMMARY_SCHEMA).option("basePath", summary_root) \
        .parquet(summary_root).select(*fct.SUMMARY_COLUMNS)


def by_partition(df: DataFrame, *keys: str) -> DataFrame:
    """Range-cluster rows on the partition columns (then ``keys``) before a
    partitioned write, so each task writes few partition folders and a large
    partition still spreads over several tasks."""
    return df.repartitionByRange(*keys)


def write_summary(summary: DataFrame, summary_root: str) -> DataFrame:
    by_partition(summary, "summary_date", "customer_key").write.mode("overwrite") \
        .partitionBy("summary_date").parquet(summary_root)
    return read_summary(summary.sparkSession, summary_root)


def restate_daily_summary(spark: SparkSession, tables_dir: str, day=DEFAULT_DAY,
                          as_of=DEFAULT_AS_OF) -> DataFrame:
    """Restate one day of a stored summary table built over all dates."""
    m = Marts(spark, tables_dir, as_of)
    path, root = _fact_folder(m), m.scratch("fact_customer_daily")
    write_summary(fct.customer_daily_summary(read_fact_table(spark, path)), root)
    return restate_day(read_fact_table(spark, path, day, day), root, day).select(*RESTATED_COLUMNS)


def account_balance_daily(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF,
                          marts_dir: str | None = None) -> DataFrame:
    m = Marts(spark, tables_dir, as_of, marts_dir)
    m.account_dim = write_and_read(m.account_dim, m.scratch("dim_account"))  # for the facts and for their balances
    return fct.account_balance_daily(stored_facts(m), m.account_dim, m.customer_dim)


def account_statements(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF,
                       marts_dir: str | None = None) -> DataFrame:
    """Monthly statements of every account, from the facts stored in ``marts_dir`` if there are any."""
    m = Marts(spark, tables_dir, as_of, marts_dir)
    return fct.account_statements(stored_facts(m), m.as_of)


def cluster_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The analytics transaction table, stored by month and laid out by day
    and customer within a month."""
    m = Marts(spark, tables_dir)
    clustered = arc.cluster_transactions(m.raw.bank_transactions)
    path = m.scratch("transactions_clustered")
    arc.clustered_layout(clustered).write.mode("errorifexists") \
        .partitionBy("transaction_month").parquet(path)
    return read_table(spark, path, clustered)


def archive_range(m: Marts, archive_path: str | None, start=None, end=None) -> tuple[DataFrame, int]:
    """Append a date range to the archive at ``archive_path`` (created when
    absent), skipping transactions already archived; returns the rows this
    run appended, told apart by their ``load_id``."""
    txns = fct.transactions_in_range(m.raw.bank_transactions, start, end)
    existing = None
    if archive_path is not None and is_complete(m.spark, archive_path):
        existing = m.spark.read.parquet(archive_path)
    path = archive_path or m.scratch("transactions_archive")
    load_id = _token()
    rows = arc.archive_rows(txns, m.staged, m.profile, existing, m.as_of) \
        .withColumn("load_id", F.lit(load_id))
    obs = Observation("archived")
    by_partition(rows, "archive_year", "archive_month", "transaction_date") \
        .observe(obs, F.count(F.lit(1)).alias("n")).write.mode("append") \
        .partitionBy("archive_year", "archive_month").parquet(path)
    out = m.spark.read.schema(rows.schema).parquet(path).filter(F.col("load_id") == load_id) \
        .select(*arc.ARCHIVE_COLUMNS)
    return out, int(obs.get["n"])


def archive_transactions(spark: SparkSession, tables_dir: str, start_date=None, end_date=None,
                         as_of=DEFAULT_AS_OF, folder: str | None = None) -> DataFrame:
    """Archive a date range in ``folder``, by default a fresh one; the number of rows goes to its ``load_report``."""
    m = Marts(spark, tables_dir, as_of)
    folder = folder or m.scratch("archive")
    rows, n = archive_range(m, f"{folder}/transactions", start_date, end_date)
    store_counts(spark, "archive_transactions", as_of, {"rows_archived": n}, folder)
    return rows


# ------------------------------------------------------------------ fraud

def customer_baselines(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    m = Marts(spark, tables_dir, as_of)
    return fraud.customer_baselines(m.fraud_txns, m.as_of)


def velocity_features(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    m = Marts(spark, tables_dir, as_of)
    return fraud.velocity_features(m.fraud_txns, m.as_of)


def anomaly_signals(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    m = Marts(spark, tables_dir, as_of)
    return fraud.anomaly_signals(m.fraud_txns, m.as_of)


def transaction_anomalies(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    m = Marts(spark, tables_dir, as_of)
    return fraud.transaction_anomalies(m.fraud_txns, m.as_of)


def fraud_alerts(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    m = Marts(spark, tables_dir, as_of)
    return fraud.fraud_alerts(fraud.transaction_anomalies(
        fraud.of_recent_customers(m.fraud_txns, m.as_of), m.as_of, ordered=False), m.as_of)


def fraud_dashboard(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    m = Marts(spark, tables_dir, as_of)
    return fraud.fraud_dashboard(m.anomalies, m.as_of)


def high_risk_watchlist(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    m = Marts(spark, tables_dir, as_of)
    return fraud.high_risk_watchlist(m.live_risk, m.anomalies)


# ------------------------------------------------------------------- risk

def current_bureau_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    return risk.current_bureau_score(Marts(spark, tables_dir).scores)


def bureau_risk_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    return risk.banded_scores(Marts(spark, tables_dir).scores)


def credit_score_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return risk.credit_score_profile(Marts(spark, tables_dir).scores)


def credit_band_migration(spark: SparkSession, tables_dir: str) -> DataFrame:
    return risk.credit_band_migration(Marts(spark, tables_dir).scores)


def customer_base(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return Marts(spark, tables_dir, as_of).base


def transaction_behavior(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return Marts(spark, tables_dir, as_of).behavior


def customer_segmentation(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, segments: int = 4) -> DataFrame:
    """Customers parted by their behaviour of the last twelve months, least active segment first."""
    m = Marts(spark, tables_dir, as_of)
    behavior = write_and_read(m.behavior.select("customer_id", *seg.FEATURES), m.scratch("customer_behavior"))
    features = write_and_read(seg.behaviour_features(behavior), m.scratch("customer_features"))
    return seg.customer_segments(features, segments)


def risk_tiers(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    m = Marts(spark, tables_dir, as_of)
    return risk.risk_tiers(m.base, m.behavior).select(
        "customer_id", "credit_score", "customer_tenure_years", "transaction_volatility",
        "recent_transactions", "credit_risk_tier", "tenure_risk_tier", "behavior_risk_tier",
        "activity_risk_tier", "channel_risk_tier")


def customer_risk_profile(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return Marts(spark, tables_dir, as_of).profile


def recent_activity(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    m = Marts(spark, tables_dir, as_of)
    return risk.recent_activity(risk.live_window(m.raw.bank_transactions, m.as_of), m.as_of)


def customer_risk_live(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return Marts(spark, tables_dir, as_of).live_risk
