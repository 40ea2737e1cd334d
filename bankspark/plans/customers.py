"""Customer jobs: staging, quality, upserts, masking, landing and dimensions.

Each job takes a Spark session and the directory of raw feeds and returns its
result as a DataFrame. Jobs that publish a table write it to a fresh folder
under the cluster's checkpoint folder and return the written table.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bankspark.functions import masking
from bankspark.functions.columns import as_date
from bankspark.operators import dimensions as dims
from bankspark.operators import replay as rp
from bankspark.operators import reports, staging
from bankspark.operators.dedupe import latest_columns
from bankspark.plans.context import DEFAULT_AS_OF, Marts, read_table, store_counts, write_and_read
from bankspark.sources import landing, schemas
from bankspark.sources.tables import is_complete, list_dirs, table_path

DIM_REPLAY_COLUMNS = [
    "customer_key", "customer_id", "first_name", "last_name", "customer_segment", "account_status",
    "credit_score", "risk_category", "risk_tier", "region", "effective_date", "expiration_date",
    "is_current",
]


def stage_customers(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Standardised staging table, one row per customer, written as the new
    staging table."""
    m = Marts(spark, tables_dir, as_of)
    return write_and_read(m.staged, m.scratch("customer_profiles_stg"))


def customer_quality_report(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return staging.customer_quality_report(Marts(spark, tables_dir, as_of).staged)


def upsert_staged_customers(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """All captured INSERT changes applied to the staged table; the new state
    goes to a new folder, never over the table it reads."""
    m = Marts(spark, tables_dir, as_of)
    base = write_and_read(m.staged, m.scratch("staged"))
    return write_and_read(staging.upsert_staged_customers(base, m.raw.customer_changes, as_of),
                          m.scratch("staged-next"))


def _masked(spark: SparkSession, tables_dir: str, column: str, role: str, fn, out: str) -> DataFrame:
    raw = Marts(spark, tables_dir).raw.customer_profiles
    return raw.select("customer_id", "loaded_at", fn(column, role).alias(out))


def mask_sin(spark: SparkSession, tables_dir: str, role: str = masking.RESTRICTED_ROLE) -> DataFrame:
    return _masked(spark, tables_dir, "sin", role, masking.mask_sin, "sin_masked")


def mask_email(spark: SparkSession, tables_dir: str, role: str = masking.RESTRICTED_ROLE) -> DataFrame:
    return _masked(spark, tables_dir, "email", role, masking.mask_email, "email_masked")


def mask_phone(spark: SparkSession, tables_dir: str, role: str = masking.RESTRICTED_ROLE) -> DataFrame:
    return _masked(spark, tables_dir, "phone", role, masking.mask_phone, "phone_masked")


def publish_masked_customers(spark: SparkSession, tables_dir: str,
                             role: str = masking.RESTRICTED_ROLE) -> DataFrame:
    """Role-specific copies of the staged and raw customer tables."""
    m = Marts(spark, tables_dir, DEFAULT_AS_OF)
    write_and_read(masking.apply_masking(m.raw.customer_profiles, masking.RAW_POLICIES, role),
                   m.scratch(f"customer_profiles-{role.lower()}"))
    staged = write_and_read(masking.apply_masking(m.staged, masking.STAGED_POLICIES, role),
                            m.scratch(f"customer_profiles_stg-{role.lower()}"))
    return staged.select("customer_id", "first_name", "last_name", "email", "phone", "sin",
                         "account_status", "data_quality_flag")


def land_customer_file(spark: SparkSession, tables_dir: str, load_time=DEFAULT_AS_OF,
                       fmt: str = "parquet") -> DataFrame:
    """Land the delivered customer feed into a fresh raw layer."""
    return _land(spark, tables_dir, "customer_profiles", schemas.CUSTOMER_PROFILES, load_time, fmt)


def land_transaction_file(spark: SparkSession, tables_dir: str, load_time=DEFAULT_AS_OF,
                          fmt: str = "parquet") -> DataFrame:
    return _land(spark, tables_dir, "bank_transactions", schemas.BANK_TRANSACTIONS, load_time, fmt)


def _land(spark, tables_dir, name, schema, load_time, fmt) -> DataFrame:
    m = Marts(spark, tables_dir)
    root = m.scratch(f"raw-{name}")
    rows, report = landing.land_feed(spark, table_path(tables_dir, name), fmt, schema, load_time,
                                      f"{root}/{name}", f"{root}/{name}_quarantine")
    landing.store_report(spark, report, name, load_time, f"{root}/load_report")
    return rows


# ------------------------------------------------------------- dimensions

def calendar_dimension(spark: SparkSession, tables_dir: str, start=dims.CALENDAR_START,
                       end=dims.CALENDAR_END) -> DataFrame:
    m = Marts(spark, tables_dir)
    return write_and_read(dims.calendar_dimension(spark, start, end), m.scratch("dim_date"))


def time_of_day_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dims.time_of_day_dimension(spark)


def merchant_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dims.merchant_dimension(spark)


def channel_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dims.channel_dimension(spark)


def customer_attributes(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return Marts(spark, tables_dir, as_of).snapshot.select(*dims.SNAPSHOT_COLUMNS)


def account_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Marts(spark, tables_dir).account_dim


def merge_customer_dimension(dim: DataFrame, snapshot: DataFrame, as_of, path: str) -> tuple[DataFrame, dict]:
    """Write the merged dimension to ``path`` (a new folder) and report the
    versions expired and inserted, counted while writing."""
    from pyspark.sql import Observation

    result = dims.scd2_merge(dim, snapshot, as_of)
    obs = Observation("customer_dimension_merge")
    tagged = result.tagged.observe(
        obs, F.count_if(F.col("merge_action") == "expired").alias("versions_expired"),
        F.count_if(F.col("merge_action").isin("inserted", "replaced")).alias("versions_inserted"))
    tagged.select(*dims.CUSTOMER_DIM_COLUMNS).write.mode("errorifexists").parquet(path)
    out = read_table(dim.sparkSession, path, result.dimension)
    return out, dict(obs.get)


def customer_dimension_merge(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF,
                             folder: str | None = None) -> DataFrame:
    """Today's snapshot merged into the dimension (empty on a first run).

    The dimension goes to ``folder``, by default a fresh one, and so do the numbers
    of versions expired and inserted, as its ``load_report``.
    """
    m = Marts(spark, tables_dir, as_of)
    folder = folder or m.scratch("customer-merge")
    dim, counts = merge_customer_dimension(dims.empty_customer_dimension(spark), m.snapshot, as_of,
                                           f"{folder}/dim_customer")
    store_counts(spark, "customer_dimension_merge", as_of, counts, folder)
    return dim


def replay_customer_dimension(spark: SparkSession, tables_dir: str, root: str,
                              staged_as_of=DEFAULT_AS_OF, days_per_checkpoint: int = 183,
                              through=None) -> DataFrame:
    """Replay every day of customer changes, or those up to ``through``, resumably.

    The days are replayed in spans of ``days_per_checkpoint`` days; after each
    span the staged table and the dimension are written under
    ``root/through=<last day>``. The dimension written holds every version of
    the span's days, so the state after any day is recoverable from it, and a
    stopped replay resumes with the day after the last complete checkpoint. With
    ``through``, that is the last one not after it.
    """
    m = Marts(spark, tables_dir, staged_as_of)
    changes = m.raw.customer_changes
    end = as_date(through) if through is not None else _dt.date.max
    days = [d for d in rp.replay_days(changes) if d <= end]
    done = [d for d in list_dirs(spark, root) if d.startswith("through=")
            and d <= f"through={end.isoformat()}" and is_complete(spark, f"{root}/{d}/dimension") and is_complete(spark, f"{root}/{d}/staged")]
    staged_like = m.staged
    dim_like = dims.empty_customer_dimension(spark)
    if done:
        last = max(done)
        last_day = _dt.date.fromisoformat(last.split("=", 1)[1])
        state = rp.ReplayState(read_table(spark, f"{root}/{last}/staged", staged_like),
                               read_table(spark, f"{root}/{last}/dimension", dim_like))
        days = [d for d in days if d > last_day]
    else:
        state = rp.ReplayState(staged_like, dim_like)
    for i in range(0, len(days), days_per_checkpoint):
        span = days[i:i + days_per_checkpoint]
        nxt = rp.replay_span(spark, state, changes, m.scores, span)
        folder = f"{root}/through={span[-1].isoformat()}"
        staged = write_and_read(nxt.staged.select(*staged_like.columns), f"{folder}/staged")
        dim = write_and_read(nxt.dimension.select(*dims.CUSTOMER_DIM_COLUMNS), f"{folder}/dimension")
        nxt.release()
        state = rp.ReplayState(staged, dim)
    return state.dimension


def customer_dimension_replay(spark: SparkSession, tables_dir: str, folder: str | None = None,
                              days_per_checkpoint: int = 183) -> DataFrame:
    """The dimension history rebuilt by replaying all customer changes.

    A replay that stopped goes on after its last checkpoint when it is given the
    same ``folder``; ``days_per_checkpoint=1`` checkpoints after every day.
    """
    folder = folder or Marts(spark, tables_dir).scratch("dim_customer_replay")
    dim = replay_customer_dimension(spark, tables_dir, folder, days_per_checkpoint=days_per_checkpoint)
    return dim.select(*DIM_REPLAY_COLUMNS)


def customer_dimension_as_of(spark: SparkSession, tables_dir: str, day=_dt.date(2024, 12, 31),
                             folder: str | None = None) -> DataFrame:
    """The replayed dimension as it stood at the end of ``day``.

    Given the ``folder`` of a replay, this goes on from its last checkpoint not after the day.
    """
    folder = folder or Marts(spark, tables_dir).scratch("dim_customer_replay")
    return replay_customer_dimension(spark, tables_dir, folder, through=day).select(*DIM_REPLAY_COLUMNS)


def restricted_customer_activity(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Transactions made while their customer was suspended or closed."""
    txns = latest_columns(Marts(spark, tables_dir).raw.bank_transactions, ["customer_id", "transaction_date", "amount"])
    return reports.restricted_customer_activity(txns, customer_dimension_replay(spark, tables_dir, folder))
