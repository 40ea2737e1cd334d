"""Reading the raw feeds and writing tables.

Raw feeds are one Parquet table each, ``<tables_dir>/<name>.parquet``, read
with their declared schema so Catalyst can prune columns and push filters into
the scan. Writers never overwrite a location that the plan being written reads:
every new state goes to a fresh directory.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from bankspark.sources.schemas import RAW_SCHEMAS


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one raw feed with its declared schema."""
    reader = spark.read
    schema = RAW_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(tables_dir, name))


class RawTables:
    """The raw feeds of one delivery directory, read lazily by name."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in RAW_SCHEMAS:
            raise AttributeError(name)
        return read_raw(self.spark, self.tables_dir, name)


def workspace(spark: SparkSession, label: str) -> str:
    """A fresh folder for the tables one run writes.

    It lies under the cluster's shared checkpoint folder (``spark.checkpoint.dir``
    or the context's checkpoint directory). Where neither is set, as in local
    tests, a local folder is created and registered as the checkpoint folder.
    """
    base = _checkpoint_root(spark)
    return f"{base.rstrip('/')}/bankspark/{label}-{uuid.uuid4().hex[:12]}"


def _checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder of the cluster")
    import tempfile

    local = tempfile.mkdtemp(prefix="bankspark-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                mode: str = "errorifexists") -> None:
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller made itself in this run."""
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark._jsc.hadoopConfiguration()).delete(hpath, True)


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(hpath) if st.isDirectory())


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` finished (its _SUCCESS marker exists)."""
    return path_exists(spark, f"{path.rstrip('/')}/_SUCCESS")
