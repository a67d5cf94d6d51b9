"""Session settings the jobs depend on, and where jobs may write shared files."""

from __future__ import annotations

import datetime
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Wall-clock report times are parsed through instants; pinning the session zone to UTC keeps
# that round trip exact (no daylight-saving gaps) on every executor.
_RUNTIME_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    # Long texts make large batches for Python workers, which hold several copies of one.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings every job assumes. Safe to call repeatedly."""
    for key, value in _RUNTIME_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs that must cut lineage or stage intermediate files write below this folder, because it
    is visible to every executor and survives the loss of any one of them. A session running in
    local mode without the setting gets a fresh folder on the local disk (there is only one
    machine); on a cluster the setting is required.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared folder to write to")
        path = tempfile.mkdtemp(prefix="shoal-shared-")
        spark.conf.set("spark.checkpoint.dir", path)
    return path.rstrip("/")


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh, time-stamped folder name under the shared folder for one run of one job."""
    stamp = datetime.datetime.now(datetime.timezone.utc).strftime("%Y%m%dT%H%M%SZ")
    return f"{shared_dir(spark)}/{purpose}-{stamp}-{uuid.uuid4().hex[:8]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Store ``df`` as Parquet in a fresh folder under the shared checkpoint folder and return a
    DataFrame reading it.

    Later steps that reuse ``df`` several times then read stored files instead of recomputing its
    plan, and a lost executor costs only the step that was running. The plan is computed once (a
    single write job).
    """
    spark = df.sparkSession
    path = run_folder(spark, "stored")
    df.write.parquet(path)
    return spark.read.parquet(path)
