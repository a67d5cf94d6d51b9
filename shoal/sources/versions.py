"""Storing several tables as one change.

A store is a folder. A change writes complete new files for all of its tables, then adds one small
commit file that names where every table of the store lies. Readers follow the newest commit, so
they see all tables of a change or none, also when a job stops midway. Two changes that start from
the same commit cannot both succeed: the second to finish fails and leaves the store as it is.

A table can be stored in buckets. A change of such a table reads and writes only the buckets that it
touches; the commit keeps naming the files of all others.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shoal.session import run_folder


def _commits(spark: SparkSession, store: str) -> list[str]:
    """Names of the store's commit files, oldest first."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{store}/commits")
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(folder):
        return []
    names = [status.getPath().getName() for status in fs.listStatus(folder)]
    return sorted(name for name in names if name.endswith(".json"))


def _entries(spark: SparkSession, store: str, commits: list[str]) -> dict:
    """What the newest commit names: for each table a list of folders (every append adds one), or its
    schema and the folder of each bucket."""
    if not commits:
        return {}
    return json.loads(spark.read.text(f"{store}/commits/{commits[-1]}").first()["value"])


def _read(spark: SparkSession, entry: list | dict) -> DataFrame:
    if isinstance(entry, list):
        return spark.read.parquet(*entry)
    schema = StructType.fromJson(entry["schema"])
    return spark.read.schema(schema).parquet(*entry["buckets"].values()) if entry["buckets"] else spark.createDataFrame([], schema)


def read_tables(spark: SparkSession, store: str) -> dict[str, DataFrame]:
    """All tables of ``store`` as of its newest commit, by name. An empty store has none."""
    return {name: _read(spark, entry) for name, entry in _entries(spark, store, _commits(spark, store)).items()}


def table_folders(spark: SparkSession, store: str, name: str) -> list[str]:
    """The folders that hold the rows of a table as of the newest commit."""
    entry = _entries(spark, store, _commits(spark, store))[name]
    return entry if isinstance(entry, list) else sorted(entry["buckets"].values())


def _commit(spark: SparkSession, store: str, commits: list[str], change: str, entries: dict) -> None:
    """Make ``entries`` the store's newest commit, unless another change came after ``commits``."""
    fs_package = spark.sparkContext._jvm.org.apache.hadoop.fs
    pending = fs_package.Path(f"{store}/data/{change}/commit")
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    out = pending.getFileSystem(conf).create(pending, False)
    out.write(bytearray(json.dumps(entries).encode()))
    out.close()
    number = int(commits[-1].removesuffix(".json")) + 1 if commits else 1
    commit = fs_package.Path(f"{store}/commits/{number:012d}.json")
    commit.getFileSystem(conf).mkdirs(commit.getParent())
    # Unlike FileSystem.rename, this fails on every file system if the target exists.
    no_overwrite = spark.sparkContext._gateway.new_array(getattr(fs_package, "Options$Rename"), 0)
    fs_package.FileContext.getFileContext(commit.toUri(), conf).rename(pending, commit, no_overwrite)


def store_tables(spark: SparkSession, store: str, tables: Mapping[str, DataFrame], append: bool = False) -> dict[str, DataFrame]:
    """Replace (or add) ``tables`` in ``store`` as one change and return them as stored.

    With ``append`` the rows are added to the stored tables, whose files are not written again.
    The tables may read the store's current ones; those files stay, so running readers are not disturbed.
    """
    commits = _commits(spark, store)
    current = _entries(spark, store, commits)
    change = uuid.uuid4().hex
    written = {name: f"{store}/data/{change}/{name}" for name in tables}
    for name, df in tables.items():
        df.write.parquet(written[name])

    changed = {name: [*(current.get(name, []) if append else []), path] for name, path in written.items()}
    _commit(spark, store, commits, change, current | changed)
    return {name: _read(spark, entry) for name, entry in changed.items()}


@dataclass(frozen=True)
class Merge:
    """New rows for a table stored in buckets.

    ``bucket`` gives a row's bucket from its key, so rows with one key share a bucket; buckets are
    numbers or plain words, and NULL is one of its own. ``combine``
    gets the stored and the new rows of the touched buckets and returns what they hold from now on.
    """

    rows: DataFrame
    bucket: Column
    combine: Callable[[DataFrame], DataFrame]


def merge_tables(spark: SparkSession, store: str, merges: Mapping[str, Merge]) -> dict[str, tuple[DataFrame, DataFrame]]:
    """Merge new rows into bucketed tables of ``store`` as one change.

    Only buckets that get new rows are read and written. Returns the rows of these buckets before and
    after the change. Without new rows nothing is written, except tables that are not there yet.
    """
    commits = _commits(spark, store)
    current = _entries(spark, store, commits)
    change = uuid.uuid4().hex
    changed, before = {}, {}
    for name, merge in merges.items():
        entry = current.get(name) or {"schema": merge.rows.schema.jsonValue(), "buckets": {}}
        bucket = F.coalesce(merge.bucket.cast("string"), F.lit("none"))
        touched = {row[0] for row in merge.rows.select(bucket).distinct().collect()}
        before[name] = {"schema": entry["schema"], "buckets": {b: path for b, path in entry["buckets"].items() if b in touched}}
        if name in current and not touched:
            continue
        folder = f"{store}/data/{change}/{name}"
        rows = merge.combine(_read(spark, before[name]).unionByName(merge.rows)).withColumn("_bucket", bucket)
        # Rebalancing gives each bucket few files, and splits the large ones over several tasks.
        rows.hint("rebalance", "_bucket").write.partitionBy("_bucket").parquet(folder)
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
        found = [status.getPath().getName() for status in path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(path)]
        written = {f.removeprefix("_bucket="): f"{folder}/{f}" for f in found if f.startswith("_bucket=")}
        kept = {b: path for b, path in entry["buckets"].items() if b not in touched}
        changed[name] = {"schema": entry["schema"], "buckets": kept | written}
    if changed:
        _commit(spark, store, commits, change, current | changed)
    after = {name: {"schema": entry["schema"], "buckets": {b: path for b, path in changed[name]["buckets"].items() if f"/{change}/" in path}}
             if name in changed else entry for name, entry in before.items()}
    return {name: (_read(spark, before[name]), _read(spark, after[name])) for name in merges}


def store_run(spark: SparkSession, job: str, tables: Mapping[str, DataFrame], store: str | None = None) -> dict[str, DataFrame]:
    """Store the outputs of one run of ``job`` as one change: in ``store``, or in a fresh folder of the shared folder."""
    return store_tables(spark, store or run_folder(spark, job), tables)
