"""Place documents on shards through a permutation-filled lookup table.

Each shard prefers the slots of a prime-sized table in its own order, derived from its name. The
shards take turns claiming the next free slot on their lists, so each gets an equal share, and
adding or removing a shard moves few documents. Placement is one hash and one lookup.
"""

from __future__ import annotations

import hashlib

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoal.session import run_folder
from shoal.tables import read_table

TABLE_SIZE = 65537


def fill_lookup_table(shards: list[str], size: int = TABLE_SIZE) -> np.ndarray:
    """The shard number of every slot. ``size`` is a prime above the number of shards."""
    if not shards or len(set(shards)) != len(shards):
        raise ValueError("shards need distinct names, and at least one")
    if size <= len(shards) or any(size % d == 0 for d in range(2, int(size**0.5) + 1)):
        raise ValueError("the table size must be a prime above the number of shards")
    orders = []
    for name in shards:
        digest = hashlib.sha256(name.encode()).digest()
        offset = int.from_bytes(digest[:8], "big") % size
        skip = int.from_bytes(digest[8:16], "big") % (size - 1) + 1
        orders.append((offset + skip * np.arange(size, dtype=np.int64)) % size)
    table = np.full(size, -1, dtype=np.int32)
    position = [0] * len(shards)
    filled = 0
    while filled < size:
        for shard, order in enumerate(orders):
            at = position[shard]
            while table[order[at]] >= 0:
                at += 1
            table[order[at]] = shard
            position[shard] = at + 1
            filled += 1
            if filled == size:
                break
    return table


def slot_of(key: Column, size: int = TABLE_SIZE) -> Column:
    """The table slot a document key falls on."""
    return F.pmod(F.xxhash64(key.cast("string")), F.lit(size)).cast("int")


def place(docs: DataFrame, shards: list[str], key_column: str = "doc_id", size: int = TABLE_SIZE) -> DataFrame:
    """``docs`` with a ``shard`` column holding the name of each document's shard.

    Equal keys always land on the same shard; a NULL key is placed like any other value. No row is
    dropped, repeated rows stay, and a column of ``docs`` named ``shard`` is replaced. The lookup
    table has ``size`` rows whatever the data, so it is broadcast.
    """
    table = fill_lookup_table(shards, size)
    lookup = docs.sparkSession.createDataFrame(
        [(slot, shards[shard]) for slot, shard in enumerate(table.tolist())], "shard_slot int, shard string")
    joined = docs.alias("doc").join(F.broadcast(lookup).alias("lookup"), slot_of(F.col(f"doc.`{key_column}`"), size) == F.col("lookup.shard_slot"))
    return joined.select(*[F.col(f"doc.`{c}`") for c in docs.columns if c != "shard"], "lookup.shard")


def write_shards(docs: DataFrame, shards: list[str], path: str, key_column: str = "doc_id") -> None:
    """Write ``docs`` below ``path``, one ``shard=<name>`` folder per shard.

    Rows are gathered by shard before writing; a shard larger than one task's share is split over
    several tasks and files.
    """
    place(docs, shards, key_column).hint("rebalance", "shard").write.partitionBy("shard").parquet(path)


def shard_documents(spark: SparkSession, root: str, n_shards: int = 16) -> DataFrame:
    """Write all documents to ``n_shards`` shards and list what each shard holds: ``doc_id, shard, n_bytes``."""
    path = run_folder(spark, "shards")
    write_shards(read_table(spark, root, "documents"), [f"shard-{i:05d}" for i in range(n_shards)], path)
    stored = spark.read.schema("doc_id long, text string, shard string").parquet(path)
    return stored.select("doc_id", "shard", F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"))
