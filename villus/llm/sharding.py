"""Shards of near-equal size from sampled splitters.

Rows are ordered by a hash of their text, so that equal texts are neighbours.
A sample in which every byte counts alike gives splitters of ranges far smaller
than a shard; ranges that still hold too much (a text with many copies) are
subdivided.  The ranges, whose exact sizes are then known, fill the shards.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from villus.llm import texts

SHARDS = 40
RANGES_PER_SHARD = 64
SAMPLES_PER_RANGE = 20
RANGE_BYTES = 1 << 28  # larger inputs get more ranges, none much above this
ROW_BYTES = 16  # what a row takes beside its text


def _between(splitters: np.ndarray):
    @F.pandas_udf("int")
    def range_of(keys: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(splitters, keys.to_numpy(np.int64), "right").astype(np.int32))

    return range_of


def _splitters(sized: DataFrame, total: int, ranges: int) -> np.ndarray:
    """Quantiles of the keys, drawn so that a row's chance grows with its size."""
    step = max(1, total // (ranges * SAMPLES_PER_RANGE))
    draw = F.pmod(F.xxhash64("key", "doc_id", F.lit("sample")), F.lit(step))  # the same rows in every run
    sample = sized.where(draw < F.col("size")).select("key", F.greatest(F.lit(1.0), F.col("size") / step).alias("weight"))
    sample = sample.groupBy("key").agg(F.sum("weight").alias("weight")).toPandas().sort_values("key")
    reached = np.cumsum(sample["weight"].to_numpy())
    if not len(reached):
        return np.empty(0, np.int64)
    wanted = np.arange(1, ranges) * reached[-1] / ranges
    return np.unique(sample["key"].to_numpy(np.int64)[np.searchsorted(reached, wanted)])


def pack(pieces: pd.DataFrame, shards: int) -> pd.DataFrame:
    """Give each piece (bytes, rows) a shard, the largest first to the emptiest, and the first slot of its rows."""
    pieces = pieces.sort_values(["bytes", "range", "part"], ascending=[False, True, True]).reset_index(drop=True)
    heap, used, shard_of, first = [(0, s) for s in range(shards)], [0] * shards, [], []
    for size, rows in zip(pieces["bytes"].tolist(), pieces["rows"].tolist(), strict=True):
        filled, shard = heap[0]
        heapq.heapreplace(heap, (filled + size, shard))
        shard_of.append(shard)
        first.append(used[shard])
        used[shard] += rows
    return pieces.assign(shard=np.array(shard_of, np.int32), first_slot=np.array(first, np.int64))


def assign_shards(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Add size, text_crc32, shard and slot to docs (columns doc_id and text, and any others).

    Shards hold near-equal bytes; slots count from 0 in each without gaps.
    Equal texts share a shard unless their copies would fill a good part of it.
    Null texts count as empty.  Repeated rows get slots of their own.  Columns
    named like the new ones are replaced.

    The driver sees a sample of about 20 keys for each range and the sizes of
    the ranges, whose number follows the bytes, one for each 256 MB at most.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    sized = docs.drop("size", "text_crc32", "shard", "slot").select(
        "*",
        (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("__key"),
    )
    keys = sized.select("doc_id", "size", F.col("__key").alias("key"))
    total = keys.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    ranges = max(shards * RANGES_PER_SHARD, total // RANGE_BYTES)
    range_of = _between(_splitters(keys, total, ranges))

    # A range is overfull if a text's copies alone exceed it several times: they are dealt out by id.
    much = 8 * total // ranges + 1
    heavy = keys.groupBy("key").agg(F.sum("size").alias("bytes")).where(F.col("bytes") > much).toPandas()
    whole = total // (2 * shards)  # copies up to half a shard stay together
    parts = {int(k): -(-int(b) // max(1, much)) if b > whole else 1 for k, b in heavy.itertuples(index=False)}

    placed = sized.withColumn("__range", range_of("__key")).withColumn("__part", _part(parts))
    pieces = placed.groupBy("__range", "__part").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows")).toPandas()
    packed = pack(pieces.rename(columns={"__range": "range", "__part": "part"}), shards)
    spark = docs.sparkSession
    homes = spark.createDataFrame(
        packed[["range", "part", "shard", "first_slot"]], "__range int, __part int, shard int, __first long"
    )
    within = Window.partitionBy("__range", "__part").orderBy("__key", "doc_id")
    order = placed.select("*", F.row_number().over(within).alias("__n"))
    found = order.join(F.broadcast(homes), ["__range", "__part"])
    return found.withColumn("slot", F.col("__first") + F.col("__n") - 1).select(*sized.drop("__key").columns, "shard", "slot")


def _part(parts: dict[int, int]) -> Column:
    """0 for most rows; copies of a heavy text make parts of their own, from 1."""
    if not parts:
        return F.lit(0)
    counts = F.create_map(*(F.lit(x) for pair in parts.items() for x in pair))
    first = F.create_map(*(F.lit(x) for pair in zip(parts, np.cumsum([1, *parts.values()]).tolist(), strict=False) for x in pair))
    own = first[F.col("__key")] + F.pmod(F.xxhash64("doc_id"), counts[F.col("__key")])
    return F.coalesce(own, F.lit(0)).cast("int")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document, 40 shards of near-equal bytes."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return assign_shards(docs).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def shard_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with their shard and slot; other columns are unchanged."""
    return texts.take_back(assign_shards(texts.set_aside(docs, "doc_id", "text")), docs.columns, "shard", "slot")
