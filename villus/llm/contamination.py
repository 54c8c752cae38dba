"""Passages of benchmark items in documents, found as runs of 13 words.

The distinct windows of the benchmark are hashed and broadcast; every window
of every document probes them once, within the scan, and the words themselves
are compared where a hash is found.  Built-in functions do all of it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from villus.session import staged

WINDOW = 13
CONTAMINATED_SHARE = 20  # one hit word in this many contaminates a document
BROADCAST_WINDOWS = 300_000  # about 100 MB; a larger benchmark is probed in several blocks

BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words(text: Column) -> Column:
    """Words of ASCII letters, digits and characters beyond ASCII, with A-Z in lower case; none for null."""
    # lower() would change letters beyond ASCII too, but is faster where there are none.
    plain = F.octet_length(text) == F.char_length(text)
    folded = F.when(plain, F.lower(text)).otherwise(F.translate(text, CAPITALS, SMALL))
    return F.coalesce(F.array_remove(F.split(folded, BETWEEN_WORDS), ""), F.array().cast("array<string>"))


def _hash(words_: Column, start: Column, length: int) -> Column:
    return F.xxhash64(*(F.get(words_, start + i) for i in range(length)))


def benchmark_windows(benchmark: DataFrame) -> DataFrame:
    """Distinct windows of the items (columns item_id and text): length, hash, words and the items that have it.

    An item shorter than a window is one window; items without words have none.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), words(F.col("text")).alias("w"))
    length = F.least(F.size("w"), F.lit(WINDOW))
    windows = items.where(F.size("w") > 0).select(
        "item_id", "w", length.alias("length"), F.explode(F.sequence(F.lit(0), F.size("w") - length)).alias("start")
    )
    windows = windows.select("item_id", "length", F.slice("w", F.col("start") + 1, F.col("length")).alias("passage"))
    return windows.groupBy("length", "passage").agg(F.collect_set("item_id").alias("items"))


def find_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per row of docs (columns doc_id, text): n_words, n_hit, items and contaminated.

    A word inside any occurrence of a window of an item is hit; `items` are the
    ids of the items with occurring windows, sorted as strings.  Null, empty and
    wordless texts have no words and are clean, and so is everything when the
    benchmark is empty.  Repeated rows give repeated results.
    """
    windows = benchmark_windows(benchmark)
    sizes = {row["length"]: row["n"] for row in windows.groupBy("length").agg(F.count("*").alias("n")).collect()}
    lengths = sorted(sizes) or [WINDOW]  # 13 values at most
    passage = lambda start, kind: F.coalesce(
        *(F.when(kind == i, _hash(F.col("w"), start, n)) for i, n in enumerate(lengths))
    )
    keys = windows.select(
        F.coalesce(*(F.when(F.col("length") == n, _hash(F.col("passage"), F.lit(0), n)) for n in lengths)).alias("key"),
        "passage",
        "items",
    )
    blocks = 1 + sum(sizes.values()) // BROADCAST_WINDOWS

    # Place -1 stands for the text itself, so that texts without a hit stay.
    texts = docs.select("doc_id", F.monotonically_increasing_id().alias("row"), words(F.col("text")).alias("w"))
    places = texts.select("*", F.explode(F.sequence(F.lit(-1), F.size("w") * len(lengths) - 1)).alias("place"))
    start, kind = F.floor(F.col("place") / len(lengths)).cast("int"), F.col("place") % len(lengths)
    size = F.element_at(F.array(*map(F.lit, lengths)), kind + 1)
    places = places.select("*", start.alias("start"), F.when(F.col("place") >= 0, size).alias("length"))
    inside = (F.col("place") >= 0) & (F.col("start") + F.col("length") <= F.size("w"))
    places = places.withColumn("key", F.when(inside, passage(F.col("start"), kind)))
    verified = F.slice("w", F.col("start") + 1, F.size("passage")) == F.col("passage")
    # The words end here: grouping may sort its rows, which must not hold whole texts.
    hit = F.when(F.col("place") >= 0, F.struct("start", (F.col("start") + F.col("length")).alias("end"))).alias("hit")
    hits = reduce(
        DataFrame.unionAll,
        (
            places.join(F.broadcast(keys.where(F.pmod("key", F.lit(blocks)) == block)), "key", "left")
            .where((F.col("place") == -1) | (F.col("passage").isNotNull() & verified))
            .select("row", "doc_id", F.size("w").alias("n_words"), hit, "items")
            for block in range(blocks)
        ),
    )

    found = hits.groupBy("row").agg(
        F.first("doc_id").alias("doc_id"),
        F.max("n_words").cast("long").alias("n_words"),
        F.collect_set("hit").alias("hits"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"),
    )
    covered = F.aggregate(
        F.array_sort("hits"),
        F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda done, hit: F.struct(
            (done["n"] + F.greatest(F.lit(0), hit["end"] - F.greatest(done["end"], hit["start"]))).alias("n"),
            F.greatest(done["end"], hit["end"]).alias("end"),
        ),
    )["n"].cast("long")
    found = found.select("doc_id", "n_words", covered.alias("n_hit"), "items")
    contaminated = (F.col("n_hit") > 0) & (F.col("n_hit") * CONTAMINATED_SHARE >= F.col("n_words"))
    return found.withColumn("contaminated", contaminated)


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How far every document holds passages of the benchmark."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    found = find_contamination(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        "contaminated",
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the contaminated ones; rows that share an id go together, those without one by their text."""
    key = F.coalesce(F.col("doc_id").cast("string"), F.sha2("text", 256))
    found = find_contamination(docs.select(key.alias("doc_id"), "text"), spark.read.parquet(f"{folder}/benchmark.parquet"))
    # Staged, their number is known before the texts would be moved to join them.
    dropped = staged(found.where("contaminated").select(F.col("doc_id").alias("__dropped")).distinct(), "contaminated")
    return docs.join(dropped, key == dropped["__dropped"], "left_anti").select(docs.columns)
