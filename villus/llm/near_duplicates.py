"""Documents whose sets of word shingles nearly agree (Jaccard similarity), and their groups.

Shingles have one global order, rare ones first.  Two similar sets share some
of their first shingles, so only these are indexed, once for all documents
with the same first shingles and size.  Groups that meet in the index are
expanded and their members compared by their whole texts.

A first round compares each entry of the index with one other only, which
joins most copies.  The second takes every remaining pair that could still
connect two components, so that no connection is lost and large groups of
copies are never compared pair by pair.  A bitmap of each set bounds from below
how far two sets differ; pairs that it rules out are never made.  Where many
groups meet under one shingle, finer bitmaps tell them apart.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from villus.llm import texts
from villus.llm.components import connected_components
from villus.session import staged

WORDS = 4
PERCENT = 85
CORPUS_WORDS = 5  # a corpus drops copies that agree less closely than groups do
CORPUS_PERCENT = 80
SHARED = 3  # first shingles that a pair must share, for which as many more are indexed
LEVEL_BITS = 22  # size of the table that tells common shingles from rare ones
LOCALLY_COMMON = 2
TEXTS_AT_ONCE = 10_000
SHINGLES_AT_ONCE = 1 << 22
BITMAP_LONGS = 4
CROWD = 16  # groups under one shingle from which on they get finer bitmaps
FINER_LONGS = 16

# One for each word of a shingle.
FACTORS = np.array(
    [0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB, 0x8EBC6AF09C88C6E3, 0x589965CC75374CC3], np.uint64
)


def _not_blank() -> np.ndarray:
    table = np.ones(256, bool)
    table[[9, 10, 11, 12, 13, 32]] = False
    return table


def shingle_sets(column: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Sorted distinct hashes of the runs of `size` words of each text; of all its words if there are fewer."""
    blank = _not_blank()
    for first, last, data, starts in texts.blocks(column):
        found = texts.words(data, starts, blank)
        edges = np.searchsorted(found.text, np.arange(last - first + 1))
        values = np.zeros(max(0, len(found.hash) - size + 1), np.uint64)
        for i in range(size if len(values) else 0):
            values += found.hash[i : len(found.hash) - size + 1 + i] * FACTORS[i]
        values = texts.mix(values)
        for begin, end in zip(edges[:-1], edges[1:], strict=True):
            if end - begin >= size:
                yield np.unique(values[begin : end - size + 1])
            elif end > begin:
                yield texts.mix(np.sum(found.hash[begin:end] * FACTORS[: end - begin], keepdims=True) + np.uint64(end - begin))
            else:
                yield np.empty(0, np.uint64)


def _repeated(sets: list[np.ndarray]) -> pa.RecordBatch:
    """The shingles that LOCALLY_COMMON or more of the sets hold, and how many do."""
    values = np.concatenate([np.empty(0, np.uint64), *sets])
    values.sort()
    first = np.flatnonzero(np.diff(values, prepend=~values[:1]))
    counts = np.diff(first, append=len(values))
    often = counts >= LOCALLY_COMMON
    return pa.record_batch({"shingle": values[first[often]].view(np.int64), "n": counts[often]})


def _common(words: int):
    """Shingles that several different texts of some thousand share, and how many do.

    Only the sets are held meanwhile, and fewer texts' where these are long.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sets, rows, size = {}, 0, 0
        for batch in batches:
            for values in shingle_sets(batch.column("text"), words):
                if sets.setdefault((len(values), np.sum(texts.mix(values))), values) is values:  # copies count once
                    size += len(values)
                rows += 1
                if rows >= TEXTS_AT_ONCE or size >= SHINGLES_AT_ONCE:
                    yield _repeated(list(sets.values()))
                    sets, rows, size = {}, 0, 0
        yield _repeated(list(sets.values()))

    return run


def common_levels(docs: DataFrame, words: int) -> np.ndarray:
    """A table of 2**LEVEL_BITS levels that puts common shingles behind rare ones.

    It sets the order only: any order finds the same pairs, this one with less work.
    """
    counts = docs.select("text").mapInArrow(_common(words), "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    bucket = F.col("shingle").bitwiseAND(F.lit((1 << LEVEL_BITS) - 1)).cast("int").alias("bucket")
    levels = counts.groupBy(bucket).agg(F.ceil(F.log2(F.max("n"))).alias("level"))
    byte = F.expr("shiftleft(level, (bucket & 7) * 8)")  # eight levels reach the driver in one number
    packed = levels.groupBy(F.shiftright("bucket", 3).alias("part")).agg(F.bit_or(byte).alias("levels")).toArrow()
    table = np.zeros((1 << LEVEL_BITS) // 8, "<i8")
    table[packed["part"].to_numpy()] = packed["levels"].to_numpy()
    return table.view(np.uint8)


def _least_overlap(size: int, percent: int) -> int:
    return -(-percent * size // 100)


def _bitmap(values: np.ndarray, longs: int) -> np.ndarray:
    """64 * `longs` bits, each of which tells whether an odd number of shingles falls on it."""
    odd = np.bincount((values >> np.uint64(40)).astype(np.int64) % (64 * longs), minlength=64 * longs) & 1
    return np.packbits(odd.astype(bool)).view(np.int64)


def _finer_bitmaps(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_bitmap(values, FINER_LONGS) for values in shingle_sets(batch.column("text"), words)]
            yield pa.record_batch({"a": batch.column("id"), "finer": pa.array(found, pa.list_(pa.int64()))})

    return run


def _describe(levels, words: int, percent: int):
    """Size, signature, first shingles and bitmap of each text's set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = levels.value
        for batch in batches:
            sizes, sums, firsts, bitmaps = [], [], [], []
            for values in shingle_sets(batch.column("text"), words):
                n = len(values)
                length = min(n, n - _least_overlap(n, percent) + SHARED)
                order = np.lexsort((values, table[(values & np.uint64((1 << LEVEL_BITS) - 1)).astype(np.int64)]))
                sizes.append(n)
                sums.append((np.sum(texts.mix(values)), np.bitwise_xor.reduce(texts.mix(values + np.uint64(1)), initial=np.uint64(0))))
                firsts.append(values[order[:length]].view(np.int64))
                bitmaps.append(_bitmap(values, BITMAP_LONGS))
            pairs = np.array(sums, np.uint64).reshape(-1, 2).view(np.int64)
            yield pa.record_batch(
                {
                    "id": batch.column("id"),
                    "n": pa.array(sizes, pa.int32()),
                    "sum": pairs[:, 0].copy(),
                    "xor": pairs[:, 1].copy(),
                    "first": pa.array(firsts, pa.list_(pa.int64())),
                    "bitmap": pa.array(bitmaps, pa.list_(pa.int64())),
                }
            )

    return run


def _similar(words: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = []
            for one, other in zip(*(shingle_sets(batch.column(f"text_{side}"), words) for side in "ab"), strict=True):
                shared = len(np.intersect1d(one, other, assume_unique=True))
                kept.append(bool(shared) and 100 * shared >= percent * (len(one) + len(other) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(kept, pa.bool_()))

    return run


def _verify(pairs: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose whole texts are similar."""
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    docs = docs.join(wanted, "id", "left_semi")  # only these texts are moved
    own = [docs.select(F.col("id").alias(side), F.col("text").alias(f"text_{side}")) for side in "ab"]
    pairs = pairs.join(own[0], "a").join(own[1], "b").select("a", "b", "text_a", "text_b")
    return pairs.mapInArrow(_similar(words, percent), "a long, b long")


def _may_match(percent: int) -> Column:
    """Whether sets of n and m shingles with bitmap and bitmap_b can be similar.

    Each shingle that only one set has changes one bit, so the sets differ in as
    many shingles as the bitmaps in bits, at least.  A finer bitmap may follow the
    first one; it counts where both sets have it.
    """
    close = (F.col("n") * 100 >= F.col("m") * percent) & (F.col("m") * 100 >= F.col("n") * percent)
    bits = [F.bit_count(F.get("bitmap", F.lit(i)).bitwiseXOR(F.get("bitmap_b", F.lit(i)))) for i in range(BITMAP_LONGS + FINER_LONGS)]
    for part in (bits[:BITMAP_LONGS], bits[BITMAP_LONGS:]):
        few = reduce(Column.__add__, part) * (100 + percent) <= (F.col("n") + F.col("m")) * (100 - percent)
        close &= F.coalesce(few, F.lit(True))
    return close


def _shares_enough(percent: int) -> Column:
    """Whether the first shingles that sets of n and m shingles share are as many as similar sets must."""
    return F.col("shared") >= F.least(F.lit(SHARED), F.ceil(F.greatest("n", "m") * percent / 100))


def _open_pairs(index: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Pairs of groups that share first shingles and do not wholly belong to one component.

    Each bucket of the index mostly holds one component; only the groups outside
    of it look for partners.
    """
    rows = index.join(groups, "a")
    whole = F.col("low") == F.col("high")
    main = rows.where(whole).groupBy("shingle", "low").agg(F.count("*").alias("rows"))
    main = main.groupBy("shingle").agg(F.max_by("low", F.struct("rows", "low")).alias("main"))
    rows = rows.join(main, "shingle", "left").withColumn("inside", F.coalesce(whole & (F.col("low") == F.col("main")), F.lit(False)))
    rows = rows.drop("main")
    other_names = {"a": "b", "n": "m", "bitmap": "bitmap_b", "low": "low_b", "high": "high_b", "inside": "inside_b", "sets": "sets_b"}
    others = rows.select("shingle", *(F.col(name).alias(other) for name, other in other_names.items()))
    apart = (F.least("low", "low_b") != F.greatest("high", "high_b")) & (F.col("inside_b") | (F.col("a") < F.col("b")))
    possible = _may_match(percent) | (F.greatest("sets", "sets_b") > 1)  # the bitmap is that of a group's first set
    met = rows.where(~F.col("inside")).join(others, "shingle").where(apart & (F.col("a") != F.col("b")) & possible)
    # Each bucket they share gives a pair once, in either order.
    met = met.groupBy(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).agg(
        F.count("*").alias("shared"), F.min(F.least("n", "m")).alias("n"), F.max(F.greatest("n", "m")).alias("m")
    )
    return met.where(_shares_enough(percent)).select("a", "b")


def group_near_duplicates(docs: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """One row per row of docs (columns id: long, and text): id, n_shingles and component.

    Texts are similar if their sets of runs of `words` words (five at most) have
    `percent` % of their union in common.
    The component is the smallest id that can be reached over links between
    similar texts.  Texts without words, null ones too, have no shingles and link
    with nothing.  Rows that share an id are one document; a row without an id
    links with nothing and has no component.
    """
    spark = texts.small_batches(docs).sparkSession
    levels = spark.sparkContext.broadcast(common_levels(docs, words))
    columns = "id long, n int, sum long, xor long, first array<long>, bitmap array<long>"
    described = docs.select("id", "text").mapInArrow(_describe(levels, words, percent), columns)
    described = staged(described, "shingle-sets")

    # Equal sets count once; then those with the same size and first shingles form a group.
    filled = described.where("n > 0 and id is not null")
    sets = filled.groupBy("n", "sum", "xor", "bitmap").agg(F.min("id").alias("node"), F.min_by("first", "id").alias("first"))
    same = Window.partitionBy("n", F.xxhash64("first"))
    sets = staged(sets.select("*", F.min("node").over(same).alias("a")), "distinct-sets")
    members = sets.select("a", "node", "n", "bitmap")
    leaders = members.where("a = node").drop("node")

    heads = sets.where("node = a").select("a", "n", F.explode("first").alias("shingle"))
    bucket = Window.partitionBy("shingle")
    index = heads.select("*", F.count("*").over(bucket).alias("rows"), F.min("a").over(bucket).alias("pivot"))
    index = index.where("rows > 1").select("a", "n", "shingle", "pivot", (F.col("rows") > CROWD).alias("crowded"))
    index = staged(index, "shingle-index")

    stars = index.where("a <> pivot").groupBy(F.col("pivot").alias("a"), F.col("a").alias("b")).agg(F.count("*").alias("shared"))
    partners = leaders.select(F.col("a").alias("b"), F.col("n").alias("m"), F.col("bitmap").alias("bitmap_b"))
    stars = stars.join(leaders, "a").join(partners, "b").where(_shares_enough(percent) & _may_match(percent)).select("a", "b")
    tried = staged(stars.union(members.where("a <> node").select("a", "node")).distinct(), "first-pairs")
    links = staged(_verify(tried, docs, words, percent), "first-links")
    found = connected_components(links)

    placed = members.join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))
    groups = placed.groupBy("a").agg(
        F.min("component").alias("low"),
        F.max("component").alias("high"),
        F.count("*").alias("sets"),
        F.min_by("bitmap", "node").alias("bitmap"),
    )
    crowd = staged(index.where("crowded").select(F.col("a").alias("id")).distinct(), "crowded-groups")
    finer = docs.select("id", "text").join(crowd, "id", "left_semi").mapInArrow(_finer_bitmaps(words), "a long, finer array<long>")
    groups = groups.join(staged(finer.distinct(), "finer-bitmaps"), "a", "left")
    groups = groups.withColumn("bitmap", F.concat("bitmap", F.coalesce("finer", F.array().cast("array<long>")))).drop("finer")
    pairs = _open_pairs(index.drop("crowded"), groups, percent).union(groups.where("low <> high").select("a", F.col("a").alias("b")))
    names = {"a": "b", "node": "node_b", "n": "m", "bitmap": "bitmap_b", "component": "component_b"}
    others = placed.select(*(F.col(name).alias(other) for name, other in names.items()))
    pairs = pairs.join(placed, "a").join(others, "b").where((F.col("component") != F.col("component_b")) & _may_match(percent))
    pairs = pairs.select(F.least("node", "node_b").alias("a"), F.greatest("node", "node_b").alias("b")).distinct()
    pairs = staged(pairs.join(tried, ["a", "b"], "left_anti"), "other-pairs")  # of known size, so that few pairs move few texts
    more = staged(_verify(pairs, docs, words, percent), "other-links")
    if not more.isEmpty():
        found = connected_components(found.select(F.col("node").alias("a"), F.col("component").alias("b")).union(more))

    # Every row finds its set, every set its component.
    homes = sets.select("n", "sum", "xor", "node").join(found, "node", "left")
    homes = homes.select("n", "sum", "xor", F.coalesce("component", "node").alias("component"))
    rows = described.select("id", "n", "sum", "xor")
    own = F.when(F.col("id").isNull(), None).when(F.col("n") == 0, F.col("id")).otherwise(F.col("component"))
    return rows.join(homes, ["n", "sum", "xor"], "left").select("id", F.col("n").cast("long").alias("n_shingles"), own.alias("component"))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates of every document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select(F.col("doc_id").alias("id"), "text")
    return group_near_duplicates(docs).select(F.col("id").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates, that with the smallest id; rows without an id stay."""
    groups = group_near_duplicates(docs.select(F.col("doc_id").alias("id"), "text"), CORPUS_WORDS, CORPUS_PERCENT)
    copies = groups.where("id <> component").select(F.col("id").alias("copy")).distinct()
    return docs.join(copies, docs["doc_id"] == copies["copy"], "left_anti").select(docs.columns)
