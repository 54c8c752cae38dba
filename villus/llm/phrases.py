"""Phrases whose words occur together far more often than apart, by dynamic itemset counting.

The texts are dealt into shards that are scanned in turn, round and round.
Single words are counted from the first shard on.  A longer phrase joins as soon
as both phrases that are one word shorter have reached the threshold, and is
counted for one full round from there, so its count is exact although lengths
overlap in time and most long phrases are never counted.

Which phrases have reached it is kept in a table of fixed size by their hash.
Phrases that share a place there may join early, which costs time only.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from villus.llm import texts
from villus.session import staged

LONGEST = 3
LEAST = 10  # occurrences of a phrase
HELD_PERCENT = 50  # a phrase goes if a longer one covers this share of it
PHRASES_PER_LANGUAGE = 2000
SHARDS = 2
PLACE_BITS = 24
MARK_BITS = 26  # of a finer table of frequent phrases, one bit each
KEY_BITS = 44  # of a phrase while it is counted: the start of its hash, then its number of words in two bits
NEVER = 255
SCORE_UNIT = 1_000_000
CHUNK_BYTES = 1 << 20
TEXTS_AT_ONCE = 4000
UNKNOWN = "und"

# Which phrases of n words count, given where they start and the keys of all phrases.
Wanted = Callable[[int, np.ndarray, list[np.ndarray]], np.ndarray]

BREAKS = np.zeros(256, bool)
BREAKS[np.frombuffer(b".,;:!?\n\x0b\x0c\r", np.uint8)] = True
WORD_BYTES = ~BREAKS
WORD_BYTES[[9, 32]] = False


def _word_chunks(data: np.ndarray) -> Iterator[tuple[np.ndarray, int]]:
    """The text in parts of about CHUNK_BYTES that end between words.

    A part starts with the last words of the one before, as many as a phrase
    needs; their number comes with it.
    """
    begin, carried = 0, 0
    while begin < len(data):
        end = begin + CHUNK_BYTES
        while end < len(data) and WORD_BYTES[data[end]]:
            end += 1
        end = min(end, len(data))
        yield data[begin:end], carried
        if end == len(data):
            return
        inside = WORD_BYTES[data[begin:end]]
        starts = begin + np.flatnonzero(inside & ~np.append(False, inside[:-1]))
        carried = min(LONGEST - 1, len(starts))
        begin = int(starts[-carried]) if carried else end


def _keys(hashes: np.ndarray, language: np.uint64) -> list[np.ndarray]:
    """For phrases of one word, two and so on that start at each word: their 64-bit hash."""
    keys, total = [], np.full(len(hashes), language)
    for n in range(LONGEST):
        total = total[: len(hashes) - n] * texts.BASE + hashes[n:]
        keys.append(texts.mix(total))
    return keys


def _places(keys: np.ndarray) -> np.ndarray:
    """Where hashes stand in the table of phrases that have reached the threshold."""
    return (keys >> np.uint64(64 - PLACE_BITS)).astype(np.int64)


def _phrases(data: np.ndarray, carried: int, language: np.uint64, wanted: Wanted, spelled: bool) -> Iterator[dict]:
    """The phrases of `data` that `wanted` picks, each once: key and n, or words, phrase and n."""
    found = texts.words(data, np.array([0, len(data)]), WORD_BYTES)
    count = len(found.start)
    if not count:
        return
    piece = np.cumsum(BREAKS[data])[found.start]
    hashes = _keys(found.hash, language)
    if spelled:
        kept = texts.ascii_lower_table()[data[WORD_BYTES[data]]]
        offsets = np.append(0, np.cumsum(found.end - found.start)).astype(np.int32)
        words = pa.Array.from_buffers(pa.string(), count, [None, pa.py_buffer(offsets), pa.py_buffer(kept)])
    for n in range(1, LONGEST + 1):
        at = np.arange(max(0, carried - n + 1), count - n + 1)
        at = at[piece[at] == piece[at + n - 1]]
        at = at[wanted(n, at, hashes)]
        if not len(at):
            continue
        if spelled:
            parts = [words.take(pa.array(at + i)) for i in range(n)]
            counted = (pc.binary_join_element_wise(*parts, " ") if n > 1 else parts[0]).value_counts()
            yield {"words": np.full(len(counted), n, np.int8), "phrase": counted.field("values"), "n": counted.field("counts")}
        else:
            keys, counts = np.unique(hashes[n - 1][at] >> np.uint64(66 - KEY_BITS), return_counts=True)
            yield {"key": (keys << np.uint64(2) | np.uint64(n)).view(np.int64), "n": counts}


def _scan(wanted: Wanted, spelled: bool):
    """Count the phrases that `wanted` picks; if they are spelled, a row without a phrase counts all words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in texts.gathered(batches, TEXTS_AT_ONCE):
            rows = pa.Table.from_batches(part)
            for language in rows.column("lang").unique().to_pylist():
                own = rows.filter(pc.equal(rows.column("lang"), language)).column("text")
                data = np.frombuffer("\n".join(own.to_pylist()).encode(), np.uint8)
                key = np.uint64(reduce(lambda h, byte: (h * 1_000_003 + byte) % 2**64, language.encode(), 1))
                if spelled:
                    inside = WORD_BYTES[data]
                    size = np.count_nonzero(inside) - np.count_nonzero(inside[1:] & inside[:-1])
                    yield pa.record_batch({"lang": [language], "words": pa.array([0], pa.int8()), "phrase": pa.nulls(1, pa.string()), "n": [size]})
                for chunk, carried in _word_chunks(data):
                    for columns in _phrases(chunk, carried, key, wanted, spelled):
                        yield pa.record_batch({"lang": pa.repeat(language, len(columns["n"])), **columns} if spelled else columns)

    return run


def _in_turn(reached, step: int, shards: int) -> Wanted:
    """Phrases whose round is going on: it starts when both shorter phrases in them have reached the threshold."""

    def wanted(n: int, at: np.ndarray, hashes: list[np.ndarray]) -> np.ndarray:
        begun = np.zeros(len(at), np.int64)
        if n > 1:
            shorter = reached.value[_places(hashes[n - 2])].astype(np.int64)
            begun = np.maximum(shorter[at], shorter[at + 1]) + 1
        return (begun <= step) & (step < begun + shards)

    return wanted


def _marked(table) -> Wanted:
    """Phrases at a place whose bit is set."""

    def wanted(n: int, at: np.ndarray, hashes: list[np.ndarray]) -> np.ndarray:
        place = (hashes[n - 1][at] >> np.uint64(64 - MARK_BITS)).astype(np.int64)
        return (table.value[place >> 3] >> (place & 7).astype(np.uint8) & 1).astype(bool)

    return wanted


class Counted(NamedTuple):
    phrases: DataFrame  # lang, phrase, words and n; a written table
    sizes: DataFrame  # lang and how many words it has


def count_phrases(docs: DataFrame, least: int = LEAST, shards: int = SHARDS) -> Counted:
    """Every word and phrase that occurs `least` times in the texts of its language, and how often.

    docs has columns lang and text, without nulls.  The rounds count phrases by
    their hash; a phrase reaches `least` within one shard or, at the latest, when
    the rounds of its length are over.  A last scan spells the frequent ones and
    counts them exactly, so the text of rare ones, by far the most, never moves.
    """
    spark = texts.small_batches(docs).sparkSession
    shard = F.pmod(F.monotonically_increasing_id(), F.lit(shards)).cast("int").alias("shard")
    docs = staged(docs.select("lang", "text", shard), "phrase-shards", "shard")
    reached, counted = np.full(1 << PLACE_BITS, NEVER, np.uint8), []
    frequent = np.zeros((1 << MARK_BITS) // 8, np.uint8)

    def places(sums: DataFrame, bits: int) -> np.ndarray:
        """A bit for each of 2**bits places, set where a frequent phrase stands; eight to a byte."""
        bit = F.expr(f"shiftleft(1L, cast(shiftright(key, {KEY_BITS - bits}) & 63 as int))")
        part = F.shiftright("key", KEY_BITS - bits + 6).alias("part")
        rows = sums.where(F.col("n") >= least).groupBy(part).agg(F.bit_or(bit).alias("bits")).toArrow()
        table = np.zeros((1 << bits) // 64, "<i8")
        table[rows["part"].to_numpy()] = rows["bits"].to_numpy()
        return table.view(np.uint8)

    words = F.col("key").bitwiseAND(F.lit(3))

    for step in range(LONGEST * shards):
        scan = docs.where(F.col("shard") == step % shards).select("lang", "text")
        table = spark.sparkContext.broadcast(reached)
        found = scan.mapInArrow(_scan(_in_turn(table, step, shards), False), "key long, n long")
        found = staged(found.groupBy("key").agg(F.sum("n").alias("n")), "phrase-counts")
        table.destroy()  # each step has its own
        counted.append(found)
        fresh = places(found.where(words < LONGEST), PLACE_BITS)
        length, rest = divmod(step + 1, shards)
        if rest == 0:  # all phrases of this length have had their round
            whole = reduce(DataFrame.union, counted).where(words == length)
            whole = staged(whole.groupBy("key").agg(F.sum("n").alias("n")).where(F.col("n") >= least), "frequent-phrases")
            frequent |= places(whole, MARK_BITS)
            fresh |= places(whole, PLACE_BITS)
        fresh = np.unpackbits(fresh, bitorder="little").astype(bool)
        reached = np.where(fresh & (reached == NEVER), np.uint8(step), reached)

    marked = _marked(spark.sparkContext.broadcast(frequent))
    phrases = docs.select("lang", "text").mapInArrow(_scan(marked, True), "lang string, words byte, phrase string, n long")
    phrases = phrases.groupBy("lang", "phrase", "words").agg(F.sum("n").alias("n")).where((F.col("n") >= least) | (F.col("words") == 0))
    phrases = staged(phrases, "phrases")
    return Counted(phrases.where("words > 0"), phrases.where("words = 0").select("lang", F.col("n").alias("size")))


def _join(words: str, first: Column | int, count: Column | int) -> Column:
    return F.array_join(F.slice(words, first, count), " ")


def mine_phrases(
    docs: DataFrame, least: int = LEAST, held_percent: int = HELD_PERCENT, top: int = PHRASES_PER_LANGUAGE, shards: int = SHARDS
) -> DataFrame:
    """The phrases of two or three words that stick together most, for each language of docs (columns lang and text).

    Words are runs without blanks, A-Z in lower case; no phrase reaches across
    `.,;:!?` or a line end.  With a occurrences of a phrase, l of its first part
    and r of the rest, its score is a million times a * a / (l * r), cut where
    that is least.  A phrase goes if a longer one, itself frequent, covers
    `held_percent` of its occurrences.  Columns: lang, rank (from 1), phrase, a,
    l, r, n (words of the language) and score; the `top` best of each language.

    A null language counts as `und`, a null text as empty; ties go to the more
    frequent phrase, then to the smaller by bytes.  Other columns are ignored.
    """
    docs = docs.select(F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    counted = count_phrases(docs, least, shards)
    frequent = counted.phrases

    split = F.split("phrase", " ")
    found = frequent.where("words > 1").select("lang", "phrase", F.col("n").alias("a"), F.col("words").cast("int"), split.alias("parts"))
    cuts = found.select("*", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
    cuts = cuts.select(
        "lang", "phrase", "a", "words", "k", _join("parts", 1, F.col("k")).alias("left"), _join("parts", F.col("k") + 1, F.col("words")).alias("right")
    )
    parts = [frequent.select("lang", F.col("phrase").alias(side), F.col("n").alias(name)) for side, name in (("left", "l"), ("right", "r"))]
    cuts = cuts.join(parts[0], ["lang", "left"]).join(parts[1], ["lang", "right"])
    wide = {c: f"CAST({c} AS DECIMAL(16,0))" for c in "alr"}  # a million a * a fits into 38 digits
    score = F.expr(f"CAST({SCORE_UNIT} AS DECIMAL(7,0)) * ({wide['a']} * {wide['a']}) div ({wide['l']} * {wide['r']})").alias("score")
    cuts = cuts.select("lang", "phrase", "a", "words", F.struct(score, "k", "l", "r").alias("cut"))
    scored = cuts.groupBy("lang", "phrase", "a", "words").agg(F.min("cut").alias("cut"))

    # All runs of words inside each phrase, with the count of the most frequent phrase around them.
    inner = found.where("words > 2").select("lang", "parts", "words", "a", F.explode(F.sequence(F.lit(2), F.col("words") - 1)).alias("size"))
    inner = inner.select("*", F.explode(F.sequence(F.lit(1), F.col("words") - F.col("size") + 1)).alias("first"))
    inner = inner.select("lang", _join("parts", F.col("first"), F.col("size")).alias("phrase"), "a")
    around = inner.groupBy("lang", "phrase").agg(F.max("a").alias("around"))
    free = scored.join(around, ["lang", "phrase"], "left").where(F.coalesce(F.col("around") * 100 < F.col("a") * held_percent, F.lit(True)))

    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = free.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    return ranked.join(counted.sizes, "lang").select(
        "lang", F.col("rank").cast("long"), "phrase", "a", "cut.l", "cut.r", F.col("size").alias("n"), "cut.score"
    )


def document_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 most telling phrases of each language of the documents."""
    return mine_phrases(spark.read.parquet(f"{folder}/documents.parquet"))
