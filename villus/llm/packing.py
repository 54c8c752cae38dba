"""Documents packed into training sequences of a fixed number of tokens.

Only how many pieces of each length there are matters for a packing, so the plan
is made on that list, which is never longer than a sequence.  Bin after bin, the
longest piece left is completed to the fullest sum that the other lengths allow
(minimum bin slack); a bitset of all reachable sums finds it.  A combination is
used as often as the pieces allow before the next is sought.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from villus.llm import texts, tokens
from villus.session import staged

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 0
BLOCK_BYTES = 1 << 21
PIECES = "id long, piece int, start long, length int, ids array<int>, part int, number long"
PLACES = "length int, first long, last long, uses int, sequence long, begin int"


class Combination(NamedTuple):
    uses: dict[int, int]  # pieces of each length in one sequence
    copies: int  # how many sequences are filled so


def fullest(counts: dict[int, int], limit: int) -> dict[int, int]:
    """The pieces that fill a sequence best together with one of the greatest length.

    `counts` has the greatest length first.  Of equally full combinations that
    with longer pieces is taken, which leaves the short ones for later gaps.
    """
    longest = next(iter(counts))
    reached, target = 1 << longest, 1 << limit
    within = (target << 1) - 1
    steps = []
    for length, count in counts.items():
        if reached & target:
            break
        left = min(count - (length == longest), (limit - longest) // length)
        share = 1
        while left > 0:  # 1, 2, 4, ... pieces at once make every number of them
            share = min(share, left)
            steps.append((length, share, reached))
            reached |= (reached << length * share) & within
            left, share = left - share, 2 * share
    total = reached.bit_length() - 1
    uses = {longest: 1}
    for length, share, before in reversed(steps):
        if not before >> total & 1:
            uses[length] = uses.get(length, 0) + share
            total -= length * share
    return uses


def plan_sequences(counts: dict[int, int], limit: int) -> Iterator[Combination]:
    """Combinations that use up all pieces, given how many there are of each length."""
    counts = {length: counts[length] for length in sorted(counts, reverse=True)}
    while counts:
        uses = fullest(counts, limit)
        copies = min(counts[length] // n for length, n in uses.items())
        for length, n in uses.items():
            counts[length] -= n * copies
            if not counts[length]:
                del counts[length]
        yield Combination(uses, copies)


def places(plan: Iterator[Combination]) -> list[tuple[int, int, int, int, int, int]]:
    """Where the pieces of each length go, numbered from 0: rows of PLACES."""
    rows, used, sequence = [], {}, 0
    for uses, copies in plan:
        begin = 0
        for length, n in uses.items():
            first = used.get(length, 0)
            used[length] = first + n * copies
            rows.append((length, first, used[length] - 1, n, sequence, begin))
            begin += n * length
        sequence += copies
    return rows


def _pieces(tokenizer: str, limit: int):
    """Token ids of each text, cut where they exceed a sequence; pieces of one length are numbered within the task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of = tokens.byte_level_ids(tokenizer, lower=True)
        seen, part = np.zeros(limit + 1, np.int64), TaskContext.get().partitionId()
        for batch in batches:
            for first, last, data, starts in texts.blocks(batch.column("text"), BLOCK_BYTES):
                chunks = tokens.words_without_case(data, starts)
                ids, lengths = tokens.gather(*ids_of(chunks.distinct), chunks.code)
                sizes = np.bincount(chunks.text, lengths, last - first).astype(np.int64)
                ids = np.insert(ids, np.cumsum(sizes), END_OF_DOCUMENT)
                sizes += 1
                cuts = -(-sizes // limit)
                owner = np.repeat(np.arange(last - first), cuts)
                piece = np.arange(len(owner)) - np.repeat(np.cumsum(cuts) - cuts, cuts)
                length = np.minimum(limit, sizes[owner] - piece * limit)
                order = np.argsort(length, kind="stable")
                counts = np.bincount(length, minlength=limit + 1)
                number = np.empty(len(length), np.int64)
                number[order] = np.arange(len(length)) - np.repeat(np.cumsum(counts) - counts, counts)
                number += seen[length]
                seen += counts
                offsets = np.concatenate([[0], np.cumsum(length)]).astype(np.int32)
                yield pa.record_batch(
                    {
                        "id": batch.column("id").slice(first, last - first).take(pa.array(owner)),
                        "piece": piece.astype(np.int32),
                        "start": piece * limit,
                        "length": length.astype(np.int32),
                        "ids": pa.ListArray.from_arrays(offsets, ids.astype(np.int32)),
                        "part": np.full(len(length), part, np.int32),
                        "number": number,
                    }
                )

    return run


def token_pieces(docs: DataFrame, tokenizer: str, limit: int = SEQUENCE_TOKENS) -> DataFrame:
    """The token ids of docs (columns id: long, and text), each with an id 0 behind them, cut every `limit` tokens.

    A null or empty text is that 0 alone.  One row per piece: id, piece (from 0),
    start (tokens of the document before it), length and ids, and for placing
    it the task that made it and its number among those of one length there.
    """
    return texts.small_batches(docs).select("id", "text").mapInArrow(_pieces(tokenizer, limit), PIECES)


def place_pieces(pieces: DataFrame, limit: int = SEQUENCE_TOKENS) -> DataFrame:
    """Give each piece its sequence and offset there, in place of part and number.

    `pieces` has their columns length, part and number, and any others, and must
    keep its rows when it is read again (a written table).  The driver holds one
    number per length and the plan, a few combinations per length, however many
    documents there are.
    """
    sizes = pieces.groupBy("part", "length").agg(F.count("*").alias("pieces"))
    counts = {r.length: r.pieces for r in sizes.groupBy("length").agg(F.sum("pieces").alias("pieces")).collect()}
    plan = pieces.sparkSession.createDataFrame(places(plan_sequences(counts, limit)), PLACES)

    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.select("part", "length", F.coalesce(F.sum("pieces").over(earlier), F.lit(0)).alias("before"))
    numbered = pieces.join(before, ["part", "length"]).withColumn("rank", F.col("before") + F.col("number"))
    found = numbered.join(F.broadcast(plan), "length").where("rank between first and last")
    return found.select(
        *(c for c in pieces.columns if c not in ("part", "number")),
        F.expr("sequence + (rank - first) div uses").alias("sequence"),
        F.expr("begin + (rank - first) % uses * length").alias("offset"),
    )


def pack_documents(docs: DataFrame, tokenizer: str, limit: int = SEQUENCE_TOKENS) -> DataFrame:
    """Place every document of docs (columns id: long, and text) in sequences of at most `limit` tokens.

    The columns are those of :func:`token_pieces`, with sequence and offset.  Rows
    that share an id, or have none, are packed each on its own; other columns of
    docs are ignored.
    """
    return place_pieces(staged(token_pieces(docs, tokenizer, limit), "token-pieces"), limit)


def sequences(packed: DataFrame) -> DataFrame:
    """The token ids of each sequence, one row per sequence: sequence and ids."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence").agg(F.flatten(F.transform(parts, lambda p: p.getField("ids"))).alias("ids"))


def _checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A checksum in place of the ids."""
    for batch in batches:
        ids = batch.column("ids")
        values, offsets = ids.values.to_numpy().astype("<u4"), ids.offsets.to_numpy()
        sums = [crc32(values[a:b]) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
        yield batch.drop_columns(["ids"]).append_column("ids_crc32", pa.array(sums, pa.int64()))


def document_sequences(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Sequence and offset of every document's tokens, with a checksum of the ids of each piece."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select(F.col("doc_id").alias("id"), "text")
    pieces = token_pieces(docs, tokens.tokenizer_file("word_bpe_49k.json", tokenizers))
    columns = f"{PIECES.replace('ids array<int>, ', '')}, ids_crc32 long"
    return place_pieces(staged(pieces.mapInArrow(_checksums, columns), "token-pieces")).select(
        F.col("id").alias("doc_id"),
        "piece",
        "start",
        F.col("length").cast("long"),
        "ids_crc32",
        F.col("sequence").alias("sequence_id"),
        F.col("offset").cast("long"),
    )
