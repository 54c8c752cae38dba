"""How the tokens of two vocabularies lie over each other in the same texts.

Both tokenizers cover a text's bytes without gaps, so their tokens are merged
like two sorted lists.  All texts of a block advance in lockstep: one vector
holds the current token pair of each, every step emits the pairs, notes where
both tokens end together and moves on behind the token that ends first.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from villus.llm import texts, tokens
from villus.session import staged

BLOCK_BYTES = 1 << 19  # a block's tokens take some hundred times as much memory
LANE_BYTES = 1 << 10  # a longer text advances at several places at once
COMMON_LINKS = 1 << 18  # links with the highest counts, which every task holds
ID_BITS = 24  # a link is one number: the first vocabulary's id, then the second's

ALIGNED = "id long, tokens_a array<int>, tokens_b array<int>, ends_a array<int>, ends_b array<int>, links array<long>, times array<int>"


class Merged(NamedTuple):
    a: np.ndarray  # the linked token pairs, by position in the block
    b: np.ndarray
    cut_a: np.ndarray  # whether a token ends where one of the other side does
    cut_b: np.ndarray


def merge(ends_a: np.ndarray, ends_b: np.ndarray, a: np.ndarray, b: np.ndarray, stop: np.ndarray) -> Merged:
    """Link all overlapping tokens, given where each ends.

    Each lane starts at tokens `a` and `b`, which begin at the same byte, and
    runs until `a` reaches `stop`, where tokens of both sides begin again.
    """
    cut_a, cut_b = np.zeros(len(ends_a), bool), np.zeros(len(ends_b), bool)
    linked_a, linked_b = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    while len(a):
        linked_a.append(a)
        linked_b.append(b)
        end_a, end_b = ends_a[a], ends_b[b]
        together = end_a == end_b
        cut_a[a[together]] = cut_b[b[together]] = True
        a, b = a + (end_a <= end_b), b + (end_b <= end_a)
        going = a < stop
        if not going.all():
            a, b, stop = a[going], b[going], stop[going]
    return Merged(np.concatenate(linked_a), np.concatenate(linked_b), cut_a, cut_b)


@lru_cache(maxsize=2)
def token_lengths(path: str) -> np.ndarray:
    """Bytes of each token of a vocabulary file."""
    return np.array([len(token) for token in tokens.token_bytes(path)], np.int32)


def _spaced(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The texts with a space before each, and where each starts."""
    return np.insert(data, starts[:-1], 32), starts + np.arange(len(starts))


class Encoded(NamedTuple):
    ids: np.ndarray  # of all texts in a row
    sizes: np.ndarray  # tokens of each text
    exact: np.ndarray  # whether they spell the text
    chunks: tokens.Chunks


def _encoded(data: np.ndarray, starts: np.ndarray, path: str) -> Encoded:
    plain = path.endswith(".json")
    ids_of = tokens.byte_level_ids(path, exact=True) if plain else tokens.piece_ids(path)
    chunks = tokens.from_single_spaces(data, starts, behind_words=plain)
    flat, offsets = ids_of(chunks.distinct)
    ids, lengths = tokens.gather(flat, offsets, chunks.code)
    count = len(starts) - 1
    sizes = np.bincount(chunks.text, lengths, count).astype(np.int64)
    return Encoded(ids, sizes, np.bincount(chunks.text, lengths == 0, count) == 0, chunks)


class Side(NamedTuple):
    ids: np.ndarray
    sizes: np.ndarray
    text: np.ndarray  # which text each token belongs to
    place: np.ndarray  # its place there, from 1
    end: np.ndarray  # the byte of the block where it ends


def _side(found: Encoded, used: np.ndarray, starts: np.ndarray, path: str) -> Side:
    """The tokens of the `used` texts."""
    ids, sizes = found.ids[np.repeat(used, found.sizes)], found.sizes * used
    text = np.repeat(np.arange(len(sizes)), sizes)
    lengths = token_lengths(path)[ids]
    spelled = np.cumsum(np.bincount(text, lengths, len(sizes)).astype(np.int64))
    before = np.append(0, spelled[:-1]) if len(spelled) else spelled
    place = np.arange(1, len(ids) + 1) - (np.cumsum(sizes) - sizes)[text]
    return Side(ids, sizes, text, place, np.cumsum(lengths, dtype=np.int64) + (starts[:-1] - before)[text])


def _lists(values: np.ndarray, sizes: np.ndarray, kind: pa.DataType) -> pa.Array:
    return pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32), pa.array(values, kind))


def align_block(data: np.ndarray, starts: np.ndarray, first: str, second: str) -> dict[str, pa.Array]:
    """The columns of ALIGNED, without id, for the texts of a block."""
    filled, count = np.diff(starts) > 0, len(starts) - 1
    data, starts = _spaced(data, starts)
    encoded = [_encoded(data, starts, path) for path in (first, second)]
    used = filled & encoded[0].exact & encoded[1].exact
    a, b = (_side(found, used, starts, path) for found, path in zip(encoded, (first, second), strict=True))

    # Tokens of both sides begin at every chunk of the second: a lane starts with each text and every LANE_BYTES in it.
    chunks = encoded[1].chunks
    lane = np.stack([chunks.text, (chunks.start - starts[chunks.text]) // LANE_BYTES])
    fresh = used[chunks.text]
    fresh[1:] &= np.any(lane[:, 1:] != lane[:, :-1], axis=0)
    begin_a, begin_b = (np.searchsorted(side.end, chunks.start[fresh], "right") for side in (a, b))
    merged = merge(a.end, b.end, begin_a, begin_b, np.append(begin_a[1:], len(a.ids))[: len(begin_a)])

    # Each text's links, equal ones counted; text, first and second id of a link fit into one number.
    pairs = (a.text[merged.a] << 2 * ID_BITS) + (a.ids[merged.a].astype(np.int64) << ID_BITS) + b.ids[merged.b]
    pairs.sort()
    at = np.flatnonzero(np.diff(pairs, prepend=-1))
    owner, links = pairs[at] >> 2 * ID_BITS, pairs[at] & ((1 << 2 * ID_BITS) - 1)
    distinct, groups = np.bincount(owner, minlength=count), np.bincount(a.text[merged.cut_a], minlength=count)
    return {
        "tokens_a": _lists(a.ids, a.sizes, pa.int32()),
        "tokens_b": _lists(b.ids, b.sizes, pa.int32()),
        "ends_a": _lists(a.place[merged.cut_a], groups, pa.int32()),
        "ends_b": _lists(b.place[merged.cut_b], groups, pa.int32()),
        "links": _lists(links, distinct, pa.int64()),
        "times": _lists(np.diff(np.append(at, len(pairs))), distinct, pa.int32()),
    }


def align_texts(docs: DataFrame, first: str, second: str) -> DataFrame:
    """The tokens of each text of docs (columns id: long, and text) under two vocabularies, and how they overlap.

    `first` is a byte-level tokenizers file, `second` a sentencepiece model that
    puts a space before a text; the first gets the same space.  One row per row
    of docs: id; tokens_a and tokens_b; ends_a and ends_b, the numbers of tokens
    before each byte where both sides end; links, the distinct overlapping pairs
    as id_a * 2**24 + id_b; and times, how often each occurs.

    Null and empty texts, and texts that the tokens of either side don't spell
    byte by byte, have empty lists.  Rows may repeat; other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end, data, starts in texts.blocks(batch.column("text"), BLOCK_BYTES):
                yield pa.record_batch({"id": batch.column("id").slice(begin, end - begin), **align_block(data, starts, first, second)})

    return texts.small_batches(docs).select("id", "text").mapInArrow(run, ALIGNED)


def _flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The values of a list column in a row, and where each list begins."""
    offsets = column.offsets.to_numpy()
    return column.values.to_numpy()[offsets[0] : offsets[-1]], offsets - offsets[0]


@lru_cache(maxsize=2)
def _spellings(ends: str, bits: int) -> np.ndarray:
    """Text of each number below 2**bits with a comma behind it, then with `ends` behind it."""
    return np.array([f"{i}{mark}" for i in range(1 << bits) for mark in (",", ends)], object)


def _described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts and a digest of each text's groups: `a1,a2|b1;a3|b2,b3`."""
    for batch in batches:
        ids, offsets = zip(*(_flat(batch.column(f"tokens_{side}")) for side in "ab"), strict=True)
        written = [_spellings(ends, max(16, int(x.max(initial=0)).bit_length())) for ends, x in zip("|;", ids, strict=True)]
        ends, groups = zip(*(_flat(batch.column(f"ends_{side}")) for side in "ab"), strict=True)
        last = [np.zeros(len(x), bool) for x in ids]
        for side in (0, 1):
            last[side][ends[side] + np.repeat(offsets[side][:-1], np.diff(groups[side])) - 1] = True
        # Each group's tokens of the first side stand before those of the second.
        closed = [np.append(0, np.flatnonzero(x) + 1) for x in last]
        number = [np.cumsum(x) - x for x in last]
        merged = np.empty(len(ids[0]) + len(ids[1]), object)
        merged[np.arange(len(ids[0])) + closed[1][number[0]]] = written[0][2 * ids[0] + last[0]]
        merged[np.arange(len(ids[1])) + closed[0][number[1] + 1] if len(ids[1]) else []] = written[1][2 * ids[1] + last[1]]
        places = (offsets[0] + offsets[1]).tolist()
        digests = [
            sha256("".join(merged[a:b].tolist())[:-1].encode()).hexdigest() if b > a else ""
            for a, b in zip(places[:-1], places[1:], strict=True)
        ]
        times, begins = _flat(batch.column("times"))
        yield pa.record_batch(
            {
                "id": batch.column("id"),
                "n_a": np.diff(offsets[0]).astype(np.int64),
                "n_b": np.diff(offsets[1]).astype(np.int64),
                "n_groups": np.diff(groups[0]).astype(np.int64),
                "n_links": np.diff(np.append(0, np.cumsum(times, dtype=np.int64))[begins]),
                "groups_sha256": digests,
                "links": batch.column("links"),
                "times": batch.column("times"),
            }
        )


def link_counts(aligned: DataFrame) -> DataFrame:
    """For each link how many rows of `aligned` hold it (n), and whether no other link of its first id has more (best)."""
    counts = aligned.select(F.explode("links").alias("link")).groupBy("link").agg(F.count("*").alias("n"))
    counts = staged(counts, "link-counts")
    own = F.shiftright("link", ID_BITS)
    highest = counts.groupBy(own.alias("a")).agg(F.max("n").alias("highest"))
    return counts.join(highest, own == F.col("a")).select("link", "n", (F.col("n") == F.col("highest")).alias("best"))


def _scored(common):
    """Sums over the links that `common` holds, and the links it doesn't hold."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, counts, best = common.value
        for batch in batches:
            (links, offsets), (times, _) = _flat(batch.column("links")), _flat(batch.column("times"))
            times = times.astype(np.int64)
            at = np.minimum(np.searchsorted(known, links), max(len(known) - 1, 0))
            found = known[at] == links if len(known) else np.zeros(len(links), bool)
            rows = np.repeat(np.arange(batch.num_rows), np.diff(offsets))
            sums = []
            for values in (times * counts[at] if len(known) else times, times * best[at] if len(known) else times):
                sums.append(np.diff(np.append(0, np.cumsum(values * found))[offsets]))
            rest = np.bincount(rows[~found], minlength=batch.num_rows)
            yield pa.record_batch(
                {
                    "row": batch.column("row"),
                    "count_sum": sums[0],
                    "n_best": sums[1],
                    "links": _lists(links[~found], rest, pa.int64()),
                    "times": _lists(times[~found], rest, pa.int64()),
                }
            )

    return run


def score_links(aligned: DataFrame, common_links: int = COMMON_LINKS) -> DataFrame:
    """Add to each row of `aligned` the sum of its links' counts (count_sum) and how many are the best of their first id (n_best).

    Every task holds the `common_links` most frequent links; the others, which
    few rows share, are joined.  `aligned` must keep its rows when it is read
    again (a written table).
    """
    spark = aligned.sparkSession
    counts = staged(link_counts(aligned), "link-scores")
    top = counts.orderBy(F.desc("n"), "link").limit(common_links).toArrow().sort_by("link")
    common = spark.sparkContext.broadcast(tuple(top[c].cast("int64").to_numpy() for c in ("link", "n", "best")))
    columns = "row long, count_sum long, n_best long, links array<long>, times array<long>"
    scored = staged(aligned.select("row", "links", "times").mapInArrow(_scored(common), columns), "scored-links")
    rare = scored.select("row", F.explode(F.arrays_zip("links", "times")).alias("x")).select("row", "x.links", "x.times")
    rare = rare.join(counts, rare["links"] == counts["link"]).groupBy("row")
    rare = rare.agg(F.sum(F.col("times") * F.col("n")).alias("more"), F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("more_best"))
    sums = scored.select("row", "count_sum", "n_best").join(rare, "row", "left").select(
        "row",
        (F.col("count_sum") + F.coalesce("more", F.lit(0))).alias("count_sum"),
        (F.col("n_best") + F.coalesce("more_best", F.lit(0))).alias("n_best"),
    )
    return aligned.join(sums, "row")


def document_alignment(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Token, group and link counts of every document under two vocabularies, with a digest of its groups."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select(F.col("doc_id").alias("id"), "text")
    paths = [tokens.tokenizer_file(name, tokenizers) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    columns = "id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, links array<long>, times array<int>"
    described = align_texts(docs, *paths).mapInArrow(_described, columns)
    described = staged(described.withColumn("row", F.monotonically_increasing_id()), "aligned-texts")
    return score_links(described).select(
        F.col("id").alias("doc_id"), "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"
    )
