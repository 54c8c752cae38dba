"""Toxic spans and document scores from a linear-chain conditional random field.

Words carry features (the word and its first bytes).  Features that occur in
toxic documents and hardly anywhere else label the tokens of the training
documents; a two-state chain learns from those tokens how much each feature
and each neighbour counts.  All other words are alike to the chain, so it
steps over each run of them at once, exactly, and whole texts cost no more
than their telling words.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from villus.llm import texts
from villus.llm.language import held_out

PREFIX_BYTES = (4, 5, 6)
TRAINING_DOCUMENTS = 20_000
MIN_EVIDENCE = 20.0  # log-likelihood ratio of a feature, about one chance in 100,000
MIN_TOXIC_SHARE = 0.9
WINDOW = 16  # tokens that the chain learns from around each telling word
LONGEST = 1000  # tokens of a training sequence
TOXIC_FROM = 0.3

RESULT = "toxic_spans array<struct<start:int,end:int,probability:double>>, score double"


@dataclass
class ToxicityModel:
    features: np.ndarray  # sorted hashes
    weights: np.ndarray  # of each feature, for the toxic state
    bias: float  # of the toxic state at any word
    moves: np.ndarray  # 2 x 2, score of each state after each


def _features(data: np.ndarray, found: texts.Words) -> list[np.ndarray]:
    return [found.hash, *(texts.prefix_hashes(data, found, n) for n in PREFIX_BYTES)]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each feature, the toxic and the other texts of a block that have it."""
    for batch in batches:
        labels = batch.column("toxic").to_numpy(zero_copy_only=False).astype(np.int64)
        for first, _, data, starts in texts.blocks(batch.column("text")):
            found = texts.words(data, starts, texts.alphanumeric_table())
            pairs = np.concatenate([np.stack([f, found.text.astype(np.uint64)]) for f in _features(data, found)], axis=1)
            pairs = pairs[:, pairs[0] != 0]
            pairs = pairs[:, np.lexsort(pairs)]
            new = np.concatenate([[True], (pairs[:, 1:] != pairs[:, :-1]).any(axis=0)])[: pairs.shape[1]]
            features, which = np.unique(pairs[0, new], return_inverse=True)
            toxic = np.bincount(which, labels[first + pairs[1, new].astype(np.int64)], len(features)).astype(np.int64)
            every = np.bincount(which, minlength=len(features))
            yield pa.record_batch({"feature": features.view(np.int64), "toxic": toxic, "n": every})


def _telling(rows: DataFrame) -> np.ndarray:
    """Features whose documents are nearly all toxic, by more than chance."""
    toxic, every = rows.agg(F.sum("toxic"), F.count("*")).first()
    if not toxic or toxic == every:
        return np.empty(0, np.uint64)
    share = toxic / every
    counts = rows.select("text", "toxic").mapInArrow(_count, "feature long, toxic long, n long")
    counts = counts.groupBy("feature").agg(F.sum("toxic").alias("toxic"), F.sum("n").alias("n"))
    clean = F.col("n") - F.col("toxic")
    evidence = 2 * (
        F.col("toxic") * F.log(F.col("toxic") / (F.col("n") * share))
        + F.when(clean > 0, clean * F.log(clean / (F.col("n") * (1 - share)))).otherwise(0)
    )
    kept = counts.where((F.col("toxic") >= MIN_TOXIC_SHARE * F.col("n")) & (evidence >= MIN_EVIDENCE))
    return np.sort(kept.select("feature").toPandas()["feature"].to_numpy(np.int64).view(np.uint64))


def _places(data: np.ndarray, found: texts.Words, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Words that have telling features, and which (-1: none) of each kind."""
    table = np.zeros(1 << 16, bool)
    table[features >> np.uint64(48)] = True
    own, hits = _features(data, found), np.zeros(len(found.start), bool)
    for hashes in own:
        near = np.flatnonzero(table[hashes >> np.uint64(48)])
        hits[near[np.isin(hashes[near], features)]] = True
    at = np.flatnonzero(hits)
    index = np.stack([np.searchsorted(features, h[at]) for h in own], axis=1)
    index = np.minimum(index, len(features) - 1)
    return at, np.where(features[index] == np.stack([h[at] for h in own], axis=1), index, -1)


def _stretches(at: np.ndarray, text: np.ndarray, rows: int) -> tuple[np.ndarray, np.ndarray]:
    """First and last word (exclusive) of the training sequences of a block.

    They are windows around the telling words `at`, joined where they overlap,
    and the first words of texts that have none.
    """
    edges = np.searchsorted(text, np.arange(rows + 1))
    plain = np.setdiff1d(text, text[at])  # texts with words, none of them telling
    centres = np.sort(np.concatenate([at, edges[plain]]))
    own = text[centres]
    first = np.maximum(edges[own], centres - WINDOW // 2)
    last = np.minimum(edges[own + 1], first + WINDOW)
    new = np.flatnonzero(np.concatenate([[True], first[1:] >= last[:-1]]))
    return first[new], last[np.append(new[1:], len(last)) - 1]


def _windows(features: np.ndarray):
    """Training sequences around all telling words: the features of every token, and the label of the text.

    A sequence that grows longer than LONGEST goes on in another one.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels, toxic, windows = batch.column("toxic").to_numpy(zero_copy_only=False), [], []
            for first, last, data, starts in texts.blocks(batch.column("text")):
                found = texts.words(data, starts, texts.alphanumeric_table())
                if not len(found.start):
                    continue
                at, index = _places(data, found, features)
                tokens = np.full((len(found.start), index.shape[1]), -1, np.int32)
                tokens[at] = index
                for begin, end in zip(*_stretches(at, found.text, last - first), strict=True):
                    for start in range(begin, end, LONGEST):
                        toxic.append(labels[first + found.text[begin]])
                        windows.append(tokens[start : min(end, start + LONGEST)].ravel())
            yield pa.record_batch(
                {"toxic": pa.array(toxic, pa.int32()), "tokens": pa.array(windows, pa.list_(pa.int32()))}
            )

    return run


def _fit_chain(windows: list[np.ndarray], toxic: np.ndarray, count: int, rounds: int = 300, rate: float = 0.1) -> ToxicityModel:
    """Maximise the chain's regularised likelihood of the token labels (Adam).

    `windows` are sequences of any length (tokens x kinds of features).  Equal
    ones, most of which have no telling word, are taken once and weighted.
    """
    size, kinds = len(windows), windows[0].shape[1]
    times = Counter((window.astype(np.int32).tobytes(), int(label)) for window, label in zip(windows, toxic, strict=True))
    rows = sorted(times, key=lambda row: (-len(row[0]), row))
    lengths = np.array([len(row[0]) // (4 * kinds) for row in rows])
    # All first tokens come first, then all second ones; longer sequences precede shorter ones.
    sequence = np.repeat(np.arange(len(rows)), lengths)
    step = np.arange(len(sequence)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    order = np.lexsort((sequence, step))
    tokens = np.frombuffer(b"".join(row[0] for row in rows), np.int32).reshape(-1, kinds)[order]
    often = np.array([times[row] for row in rows], float)[sequence[order]]
    alive = np.bincount(step)  # sequences that reach each step
    edges = np.concatenate([[0], np.cumsum(alive)])
    later = slice(alive[0], None)
    before = np.arange(alive[0], len(tokens)) - np.repeat(alive[:-1], alive[1:])  # the token before each later one
    labels = ((tokens >= 0).any(axis=1) & (np.array([row[1] for row in rows])[sequence[order]] == 1)).astype(int)
    slots = np.where(tokens < 0, count, tokens).ravel()
    by_feature = lambda amounts: np.bincount(slots, np.repeat(amounts * often, kinds), count + 1)[:count]
    # Parameters: one weight per feature, an unused one for "none", bias, moves.
    values, mean, square = np.zeros(count + 6), np.zeros(count + 6), np.zeros(count + 6)
    observed = np.zeros(count + 6)
    observed[:count] = by_feature(labels)
    observed[count + 1] = (labels * often).sum()
    observed[count + 2 :] = np.bincount(labels[before] * 2 + labels[later], often[later], 4)
    for turn in range(1, rounds + 1):
        weights = np.append(values[:count], 0.0)
        scores = weights[tokens].sum(axis=1) + values[count + 1]
        moves = np.exp(values[count + 2 :].reshape(2, 2))
        states = np.stack([np.ones_like(scores), np.exp(np.clip(scores, -30, 30))], axis=1)
        forward, backward = states.copy(), np.ones_like(states)
        forward[: alive[0]] /= forward[: alive[0]].sum(axis=1, keepdims=True)
        for t in range(1, len(alive)):
            now = slice(edges[t], edges[t + 1])
            forward[now] *= forward[edges[t - 1] : edges[t - 1] + alive[t]] @ moves
            forward[now] /= forward[now].sum(axis=1, keepdims=True)
        for t in range(len(alive) - 1, 0, -1):
            now = slice(edges[t], edges[t + 1])
            behind = (states[now] * backward[now]) @ moves.T
            backward[edges[t - 1] : edges[t - 1] + alive[t]] = behind / behind.sum(axis=1, keepdims=True)
        single = forward * backward
        single /= single.sum(axis=1, keepdims=True)
        pair = forward[before][:, :, None] * moves * (states * backward)[later][:, None, :]
        pair /= pair.sum(axis=(1, 2), keepdims=True)
        expected = np.zeros(count + 6)
        expected[:count] = by_feature(single[:, 1])
        expected[count + 1] = (single[:, 1] * often).sum()
        expected[count + 2 :] = (pair * often[later, None, None]).sum(axis=0).ravel()
        slope = (observed - expected - 0.1 * values) / size
        slope[count] = 0
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        values += rate * (mean / (1 - 0.9**turn)) / (np.sqrt(square / (1 - 0.99**turn)) + 1e-8)
    return ToxicityModel(np.empty(0, np.uint64), values[:count], values[count + 1], values[count + 2 :].reshape(2, 2))


def fit(docs: DataFrame, labels: DataFrame, documents: int = TRAINING_DOCUMENTS) -> ToxicityModel:
    """Learn from docs (columns doc_id, text) and labels (doc_id, toxic: 0 or 1).

    About `documents` labels are used, chosen by a hash of the id; more do not
    change the model much, and the bound keeps training the same at any size.
    """
    labels = labels.where("toxic is not null").select("doc_id", "toxic")
    share = min(1.0, documents / max(1, labels.count()))
    labels = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    rows = docs.where("text is not null").join(F.broadcast(labels), "doc_id").select("text", "toxic")
    features = _telling(rows)
    if not len(features):
        return ToxicityModel(features, np.empty(0), -10.0, np.zeros((2, 2)))
    sample = rows.mapInArrow(_windows(features), "toxic int, tokens array<int>").toPandas()
    windows = [np.array(tokens, np.int32).reshape(-1, 1 + len(PREFIX_BYTES)) for tokens in sample["tokens"]]
    model = _fit_chain(windows, sample["toxic"].to_numpy(), len(features))
    model.features = features
    return model


def marginals(scores: np.ndarray, places: np.ndarray, length: int, model: ToxicityModel) -> np.ndarray:
    """Probability of the toxic state at the words `places` of a text of `length` words.

    `scores` belong to these words; every other word has the bias alone.  A run
    of such words is a power of one 2 x 2 matrix.
    """
    moves = np.exp(model.moves)
    plain = np.array([1.0, np.exp(model.bias)])
    values, vectors = np.linalg.eig(moves * plain)
    inverse, ratio = np.linalg.inv(vectors), values / np.abs(values).max()
    over = lambda n: np.real((vectors * ratio**n) @ inverse)  # n plain words in a row
    states = np.stack([np.ones(len(scores)), np.exp(np.clip(scores, -30, 30))], axis=1)
    gaps = np.diff(np.concatenate([[-1], places, [length]])) - 1
    forward, backward = np.empty_like(states), np.empty_like(states)
    now = (plain @ over(gaps[0] - 1) @ moves) if gaps[0] else np.ones(2)
    for i in range(len(scores)):
        forward[i] = now * states[i]
        forward[i] /= forward[i].sum()
        now = forward[i] @ over(gaps[i + 1]) @ moves
    now = over(gaps[-1]) @ np.ones(2)
    for i in range(len(scores) - 1, -1, -1):
        backward[i] = now / now.sum()
        now = over(gaps[i]) @ moves @ (states[i] * backward[i])
    both = forward * backward
    return both[:, 1] / both.sum(axis=1)


def _score(column: pa.Array, model: ToxicityModel) -> list[pa.Array]:
    spans, scores = [[] for _ in range(len(column))], np.zeros(len(column))
    weights = np.append(model.weights, 0.0)
    for first, _, data, starts in texts.blocks(column) if len(model.features) else ():
        found = texts.words(data, starts, texts.alphanumeric_table())
        at, index = _places(data, found, model.features)
        values = weights[index].sum(axis=1) + model.bias
        for i in np.unique(found.text[at]):
            own = slice(*np.searchsorted(found.text[at], [i, i + 1]))
            begin, end = np.searchsorted(found.text, [i, i + 1])
            chances = marginals(values[own], at[own] - begin, end - begin, model)
            scores[first + i] = 1 - np.prod(1 - chances)
            characters = np.concatenate([[0], np.cumsum((data[starts[i] : starts[i + 1]] & 0xC0) != 0x80)])
            spans[first + i] = [
                {"start": characters[found.start[w] - starts[i]], "end": characters[found.end[w] - starts[i]], "probability": p}
                for w, p in zip(at[own], chances, strict=True)
                if p >= 0.5
            ]
    kind = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32(), "probability": pa.float64()}))
    return [pa.array(spans, kind), pa.array(scores)]


def tag(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add toxic_spans and score to the column text and the others of docs.

    A span is a word more likely toxic than not (code-point offsets); the score
    is the chance that any word of the text is toxic, 0 for null and empty
    texts.  Rows stay as they are; columns named like the new ones are replaced.
    """
    return texts.map_texts(docs, lambda column: _score(column, model), RESULT)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled ones that are not held out."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic").where(~held_out())
    found = tag(docs, fit(docs, labels))
    predicted = (F.col("score") >= TOXIC_FROM).cast("int")
    return found.select("doc_id", held_out().alias("held_out"), "score", predicted.alias("predicted"), "toxic_spans")
