"""Language identification of texts that may switch language midway.

Byte trigrams give every word a score for each language, the writing system of
the word narrows the candidates, and the best path through a text pays a
penalty whenever it changes language.  The model is learned from all labelled
rows it is given.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from villus.llm import texts

BUCKET_BITS = 17
SWITCH_PENALTY = 15.0
WRONG_SCRIPT = -60.0
MIN_SCRIPT_SHARE = 0.001
UNDETERMINED = "und"

# First lead byte (UTF-8) of each range of writing systems: Latin, Greek, Cyrillic,
# Armenian and Hebrew, Arabic, Indic and Thai, Georgian and others, kana, Han, Hangul, others.
SCRIPT_STARTS = (0x00, 0xCE, 0xD0, 0xD5, 0xD8, 0xE0, 0xE1, 0xE3, 0xE4, 0xEA, 0xEE)

RESULT = "spans array<struct<lang:string,start:int,end:int>>, lang_pred string, score double"


@dataclass
class LanguageModel:
    languages: list[str]
    scores: np.ndarray  # languages x buckets, log-probability less the mean over languages
    scripts: np.ndarray  # scripts x languages, 0 where the language uses the script


def _letters() -> np.ndarray:
    table = texts.alphanumeric_table()
    table[48:58] = False
    return table


def _scripts() -> np.ndarray:
    table = np.searchsorted(SCRIPT_STARTS, np.arange(256), "right") - 1
    table[:0xC0] = 0
    return table.astype(np.uint8)


def _trigrams(data: np.ndarray, found: texts.Words) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of each byte's trigram within its word, and the word of each byte."""
    lengths = found.end - found.start
    word = np.repeat(np.arange(len(lengths)), lengths)
    first = np.cumsum(lengths) - lengths
    place = np.arange(len(word)) + np.repeat(found.start - first, lengths)
    current = texts.ascii_lower_table()[data[place]].astype(np.uint32)
    before = np.concatenate([[np.uint32(32)], current[:-1]]).astype(np.uint32)
    before[first] = 32
    earlier = np.concatenate([[np.uint32(32)], before[:-1]]).astype(np.uint32)
    earlier[first] = 32
    key = ((earlier << 16) | (before << 8) | current) << 1
    key[first + lengths - 1] |= 1
    return (key * np.uint32(0x9E3779B1)) >> np.uint32(32 - BUCKET_BITS), word


def _word_scripts(data: np.ndarray, found: texts.Words) -> np.ndarray:
    return np.maximum.reduceat(_scripts()[data], found.start)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of trigram buckets, and of scripts as negative buckets, by language."""
    counts: dict[str, np.ndarray] = {}
    size, scripts = 1 << BUCKET_BITS, len(SCRIPT_STARTS)
    for batch in batches:
        labels = np.array(batch.column("lang").to_pylist(), object)
        for lang in set(labels):
            total = counts.setdefault(lang, np.zeros(size + scripts, np.int64))
            for _, _, data, starts in texts.blocks(batch.column("text").filter(pa.array(labels == lang))):
                found = texts.words(data, starts, _letters())
                if len(found.start):
                    total[:size] += np.bincount(_trigrams(data, found)[0], minlength=size)
                    total[size:] += np.bincount(_word_scripts(data, found), minlength=scripts)
    for lang, total in counts.items():
        used = np.flatnonzero(total)
        yield pa.record_batch(
            {"lang": pa.array([lang] * len(used), pa.string()), "bucket": used.astype(np.int32), "n": total[used]}
        )


def fit(labelled: DataFrame) -> LanguageModel:
    """Learn from the columns text and lang of every row in which neither is null.

    What reaches the driver are counts: at most 2**17 buckets for each language.
    """
    rows = texts.small_batches(labelled).where("lang is not null and text is not null").select("lang", "text")
    counts = rows.mapInArrow(_count, "lang string, bucket int, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    table = counts.toPandas()
    languages = sorted(table["lang"].unique())
    size = 1 << BUCKET_BITS
    total = np.zeros((len(languages), size + len(SCRIPT_STARTS)))
    total[np.searchsorted(languages, table["lang"].to_numpy(str)) if languages else [], table["bucket"]] = table["n"]
    grams, scripts = total[:, :size] + 0.2, total[:, size:]
    scores = np.log(grams / grams.sum(axis=1, keepdims=True))
    allowed = scripts >= MIN_SCRIPT_SHARE * np.maximum(scripts.sum(axis=1, keepdims=True), 1)
    allowed |= ~allowed.any(axis=0)
    if languages:
        scores -= scores.mean(axis=0)
    return LanguageModel(languages, scores.astype(np.float32), np.where(allowed, 0.0, WRONG_SCRIPT).T)


def best_path(scores: np.ndarray, penalty: float) -> np.ndarray:
    """The language of each word (row of scores) that maximises the sum less a penalty per switch."""
    count, languages = scores.shape
    came, same = np.zeros((count, languages), np.int32), np.arange(languages)
    total = scores[0].copy()
    for i in range(1, count):
        best = total.argmax()
        stays = total >= total[best] - penalty
        came[i] = np.where(stays, same, best)
        total = np.where(stays, total, total[best] - penalty) + scores[i]
    path = np.empty(count, np.int32)
    path[-1] = total.argmax()
    for i in range(count - 1, 0, -1):
        path[i - 1] = came[i, path[i]]
    return path


def _paths(scores: np.ndarray, text: np.ndarray, penalty: float) -> np.ndarray:
    """best_path for each text.

    The search is spared where a text's best single language must be the best
    path.  A path that also uses that language pays a penalty for each stretch in
    another one, at least; a path that never does pays for all stretches but one.
    So no stretch may gain more than one penalty, nor may the best first and the
    best last stretch together.
    """
    firsts = np.flatnonzero(np.concatenate([[True], text[1:] != text[:-1]]))
    lengths = np.diff(np.concatenate([firsts, [len(text)]]))
    main = np.add.reduceat(scores, firsts).argmax(axis=1)
    path = np.repeat(main, lengths)
    mixed = np.zeros(len(firsts), bool)
    opening, closing = np.full((2, len(firsts)), -np.inf)
    for lang in range(scores.shape[1]):
        gain = scores[:, lang] - scores[np.arange(len(path)), path]
        total = np.cumsum(gain)
        apart = np.repeat(np.arange(len(firsts)), lengths) * (np.ptp(total) + np.abs(gain).max() + 1)
        rise = total - apart - np.minimum.accumulate(total - gain - apart)
        mixed |= np.maximum.reduceat(rise, firsts) > penalty
        before = total - gain
        opening = np.maximum(opening, np.maximum.reduceat(total, firsts) - before[firsts])
        closing = np.maximum(closing, total[firsts + lengths - 1] - np.minimum.reduceat(before, firsts))
    mixed |= opening + closing > penalty
    for i in np.flatnonzero(mixed):
        own = slice(firsts[i], firsts[i] + lengths[i])
        path[own] = best_path(scores[own], penalty)
    return path


def _label(column: pa.Array, model: LanguageModel, penalty: float) -> list[pa.Array]:
    spans, predictions, shares = [], [], []
    names = np.array(model.languages, object)
    for first, last, data, starts in texts.blocks(column):
        found = texts.words(data, starts, _letters())
        rows = last - first
        labels, share = np.full(rows, UNDETERMINED, object), np.zeros(rows)
        own: list[list[dict]] = [[] for _ in range(rows)]
        if len(found.start) and len(names):
            buckets, word = _trigrams(data, found)
            edges = np.flatnonzero(np.concatenate([[True], word[1:] != word[:-1]]))
            scores = np.stack([np.add.reduceat(row[buckets], edges) for row in model.scores], axis=1).astype(float)
            scores += model.scripts[_word_scripts(data, found)]
            path = _paths(scores, found.text, penalty)
            letters = np.zeros((rows, len(names)))
            np.add.at(letters, (found.text, path), found.end - found.start)
            plain = np.zeros(rows, bool)
            plain[found.text[np.maximum.reduceat(_ascii_letter()[data], found.start)]] = True
            for i in np.flatnonzero(letters.any(axis=1) & ~plain):  # characters beyond ASCII may all be signs
                if not any(map(str.isalpha, column[first + int(i)].as_py())):
                    letters[i] = 0
            known = letters.any(axis=1)
            labels[known] = names[letters[known].argmax(axis=1)]
            share[known] = letters[known].max(axis=1) / letters[known].sum(axis=1)
            characters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
            turns = np.flatnonzero(np.concatenate([[True], (path[1:] != path[:-1]) | (found.text[1:] != found.text[:-1])]))
            stops = np.concatenate([turns[1:], [len(path)]]) - 1
            for i, start, end, lang in zip(found.text[turns], found.start[turns], found.end[stops], path[turns], strict=True):
                if known[i]:
                    base = characters[starts[i]]
                    own[i].append({"lang": names[lang], "start": characters[start] - base, "end": characters[end] - base})
        spans += own
        predictions.append(labels)
        shares.append(share)
    kind = pa.list_(pa.struct({"lang": pa.string(), "start": pa.int32(), "end": pa.int32()}))
    return [
        pa.array(spans, kind),
        pa.array(np.concatenate(predictions) if predictions else [], pa.string()),
        pa.array(np.concatenate(shares) if shares else [], pa.float64()),
    ]


def _ascii_letter() -> np.ndarray:
    table = _letters()
    table[128:] = False
    return table


def identify(docs: DataFrame, model: LanguageModel, penalty: float = SWITCH_PENALTY) -> DataFrame:
    """Add spans, lang_pred and score to the column text and the others of docs.

    Spans are code-point offsets of stretches in one language.  The prediction
    is the language with most letters, the score its share of them.  Null,
    empty and letterless texts get no spans, `und` and 0.  Rows stay as they
    are, repeated ones too; columns named like the new ones are replaced.
    """
    return texts.map_texts(docs, lambda column: _label(column, model, penalty), RESULT)


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept out of training, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learned from those not held out."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    model = fit(docs.where("doc_id is not null").where(~held_out()))
    found = identify(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "spans")


def keep_identified(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in which some language is found, all columns unchanged; those without a letter, null texts too, go."""
    model = fit(docs.where("doc_id is not null").where(~held_out()))
    found = identify(texts.set_aside(docs, "text"), model)
    return texts.take_back(found.where(F.col("lang_pred") != UNDETERMINED), docs.columns)
