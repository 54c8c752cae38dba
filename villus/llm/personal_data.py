"""Personal data in texts: fixed patterns, and more spans by weak supervision.

Email addresses, IP addresses, card and phone numbers that keep to their
pattern are always marked.  Looser candidates (an address written with "(at)",
a phone number without its country, digits that look like a card) are judged:
labelers that know formats, lists of known names and the words around vote or
abstain, expectation-maximisation estimates how far each can be trusted from
the votes alone, and a classifier learns from the outcome to decide by the
features of a span.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from villus.llm import spans as marks
from villus.llm import texts
from villus.session import staged

KINDS = ("email", "ip", "card", "phone")

LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
# Digits before a match would belong to it, so none are tried again from within.
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

SPELLED_EMAIL = re.compile(
    r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64} ?[\[(](?:at|AT)[\])] ?[A-Za-z0-9-]{1,63}"
    r"(?:(?: ?[\[(](?:dot|DOT)[\])] ?|\.)[A-Za-z0-9-]{1,63})+"
)
LOCAL_PHONE = re.compile(r"(?<![0-9.+-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9.-]*[0-9])")
CARD_LIKE = re.compile(r"(?<![0-9-])[0-9]{4}([ -]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}(?![0-9-])")
WORTH_READING = r"[0-9@]|[\[(](at|AT)[\])]"

# Words that come before personal data, and words that come before other numbers.
TELLING_WORDS = re.compile(r"(?i)\b(e-?mail|mail|contact|phone|tel|call|mobile|fax|card|visa|ip|address|host)\b[^\n]{0,15}$")
OTHER_WORDS = re.compile(r"(?i)\b(version|isbn|issn|order|invoice|section|page|license|ref|doi|sum|total|id|no)\b[^\n]{0,15}$")
# Top-level domains and first digits of card issuers that are in common use.
TOP_DOMAINS = frozenset("com org net edu gov io info biz de fr es uk us eu it nl ch at".split())
ISSUERS = re.compile(r"4|5[1-5]|3[47]|6011|65|2[2-7]|35|30|36|38")

LABELERS = 5  # format, check digits, gazetteer, words before, surroundings
MAX_ROUNDS = 50

FOUND = "found array<struct<kind:string,start:int,end:int,base:boolean,votes:int,features:int>>"


def luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * d, 10)) for d in values[1::2])) % 10 == 0


def emails(text: str) -> list[tuple[int, int]]:
    """Leftmost matches of local part, @ and dotted domain, in linear time."""
    found, free, at = [], 0, text.find("@")
    while at >= 0:
        local = text[free:at]
        start = free + len(local.rstrip(LOCAL_PART))
        match = DOMAIN.match(text, at + 1) if start < at else None
        if match:
            found.append((start, match.end()))
        free = match.end() if match else at + 1
        at = text.find("@", free)
    return found


def fixed_spans(text: str) -> list[tuple[int, int, int]]:
    """Start, kind and end of everything that keeps to its pattern, in order."""
    found = [(start, 0, end) for start, end in emails(text)]
    for match in IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in match[0].split(".")):
            found.append((match.start(), 1, match.end()))
    for kind, pattern, least, most in ((2, CARD, 12, 19), (3, PHONE, 9, 15)):
        for match in pattern.finditer(text):
            digits = re.sub("[^0-9]", "", match[0])
            if least <= len(digits) <= most and (kind == 3 or luhn(digits)):
                found.append((match.start(), kind, match.end()))
    return sorted(found)


def _judge(text: str, start: int, end: int, kind: int, base: bool) -> tuple[int, int]:
    """Votes (2 yes, 1 no, 0 abstains; base 3) and features (bits) of a candidate."""
    value, before = text[start:end], text[max(0, start - 40) : start]
    digits = re.sub("[^0-9]", "", value)
    telling, other = bool(TELLING_WORDS.search(before)), bool(OTHER_WORDS.search(before))
    if kind == 0:
        known = value.rstrip(")]").rpartition(".")[2].lower() in TOP_DOMAINS
        checks = 0
    elif kind == 2:
        known, checks = bool(ISSUERS.match(digits)), 2 if luhn(digits) else 1
    else:
        known, checks = kind == 1 or base, 0
    row_of_numbers = bool(re.search(r"[0-9][ ,;|\t]+$", before) or re.match(r"[ ,;|\t]+[0-9]", text[end : end + 8]))
    votes = [2 if base else 0, checks, 2 if known else 1, 2 if telling else 1 if other else 0, 1 if row_of_numbers else 0]
    bits = [kind == 0, kind == 1, kind == 2, kind == 3, base, checks == 2, known, telling, other, row_of_numbers, "(" in value]
    return sum(v * 3**i for i, v in enumerate(votes)), sum(bool(b) << i for i, b in enumerate(bits))


def _find(column: pa.Array) -> list[pa.Array]:
    found: list[list[dict]] = [[] for _ in range(len(column))]
    for row, text in marks.chosen_texts(column, WORTH_READING):
        fixed = fixed_spans(text)
        taken = [(start, end) for start, _, end in fixed]
        every = [(*span, True) for span in fixed]
        for kind, pattern in ((0, SPELLED_EMAIL), (2, CARD_LIKE), (3, LOCAL_PHONE)):
            loose = [match.span() for match in pattern.finditer(text)]
            every += [(start, kind, end, False) for start, end in marks.apart(loose, taken)]
        for start, kind, end, base in sorted(every):
            votes, features = _judge(text, start, end, kind, base)
            found[row].append(
                {"kind": KINDS[kind], "start": start, "end": end, "base": base, "votes": votes, "features": features}
            )
    return [pa.array(found, pa.list_(pa.struct(
        {"kind": pa.string(), "start": pa.int32(), "end": pa.int32(), "base": pa.bool_(), "votes": pa.int32(), "features": pa.int32()}
    )))]


def estimate(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Chance that each vote pattern (rows of 0, 1, 2) marks personal data.

    Each labeler has its own chances to abstain, reject and accept given the
    truth; they and the truth are estimated in turn until they agree.
    """
    chance = (0.5 + (votes == 2).sum(axis=1)) / (1 + (votes > 0).sum(axis=1))
    for _ in range(MAX_ROUNDS):
        weights = np.stack([1 - chance, chance]) * counts
        logs = np.log((weights.sum(axis=1) + 1) / (counts.sum() + 2))[:, None] + np.zeros((2, len(votes)))
        for column in votes.T:
            table = np.stack([np.bincount(column, w, 3) for w in weights]) + [[1, 2, 1], [1, 1, 2]]  # a weak belief in labelers
            logs += np.log(table / table.sum(axis=1, keepdims=True))[:, column]
        new = 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -500, 500)))
        if np.abs(new - chance).max(initial=0) < 1e-6:
            return new
        chance = new
    return chance


def classify(features: np.ndarray, chance: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Logistic regression of the estimated truth on feature bits; the chance of each row."""
    bits = np.concatenate([(features[:, None] >> np.arange(12)) & 1, np.ones((len(features), 1))], axis=1)
    weights = np.zeros(bits.shape[1])
    for _ in range(30):
        now = 1 / (1 + np.exp(-np.clip(bits @ weights, -30, 30)))
        slope = bits.T @ (counts * (chance - now)) - weights
        weights += np.linalg.solve(bits.T @ (bits * (counts * now * (1 - now))[:, None]) + np.eye(len(weights)), slope)
    return 1 / (1 + np.exp(-np.clip(bits @ weights, -30, 30)))


def accepted_features(patterns: pd.DataFrame) -> list[int]:
    """Feature codes that the trained classifier takes for personal data, from columns votes, features and n."""
    votes = (patterns["votes"].to_numpy()[:, None] // 3 ** np.arange(LABELERS)) % 3
    counts, features = patterns["n"].to_numpy(float), patterns["features"].to_numpy()
    chance = classify(features, estimate(votes, counts), counts) if len(patterns) else np.empty(0)
    return sorted({int(f) for f in features[chance > 0.5]})


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Replace the column text of docs by spans: array<struct<kind, start, end, base>>.

    Offsets are code points, `end` exclusive; spans are in order of start, then
    kind.  `base` marks those that keep to a fixed pattern.  Null and empty texts
    have no spans.  Rows stay as they are, repeated ones too.

    Texts are read once.  Only counts of vote and feature patterns reach the
    driver; there are at most 3**5 times 2**11 of them.
    """
    found = staged(texts.map_texts(docs, _find, FOUND).drop("text"), "personal-data")
    votes = found.select(F.explode("found").alias("s")).groupBy("s.votes", "s.features").agg(F.count("*").alias("n"))
    accepted = F.array(*map(F.lit, accepted_features(votes.toPandas()))).cast("array<int>")
    kept = F.filter("found", lambda s: s["base"] | F.array_contains(accepted, s["features"]))
    plain = F.transform(kept, lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["base"].alias("base")))
    return found.withColumn("spans", plain).drop("found")


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts by kind, a digest of the fixed patterns, and all spans."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    base = F.filter("spans", lambda s: s["base"])
    return find_personal_data(docs).select(
        "doc_id",
        *(marks.count_kind(base, kind).alias(f"n_{kind}") for kind in KINDS),
        F.sha2(marks.digest_text(base), 256).alias("base_sha256"),
        marks.digest_text(F.col("spans")).alias("spans"),
    )
