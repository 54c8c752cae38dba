"""A training mixture of sources at tempered weights.

Each source's share of tokens is raised to an exponent between 0 (all sources
alike) and 1 (as they come).  The exponent is the smallest that keeps within a
repetition limit and, if one is given, an entropy of the mixture.  Sources then
fill their budgets block by block, in an order drawn anew for every pass.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from villus.llm import texts
from villus.session import staged

MAX_REPEATS = 2.0
LEAST_BLOCKS = 64
BLOCK_TOKENS = 20_000_000
SECTIONS, ROUNDS = 16, 5  # each round looks at 16 exponents at once: 16**5 steps in all


def _measures(totals: DataFrame, exponents: list[float]) -> list[tuple[float, float]]:
    """Entropy of the mixture and most passes over any source, for each exponent, in one job."""
    share = F.col("share")
    row = totals.agg(
        F.min(share).alias("least"),
        F.max(share).alias("most"),
        *(F.sum(F.pow(share, F.lit(a))).alias(f"z{i}") for i, a in enumerate(exponents)),
        *(F.sum(F.pow(share, F.lit(a)) * F.log(share)).alias(f"l{i}") for i, a in enumerate(exponents)),
    ).first()
    return [
        (math.log(row[f"z{i}"]) - a * row[f"l{i}"] / row[f"z{i}"], (row["most"] / row["least"]) ** (1 - a))
        for i, a in enumerate(exponents)
    ]


def find_exponent(totals: DataFrame, max_repeats: float, entropy: float | None = None) -> float:
    """The smallest exponent in [0, 1] within the limits.

    `totals` has the column share.  The largest source is passed once, so the
    smallest is repeated most.  Entropy falls and repeats fall as the exponent
    grows; both conditions hold from some exponent on.
    """
    low, high = 0.0, 1.0
    for _ in range(ROUNDS):
        steps = [low + (high - low) * i / SECTIONS for i in range(SECTIONS + 1)]
        fits = [r <= max_repeats * (1 + 1e-9) and (entropy is None or h <= entropy) for h, r in _measures(totals, steps)]
        first = fits.index(True) if True in fits else SECTIONS
        low, high = steps[max(0, first - 1)], steps[first]
    return high


def mix_sources(docs: DataFrame, max_repeats: float = MAX_REPEATS, entropy: float | None = None) -> DataFrame:
    """Rows of docs (columns doc_id, text, source, and any others) as often as the mixture wants them.

    Every row comes at least once; a row of a small source comes up to
    `max_repeats` times, in passes numbered from 0 (column pass).  Column
    position, from 0 to 1, sorts the rows so that all sources run evenly from
    start to end.  `entropy` (nats) caps how even the mixture may get.  A null
    source is a source of its own; null and empty texts hold no token and count
    as one.  Columns named pass, position or tokens are replaced.
    """
    drawn = _draw(texts.set_aside(docs, "doc_id", "text", "source"), max_repeats, entropy)
    return texts.take_back(drawn, docs.columns, "tokens", "pass", "position")


def _draw(docs: DataFrame, max_repeats: float = MAX_REPEATS, entropy: float | None = None) -> DataFrame:
    tokens = F.greatest(F.lit(1), F.coalesce(F.regexp_count("text", F.lit(r"\S+")), F.lit(0))).cast("long")
    key = F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit(""))
    rows = docs.select("*", tokens.alias("tokens"), key.alias("__source"))
    size = rows.select("tokens", "__source", "doc_id")
    total = size.agg(F.coalesce(F.sum("tokens"), F.lit(0))).first()[0]
    blocks = max(LEAST_BLOCKS, total // BLOCK_TOKENS)
    block = F.pmod(F.xxhash64("doc_id"), F.lit(blocks)).alias("__block")
    held = staged(size.groupBy("__source", block).agg(F.sum("tokens").alias("held")), "source-blocks")

    sources = held.groupBy("__source").agg(F.sum("held").alias("available"))
    totals = sources.select("*", (F.col("available") / F.lit(max(total, 1))).alias("share"))
    exponent = find_exponent(totals, max_repeats, entropy) if total else 1.0
    most = totals.agg(F.max("share")).first()[0] or 1.0
    budget = F.round(F.col("available") * F.pow(F.col("share") / F.lit(most), F.lit(exponent - 1))).cast("long")
    budgets = totals.select("__source", "available", F.greatest("available", budget).alias("budget"))

    # Blocks in the order of each pass, and the tokens before each.
    passes = F.explode(F.sequence(F.lit(0), F.ceil(F.col("budget") / F.col("available")).cast("int") - 1))
    turns = held.join(budgets, "__source").select("*", passes.alias("pass"))
    order = Window.partitionBy("__source").orderBy("pass", F.xxhash64("__source", "pass", "__block"), "__block")
    turns = turns.select("*", (F.sum("held").over(order) - F.col("held")).alias("before")).where("before < budget")

    inside = Window.partitionBy("__source", "__block", "pass").orderBy(F.xxhash64("doc_id", "pass"), "doc_id")
    drawn = rows.select("*", block).join(turns.drop("held", "available"), ["__source", "__block"])
    start = F.col("before") + F.sum("tokens").over(inside) - F.col("tokens")
    drawn = drawn.select("*", start.alias("__start")).where(F.col("__start") < F.col("budget"))
    position = F.col("__start") / F.col("budget")
    return drawn.select(*rows.drop("__source").columns, "pass", position.alias("position"))


def document_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """The mixture of all documents, by id, source, pass and position."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "source")
    return mix_sources(docs).select("doc_id", "source", "tokens", "pass", "position")


def mixed_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mixture wants them, all columns unchanged."""
    return texts.take_back(_draw(texts.set_aside(docs, "doc_id", "text", "source")), docs.columns)
