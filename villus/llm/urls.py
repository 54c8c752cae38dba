"""URLs allowed or blocked, by rules and by likeness to those the rules judge.

Two character models, one of accepted and one of rejected URLs, predict every
character from up to four before it, with less context where little is known.
The mean difference of their log-likelihoods, held against a threshold
calibrated on URLs that neither has seen, decides where no rule does.  The
models are tables that grow with the URLs and are joined, never collected.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from villus.session import staged

CONTEXT = 4
ALPHABET = 64.0
CALIBRATION = 5  # one labelled URL in so many sets the threshold and trains no model
START, END = "\u0002", "\u0003"

# Verdict, host (with all its subdomains) and start of the path.
RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)
# Words in hosts of well-known kinds of spam: such URLs count as rejected in training.
SPAM_WORDS = ("casino", "pills", "porn", "spam", "viagra", "lottery", "xxx")

CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host(url: Column) -> Column:
    """What follows the first ://, up to the path, query or fragment, with A-Z in lower case."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), CAPITALS, SMALL)


def path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def address(url: Column) -> Column:
    """All that follows the first ://, query and fragment too, with A-Z in lower case in the host."""
    return F.concat(host(url), F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*(.*)", 1), F.lit("")))


def judge_by_rules(rules: Sequence[tuple[str, str, str]]) -> Column:
    """Struct of the longest rule that fits the columns host and path, and its verdict; null if none does."""
    cases = None
    for verdict, domain, start in sorted(rules, key=lambda r: (-len(r[1] + r[2]), r)):
        fits = (F.col("host") == domain) | F.col("host").endswith(f".{domain}")
        outcome = F.struct(F.lit(domain + start).alias("rule"), F.lit(verdict).alias("verdict"))
        cases = (F if cases is None else cases).when(fits & F.col("path").startswith(start), outcome)
    return F.lit(None).cast("struct<rule:string,verdict:string>") if cases is None else cases


def _grams(strings: DataFrame) -> DataFrame:
    """One row per character of the column string: it and the CONTEXT characters before it."""
    padded = F.concat(F.lit(START * CONTEXT), F.col("string"), F.lit(END))
    place = F.explode(F.sequence(F.lit(1), F.char_length("string") + 1))
    return strings.select("*", padded.alias("padded"), place.alias("place")).select(
        *strings.columns, F.substring(F.col("padded"), F.col("place"), F.lit(CONTEXT + 1)).alias("gram")
    )


def _preferences(counts: DataFrame) -> DataFrame:
    """Log-ratio of the two models for each gram, from columns gram, accepted and rejected (counts).

    Each order gives unseen characters the weight of the distinct characters it
    has seen in the context (Witten-Bell), spread as the order below predicts.
    """
    models = ("accepted", "rejected")
    lower = None
    for length in range(1, CONTEXT + 2):
        level = counts.groupBy(F.right("gram", F.lit(length)).alias("gram")).agg(*(F.sum(m).alias(m) for m in models))
        context = Window.partitionBy(F.substring("gram", 1, length - 1)) if length > 1 else Window.partitionBy(F.lit(0))
        level = level.select(
            "*",
            *(F.sum(m).over(context).alias(f"all_{m}") for m in models),
            *(F.sum((F.col(m) > 0).cast("int")).over(context).alias(f"kinds_{m}") for m in models),
        )
        if lower is not None:
            level = level.withColumn("shorter", F.right("gram", F.lit(length - 1))).join(lower, "shorter")
        chances = []
        for m in models:
            below = F.lit(1 / ALPHABET) if lower is None else F.col(f"below_{m}")
            known = F.col(f"all_{m}") + F.col(f"kinds_{m}")
            seen = (F.col(m) + F.col(f"kinds_{m}") * below) / known
            chances.append(F.when(known > 0, seen).otherwise(below).alias(f"below_{m}"))
        lower = level.select(F.col("gram").alias("shorter"), *chances)
    return lower.select(F.col("shorter").alias("gram"), F.log(F.col("below_accepted") / F.col("below_rejected")).alias("preference"))


def _threshold(scored: DataFrame) -> float:
    """The score that best parts the labelled strings, both classes weighing alike; 0 without both."""
    bins = scored.groupBy(F.round(F.greatest(F.lit(-20), F.least(F.lit(20), "score")), 2).alias("score")).agg(
        F.count_if(F.col("accept")).alias("good"), F.count_if(~F.col("accept")).alias("bad")
    )
    table = bins.toPandas().sort_values("score")  # 4,001 rows at most
    if not len(table) or not table["good"].sum() or not table["bad"].sum():
        return 0.0
    wrong = table["good"].cumsum() / table["good"].sum() - table["bad"].cumsum() / table["bad"].sum()
    best = int(wrong.to_numpy().argmin())
    scores = table["score"].to_numpy()
    return float(scores[best : best + 2].mean())


def score_urls(labelled: DataFrame) -> tuple[DataFrame, float]:
    """Score of each distinct string of `labelled` (columns string, accept: true, false or null), and the threshold.

    A string labelled both ways trains neither model.
    """
    both = labelled.groupBy("string").agg(F.min("accept").alias("least"), F.max("accept").alias("most"))
    strings = both.select("string", F.when(F.col("least") == F.col("most"), F.col("least")).alias("accept"))
    strings = strings.withColumn("calibrates", F.pmod(F.xxhash64("string"), F.lit(CALIBRATION)) == 0)
    grams = _grams(strings)
    trains = ~F.col("calibrates")
    counts = grams.groupBy("gram").agg(
        F.count_if(trains & F.col("accept")).alias("accepted"), F.count_if(trains & ~F.col("accept")).alias("rejected")
    )
    preferences = _preferences(staged(counts, "url-grams"))
    scores = grams.join(preferences, "gram").groupBy("string", "accept", "calibrates").agg(F.avg("preference").alias("score"))
    scores = staged(scores, "url-scores")
    return scores.select("string", "score"), _threshold(scores.where("calibrates and accept is not null"))


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str, str]] = RULES) -> DataFrame:
    """Add host, path, rule, verdict and score to pages (column url, and any others).

    The verdict is that of the longest fitting rule, else of the models, which
    read the query and fragment too.  Null URLs and those without :// have empty
    host and path and are blocked.
    Digits are alike to the models.  Columns named like the new ones are replaced.
    """
    kept = pages.drop("host", "path", "rule", "verdict", "score")
    parsed = kept.select("*", host(F.col("url")).alias("host"), path(F.col("url")).alias("path"))
    parsed = parsed.select("*", judge_by_rules(rules).alias("__ruled"))
    string = F.regexp_replace(address(F.col("url")), "[0-9]", "0")
    parsed = parsed.withColumn("__string", string)
    spam = F.col("host").rlike("|".join(SPAM_WORDS))
    accept = F.when(spam, False).otherwise(F.col("__ruled.verdict") == "allow")
    scores, threshold = score_urls(parsed.select(F.col("__string").alias("string"), accept.alias("accept")))
    judged = parsed.join(scores.withColumnRenamed("string", "__string"), "__string", "left")
    by_models = F.when((F.col("score") >= threshold) & (F.col("__string") != ""), "allow").otherwise("block")
    return judged.select(
        *kept.columns, "host", "path", "__ruled.rule", F.coalesce("__ruled.verdict", by_models).alias("verdict"), "score"
    )


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, and by which rule."""
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url")
    return judge_urls(pages).select("page_id", "host", "path", "rule", "verdict", "score")
