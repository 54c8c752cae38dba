"""The corpus pipeline on texts made up for the tests, with columns named like those its stages compute."""

import json
import random

import pytest

import corpus_pipeline

CLASHING = ["score", "spans", "lang_pred", "tokens", "pass", "position", "budget", "before", "size", "text_crc32", "found", "copy", "n_words"]
WORDS = {"en": ["the", "water", "with", "house", "when", "this", "over"], "de": ["der", "wasser", "mit", "haus", "wenn", "diese", "über"]}


@pytest.fixture()
def folder(spark, scratch):
    chance = random.Random(4)
    rows = [(i, " ".join(chance.choices(WORDS[lang], k=40)), lang, chance.choice("xxxy")) for i in range(60) for lang in WORDS]
    rows = [(2 * n + (lang == "de"), text, lang, source) for n, (_, text, lang, source) in enumerate(rows)]
    item = " ".join(f"item{i} water" for i in range(10))
    rows += [(1000, item, "en", "x"), (None, item, "en", "x"), (None, "the house with water", "en", None), (1001, None, "en", "x")]
    rows += [(1002, "", None, "x"), (1003, "... 12", "en", "y"), (1004, rows[0][1], "en", "x"), rows[3], rows[3]]
    columns = "doc_id long, text string, lang string, source string, " + ", ".join(f"`{c}` string" for c in CLASHING)
    rows = [(*row, *(f"{c} {i}" for c in CLASHING)) for i, row in enumerate(rows)]
    spark.createDataFrame(rows, columns).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([("b1", item)], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")
    return scratch, rows


def test_stages_return_the_rows_they_were_given(spark, folder):
    folder, rows = folder
    found = corpus_pipeline.run(spark, folder)
    assert found.columns == ["doc_id", "text", "lang", "source", *CLASHING, "shard", "slot"]
    found = [tuple(r)[:-2] for r in found.collect()]
    assert set(found) <= set(rows)
    gone = {json.dumps(r[:2]) for r in set(rows) - set(found)}
    dropped = [r[:2] for r in rows if r[0] in (1000, 1001, 1002, 1003, 1004) or r[:2] == (None, rows[120][1])]
    assert gone == {json.dumps(r) for r in dropped}


def test_pipeline_takes_empty_tables(spark, folder, scratch):
    folder, _ = folder
    spark.read.parquet(f"{folder}/documents.parquet").limit(0).write.parquet(f"{scratch}/none/documents.parquet")
    spark.read.parquet(f"{folder}/benchmark.parquet").write.parquet(f"{scratch}/none/benchmark.parquet")
    assert not corpus_pipeline.run(spark, f"{scratch}/none").collect()
