"""Jobs on whole documents against plain-Python versions, on words made up for the tests."""

import random
import re
from collections import defaultdict
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from villus.llm import contamination, language, mixing, near_duplicates, sharding, urls
from villus.llm.components import connected_components

VOCABULARY = [a + b for a in ("ka", "lo", "mi", "ré", "Su") for b in ("na", "to", "x1", "ß", "")]


@pytest.fixture(scope="module")
def texts():
    chance = random.Random(5)
    made = [" ".join(chance.choices(VOCABULARY, k=chance.randint(1, 60))) for _ in range(60)]
    for text in made[:20] * 3:  # near copies
        words = text.split()
        words[chance.randrange(len(words))] = "new"
        made.append(" ".join(words))
    return [*made, *made[:5], "a b", "A\tb", "", None, "...", "é" * 3]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "id long, text string").repartition(3)


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.mark.parametrize(("size", "percent"), [(4, 85), (5, 80)])
def test_near_duplicates_equal_all_pairs(docs, texts, size, percent):
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
        sets.append({tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set())
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) > 0:
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    found = {r.id: (r.n_shingles, r.component) for r in near_duplicates.group_near_duplicates(docs, size, percent).collect()}
    assert found == {i: (len(s), g) for i, (s, g) in enumerate(zip(sets, group, strict=True))}


def test_corpus_drops_copies_that_agree_to_80_percent(spark):
    words = [f"w{i}" for i in range(49)]  # one new word changes 5 of 45 shingles: 40 of 50 agree, on 4 words 42 of 50
    rows = [(1, " ".join(words)), (2, " ".join([*words[:20], "new", *words[21:]])), (3, "another text")]
    kept = near_duplicates.keep_one_of_each(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert sorted(r.doc_id for r in kept.collect()) == [1, 3]


def test_bitmap_never_rules_out_similar_sets(spark):
    one = {"n": 100, "m": 118, "bitmap": [0, 0, 0, 0], "bitmap_b": [2**17 - 1, 0, 0, 0]}
    frame = spark.createDataFrame([one, one | {"m": 117}], "n int, m int, bitmap array<long>, bitmap_b array<long>")
    assert [r[0] for r in frame.select(near_duplicates._may_match(85)).collect()] == [False, True]


def test_groups_meet_whichever_of_them_leads_a_bucket(spark):
    # 10 and 20 share three shingles; the component of each leads one bucket that the other's does not.
    rows = [(10, 1), (11, 1), (20, 1), (10, 2), (20, 2), (21, 2), (10, 3), (20, 3), (21, 3)]
    index = spark.createDataFrame([(a, 40, s) for a, s in rows], "a long, n int, shingle long")
    groups = [(a, low, low, 1, [0, 0, 0, 0]) for a, low in ((10, 10), (11, 10), (20, 20), (21, 20))]
    groups = spark.createDataFrame(groups, "a long, low long, high long, sets long, bitmap array<long>")
    assert [tuple(sorted(r)) for r in near_duplicates._open_pairs(index, groups, 85).collect()] == [(10, 20)]


def test_crowded_texts_that_differ_enough_are_not_compared(spark, monkeypatch):
    chance, rows = random.Random(8), []
    for i in range(24):  # texts that have most shingles in common, but not 85 %
        words = [f"w{j}" for j in range(700)]
        for j in range(chance.randrange(28), 700, 28):
            words[j] = f"own{i}-{j}"
        rows.append((i, " ".join(words)))
    compared, verify = [], near_duplicates._verify
    monkeypatch.setattr(near_duplicates, "_verify", lambda pairs, *rest: compared.append(pairs.count()) or verify(pairs, *rest))
    found = near_duplicates.group_near_duplicates(spark.createDataFrame(rows, "id long, text string")).collect()
    assert {r.id: r.component for r in found} == {i: i for i in range(24)}
    assert compared[1] == 0


def test_components_of_a_chain_and_a_ring(spark):
    links = [(i, i + 1) for i in range(1, 30)] + [(50, 52), (52, 51), (51, 50), (60, 60)]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.component for r in found} == {**dict.fromkeys(range(2, 31), 1), 51: 50, 52: 50}


def test_contamination_equals_brute_force(spark, docs, texts):
    items = [("long", " ".join(texts[3].split()[:20])), ("short", "ka-LO mina"), ("none", "..."), ("null", None), ("long2", texts[3])]
    split = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))
    windows = defaultdict(set)
    for name, text in items:
        words = split(text)
        for i in range(max(1, len(words) - 12) if words else 0):
            windows[tuple(words[i : i + 13])].add(name)
    wanted = {}
    for row, text in enumerate(texts):
        words, hit, names = split(text), set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(words) - size + 1):
                if own := windows.get(tuple(words[i : i + size])):
                    hit |= set(range(i, i + size))
                    names |= own
        wanted[row] = (len(words), len(hit), sorted(names), 0 < len(hit) and 20 * len(hit) >= len(words))
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    found = contamination.find_contamination(docs.withColumnRenamed("id", "doc_id"), benchmark).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, r["items"], r.contaminated) for r in found} == wanted
    clean = contamination.find_contamination(docs.withColumnRenamed("id", "doc_id"), benchmark.limit(0))
    assert clean.where("contaminated or n_hit > 0").isEmpty()


def test_contamination_groups_rows_without_their_texts(spark, docs):
    benchmark = spark.createDataFrame([("a", "ka-LO mina")], "item_id string, text string")
    found = contamination.find_contamination(docs.withColumnRenamed("id", "doc_id"), benchmark)
    plan = found._jdf.queryExecution().optimizedPlan().toString().splitlines()
    grouped = [line for line in plan if "Aggregate [row#" in line]
    assert grouped and not any(re.search(r"\bw#", line) for line in grouped)


def test_dropping_contaminated_documents_moves_no_texts(spark, docs, texts, scratch):
    spark.createDataFrame([("a", texts[3])], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs.withColumnRenamed("id", "doc_id").write.parquet(f"{scratch}/documents.parquet")
    kept = contamination.drop_contaminated(spark, spark.read.parquet(f"{scratch}/documents.parquet"), scratch)
    plan = kept._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan
    assert {3} <= set(range(len(texts))) - {r.doc_id for r in kept.collect()} < set(range(len(texts)))


def test_languages_and_switches(spark):
    rows = [("the cat and the dog", "en"), ("der hund und die katze", "de"), ("собака и кошка", "ru"), ("x", None), (None, "en")] * 20
    model = language.fit(spark.createDataFrame(rows, "text string, lang string"))
    mixed = "the dog and the cat " * 5 + "die katze und der hund " * 9
    odd = [(1, "кот"), (2, mixed), (3, None), (4, ""), (5, "12 — 3"), (5, "12 — 3")]
    found = language.identify(spark.createDataFrame(odd, "id int, text string"), model).collect()
    assert [r.lang_pred for r in found] == ["ru", "de", "und", "und", "und", "und"]
    assert [s.lang for s in found[1].spans] == ["en", "de"] and found[1].spans[1].start == 100


def test_languages_of_documents_not_learned_from(spark, data_dir):
    known = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").where("lang is not null").select("doc_id", "lang")
    found = language.document_languages(spark, f"{data_dir}/sf0.01").where("held_out").join(known, "doc_id")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97


def test_single_language_shortcut_equals_full_search():
    chance = np.random.default_rng(3)
    scores, text = chance.normal(0, 4, (400, 3)), np.repeat(np.arange(8), 50)
    wanted = np.concatenate([language.best_path(scores[text == i], 9.0) for i in range(8)])
    value = lambda path: sum(scores[text == i][np.arange(50), path[text == i]].sum() - 9 * (np.diff(path[text == i]) != 0).sum() for i in range(8))
    assert value(language._paths(scores, text, 9.0)) == pytest.approx(value(wanted))


def test_shortcut_sees_switches_between_two_other_languages():
    pair = np.array([[10.0, -10.0, 2.0], [-10.0, 10.0, 2.0]])
    assert language._paths(pair, np.zeros(2, int), 15.0).tolist() == [0, 1]
    scores, text = np.random.default_rng(4).normal(0, 6, (6000, 3)), np.repeat(np.arange(2000), 3)
    value = lambda own, path: own[np.arange(3), path].sum() - 15 * (np.diff(path) != 0).sum()
    found = language._paths(scores, text, 15.0).reshape(-1, 3)
    for own, path in zip(scores.reshape(-1, 3, 3), found, strict=True):
        assert value(own, path) == pytest.approx(max(value(own, np.array(p)) for p in product(range(3), repeat=3)))


def test_shards_are_even_and_slots_have_no_gaps(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/odd/documents.parquet")
    table = sharding.assign_shards(docs.withColumn("slot", F.lit("x")), 7).drop("text").toPandas()
    assert len(table) == docs.count()
    sizes = table.groupby("shard")["size"].sum()
    assert len(sizes) == 7 and sizes.max() < 1.02 * sizes.mean()
    assert all(sorted(own) == list(range(len(own))) for _, own in table.groupby("shard")["slot"])
    assert sharding.assign_shards(docs.limit(0), 7).isEmpty()


def test_mixture_repeats_small_sources_within_the_limit(spark):
    rows = [(i, "a b c", "big") for i in range(800)] + [(1000 + i, "a b", "small") for i in range(100)] + [(5000, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = mixing.mix_sources(docs, max_repeats=3.0).toPandas()
    times = found.groupby("doc_id").size()
    assert set(times.index) == {r[0] for r in rows} and times.max() == 3
    assert found["position"].between(0, 1).all()
    assert (times[times.index < 1000] == 1).all()
    assert mixing.mix_sources(docs.limit(0)).isEmpty()


def test_urls_follow_the_longest_rule(spark):
    pages = [
        "https://A.example.ORG/en/12?x", "http://example.org/es/1", "http://x.com/fr/", "http://x.com/de/#a", "http://notorg/", "http://org",
        "http://a.net/p", None, "no scheme", "http://a.net/p",
    ]
    found = urls.judge_urls(spark.createDataFrame(list(enumerate(pages)), "page_id int, url string")).orderBy("page_id").collect()
    assert [r.rule for r in found] == ["example.org/en/1", "example.org/es/", "com/fr/", "com/de/", None, None, None, None, None, None]
    assert [r.verdict for r in found[:4]] == ["block", "block", "allow", "block"] and found[0].host == "a.example.org"
    assert (found[7].host, found[7].path, found[7].verdict) == ("", "", "block")


def test_urls_that_differ_in_their_query_only_are_told_apart(spark):
    pages = [f"http://{site}.{end}" for i in range(60) for site, end in ((f"s{i:b}", f"org/?view=article{i}"), (f"s{i:b}.spam", f"net/?buy=cheap{i}"))]
    pages += ["http://a.net/p?view=article", "http://a.net/p?buy=cheap", "http://a.net/p#buy=cheap"]
    found = urls.judge_urls(spark.createDataFrame([(u,) for u in pages], "url string")).where("host = 'a.net'").collect()
    assert {r.url[14:]: r.verdict for r in found} == {"?view=article": "allow", "?buy=cheap": "block", "#buy=cheap": "block"}
    assert {r.path for r in found} == {"/p"}


def test_common_shingles_are_counted_over_fewer_long_texts(monkeypatch):
    batch = pa.record_batch({"text": ["a b c", "a b d", "a b d", "x a b", None, "a b e"]})

    def counts():
        return [found["n"].to_pylist() for found in near_duplicates._common(2)([batch])]

    assert counts() == [[4]]
    monkeypatch.setattr(near_duplicates, "SHINGLES_AT_ONCE", 4)
    assert counts() == [[2], [2], []]
