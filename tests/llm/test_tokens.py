"""Jobs on tokens and phrases against plain-Python versions, on texts made up for the tests."""

import os
import random
import re
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest

from villus.llm import alignment, packing, phrases, tokens

ODD = [
    "", None, " ", "  two  blanks ", "a\n\nb\tc", "<|endoftext|> and <s> stay text", "Don't; it's 'S...", "x▁y", "é́ Ünï ÇA!!", "日本 語　x y",
    "naïve café , (ok)?", "12 345,67", "\x00\x1f", "ß" * 40, "A" * 3000, "word " * 2500, "Σ ΌΣΟΣ. x'LL", "🙂 🙂🙂",
]


@pytest.fixture(scope="module")
def texts():
    chance = random.Random(3)
    syllables = ["the", "in", "g", "É", "an", "St", "ñ", "x9", "'s", ",", ". ", " ", " ", " ", "\n", "!!", "’", "ing"]
    return [*ODD, *("".join(chance.choices(syllables, k=chance.randint(1, 300))) for _ in range(60)), "same text", "same text"]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, text, "clashes", i) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "id long, text string, ids string, part int").repartition(3)


@pytest.fixture(scope="module")
def folder():
    return os.environ["TOKENIZER_DIR"]


def test_alignment_equals_merging_each_text(spark, docs, texts, folder):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    paths = [f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model"]
    first = Tokenizer.from_file(paths[0])
    first.encode_special_tokens = True
    second = SentencePieceProcessor(model_file=paths[1])
    expected = {}
    for row, text in enumerate(texts):
        text = text or ""
        ids = [first.encode(" " + text, add_special_tokens=False).ids, second.encode(text)]
        parts = [[tokens.token_bytes(path)[i] for i in own] for path, own in zip(paths, ids, strict=True)]
        if not text or any(b"".join(own) != f" {text}".encode() for own in parts):
            expected[row] = ([], [], [], [], {})
            continue
        ends = [np.cumsum([len(part) for part in own]).tolist() for own in parts]
        spans = [list(zip([0, *own], own, strict=False)) for own in ends]
        links = Counter()
        for (a, b), x in zip(spans[0], ids[0], strict=True):
            for (c, d), y in zip(spans[1], ids[1], strict=True):
                if a < d and c < b:
                    links[(x << alignment.ID_BITS) + y] += 1
        both = sorted(set(ends[0]) & set(ends[1]))
        expected[row] = (*ids, *([own.index(end) + 1 for end in both] for own in ends), dict(links))
    found = {
        r.id: (r.tokens_a, r.tokens_b, r.ends_a, r.ends_b, dict(zip(r.links, r.times, strict=True)))
        for r in alignment.align_texts(docs, *paths).collect()
    }
    assert found == expected
    assert not alignment.align_texts(docs.limit(0), *paths).collect()


@pytest.mark.parametrize("held", [0, 3, 1000])
def test_link_scores_do_not_depend_on_how_many_links_tasks_hold(spark, held):
    link = {name: (a << alignment.ID_BITS) + b for name, a, b in (("x", 1, 1), ("y", 1, 2), ("z", 2, 1), ("v", 2, 3))}
    rows = [(0, ["x", "y"], [2, 1]), (1, ["x", "z"], [1, 5]), (2, ["v"], [1]), (3, [], []), (3, ["x"], [1])]
    rows = [(i, row, sorted(link[n] for n in names), [t for _, t in sorted(zip([link[n] for n in names], times, strict=True))]) for row, (i, names, times) in enumerate(rows)]
    aligned = spark.createDataFrame(rows, "id long, row long, links array<long>, times array<int>")
    found = {r.row: (r.count_sum, r.n_best) for r in alignment.score_links(aligned, held).collect()}
    assert found == {0: (2 * 3 + 1, 2), 1: (3 + 5, 6), 2: (1, 1), 3: (0, 0), 4: (3, 1)}


@pytest.mark.parametrize("limit", [64, 2048])
def test_packed_sequences_hold_every_document_whole(docs, texts, folder, limit):
    from tokenizers import Tokenizer

    path = f"{folder}/word_bpe_49k.json"
    tokenizer = Tokenizer.from_file(path)
    packed = packing.pack_documents(docs, path, limit)
    rows = sorted(packed.collect(), key=lambda r: (r.id, r.piece))
    found = defaultdict(list)
    for r in rows:
        assert r.start == len(found[r.id]) == r.piece * limit
        assert r.length == len(r.ids) <= limit
        found[r.id] += r.ids
    assert dict(found) == {i: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0] for i, text in enumerate(texts)}

    full = {r.sequence: r.ids for r in packing.sequences(packed).collect()}
    assert all(full[r.sequence][r.offset : r.offset + r.length] == r.ids for r in rows)
    total = sum(r.length for r in rows)
    assert sum(map(len, full.values())) == total and max(map(len, full.values())) <= limit
    assert len(full) <= -(-total // limit) + 1


def test_packing_nothing(docs, folder):
    assert not packing.pack_documents(docs.limit(0), f"{folder}/word_bpe_49k.json").collect()


def test_fullest_combination_is_the_best_of_all():
    chance = random.Random(1)
    for _ in range(200):
        counts = {n: chance.randint(1, 3) for n in sorted(chance.sample(range(1, 30), 5), reverse=True)}
        longest, sums = max(counts), {max(counts)}
        for length, count in counts.items():
            sums |= {s + length * k for s in sums for k in range(1, count + (length != longest))}
        uses = packing.fullest(counts, 40)
        assert uses[longest] >= 1 and all(n <= counts[length] for length, n in uses.items())
        assert sum(length * n for length, n in uses.items()) == max(s for s in sums if s <= 40)


def plain_phrases(rows, least, held, top):
    counts, sizes = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang, text = lang or "und", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", text):
            words = re.findall("[^\x20\x09]+", piece)
            sizes[lang] += len(words)
            counts[lang].update(tuple(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1))
    found = set()
    for lang, own in counts.items():
        frequent = {p: a for p, a in own.items() if len(p) > 1 and a >= least}
        inner = {q for p, a in frequent.items() if len(p) > 2 for q in (p[:2], p[1:]) if 100 * a >= held * own[q]}
        scored = []
        for p, a in frequent.items():
            if p not in inner:
                score, k = min((1_000_000 * a * a // (own[p[:k]] * own[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), own[p[:k]], own[p[k:]]))
        for rank, (score, a, p, left, rest) in enumerate(sorted(scored)[:top], 1):
            found.add((lang, rank, p.decode(), -a, left, rest, sizes[lang], -score))
    return found


@pytest.mark.parametrize("shards", [1, 3])
def test_phrases_equal_plain_counting(spark, shards):
    chance = random.Random(8)
    words = ["the", "Cat", "sat", "on", "é", "mat", "mat", "of", "\tiron", "will,", "x.", "\n", "so"]
    rows = [(chance.choice(["en", "fr", None]), " ".join(chance.choices(words, k=chance.randint(0, 80)))) for _ in range(80)]
    rows += [("en", None), ("en", ""), ("fr", ",,"), *[("de", "same words here again")] * 12]
    docs = spark.createDataFrame([(*row, 1) for row in rows], "lang string, text string, words int")
    found = {tuple(r) for r in phrases.mine_phrases(docs, least=4, top=30, shards=shards).collect()}
    assert found == plain_phrases(rows, 4, 50, 30)
    assert not phrases.mine_phrases(docs.limit(0)).collect()


def test_parts_of_a_long_text_count_each_phrase_once(monkeypatch):
    data = np.frombuffer(" ".join(f"w{i % 7} long" for i in range(500)).encode(), np.uint8)

    def every(n, at, hashes):
        return np.ones(len(at), bool)

    def counted():
        total = Counter()
        for part, carried in phrases._word_chunks(data):
            for found in phrases._phrases(part, carried, np.uint64(1), every, True):
                total.update(dict(zip(found["phrase"].to_pylist(), found["n"].to_pylist(), strict=True)))
        return total

    whole = counted()
    monkeypatch.setattr(phrases, "CHUNK_BYTES", 50)
    assert counted() == whole and whole["long"] == 500


def test_counting_moves_numbers_only():
    def every(n, at, hashes):
        return np.ones(len(at), bool)

    rows = pa.record_batch({"lang": ["en", "de"], "text": ["one two. one two", "one two"]})
    found = pa.Table.from_batches(phrases._scan(every, False)([rows]))
    assert found.schema.names == ["key", "n"]
    counts = Counter((key & 3, n) for key, n in zip(found["key"].to_pylist(), found["n"].to_pylist(), strict=True))
    assert counts == {(1, 2): 2, (2, 2): 1, (1, 1): 2, (2, 1): 1}


def test_groups_of_large_ids_are_spelled():
    one = {"tokens_a": [[300_000, 5]], "tokens_b": [[70_000]], "ends_a": [[2]], "ends_b": [[1]]}
    batch = pa.record_batch({"id": [1], **{k: pa.array(v, pa.list_(pa.int32())) for k, v in one.items()}, "links": [[1, 2]], "times": [[1, 1]]})
    (found,) = alignment._described([batch])
    assert found["groups_sha256"].to_pylist() == [sha256(b"300000,5|70000").hexdigest()]


def test_exact_ids_remember_fewer_chunks(monkeypatch):
    monkeypatch.setattr(tokens, "CACHED_EXACT_CHUNKS", 2)
    ids = tokens.ChunkIds(lambda chunks: [[chunk[0]] for chunk in chunks], [bytes([i]) for i in range(256)])
    for chunk in (b"a", b"b", b"c", b"d"):
        assert ids([chunk])[0].tolist() == [chunk[0]]
    assert len(ids.known) == 1
