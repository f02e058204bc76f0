"""Token store, mixing, decontamination, duplicates and passages against brute force on made-up rows."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from churnlab.llm import decontamination, elias_fano, mixing, near_duplicates, repeated_substrings, token_store
from churnlab.llm.tokenizing import PieceEncoder

DOCS = "doc_id long, text string, source string"


def text_of(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(n))


@pytest.mark.parametrize("n, top", [(0, 1), (1, 0), (1, 9), (700, 3), (3000, 10**9), (2000, 0)])
def test_elias_fano_round_trip(n, top):
    values = np.sort(np.random.default_rng(n).integers(0, top + 1, n))
    coded = elias_fano.EliasFano.encode(values)
    assert (coded.values() == values).all() and all(coded[i] == v for i, v in enumerate(values))


def test_token_store_holds_the_tokenizers_ids(spark):
    texts = ["Hello  world,\n\n it's é à 12 3.", None, "", " <|endoftext|> x", "  a  b  ", "naïve café. " * 3000, "same", "same"]
    df = spark.createDataFrame([(i if i < 7 else 6, t, "s") for i, t in enumerate(texts)] + [(None, "no id", "s")], DOCS)
    got = sorted(map(tuple, token_store.store_tokens(df).collect()), key=lambda r: r[1])
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    start = 0
    for found, (i, text) in zip(got, [(None, "no id"), *[(min(i, 6), t) for i, t in enumerate(texts)]], strict=True):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        assert found == (i, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert token_store.store_tokens(df.limit(0)).count() == 0


def test_encoder_learns_a_word_once_whatever_stands_around_it():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encoder, tokenizer = PieceEncoder(path), Tokenizer.from_file(path)
    texts = ["a café café### café&& café.\ncafé", "an Inn\nInn Inn$$$ Inn*\n\nInn", "2× 3×. it's <|endoftext|>## ÷, é\u0301."]
    ids, counts = encoder.encode(pa.array(texts))
    assert [part.tolist() for part in np.split(ids, np.cumsum(counts)[:-1])] == [tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
    assert sorted(p.decode() for p in encoder._slot if b"caf" in p) == [" café", "café"]


def test_mix_meets_its_targets(spark):
    rng = random.Random(3)
    sizes = {"a": 400, "b": 30, "c": 200, None: 100}
    rows = [(i, " ".join(["w"] * rng.randint(0, 40)), s) for s, n in sizes.items() for i in range(n)]
    df = spark.createDataFrame(rows + rows[:1], DOCS)
    mixed = mixing.mix(mixing.size_up(df, "mix"), "mix").select("source", "mix.*").toPandas()
    for _, own in mixed.groupby("source", dropna=False):
        assert own["size"].sum() == own.source_size.iloc[0]
        assert abs((own["size"] * own.times).sum() - own.target.iloc[0]) <= 41
        assert own.times.max() <= 3
    by = mixed.groupby("source", dropna=False).target.first()
    assert by.sum() == pytest.approx(mixed["size"].sum()) and by["b"] == 3 * mixed[mixed.source == "b"]["size"].sum()
    key = lambda d: sorted(map(str, d.collect()))
    assert key(mixing.mixed_documents(df)) == key(mixing.mixed_documents(df.repartition(5)))
    assert mixing.mixed_documents(df.limit(0)).count() == 0


def test_shorter_documents_make_up_for_long_ones(spark):
    rng = random.Random(5)
    rows = [(i, " ".join(["w"] * (3_000 if i % 20 == 0 else rng.randint(20, 200))), f"s{i % 3}") for i in range(240)]
    rows.append((240, None, "s0"))
    mixed = mixing.mix(mixing.size_up(spark.createDataFrame(rows, DOCS), "mix"), "mix").select("source", "mix.*").toPandas()
    for _, own in mixed.groupby("source"):
        assert (own["size"] * own.times).sum() == pytest.approx(own.target.iloc[0], rel=0.01)
        passes = own.target.iloc[0] // own["size"].sum()
        assert own.times[own["size"] > 0].between(passes, min(3, passes + 1)).all()


def test_wand_finds_all_items_above_the_threshold():
    rng = random.Random(4)
    words = [f"w{i}".encode() for i in range(60)]
    items = [(i, rng.choices(words, k=8), rng.choices(words, k=6)) for i in range(300)]
    index = decontamination.ItemIndex(items)
    for _ in range(50):
        terms = set(rng.sample(range(len(index.term)), 12))
        full = {}
        for t in terms:
            for item, weight in zip(index.items[t], index.weights[t]):
                full[item] = full.get(item, 0) + weight
        for least in (0.1, 0.3, 0.6):
            got = {i: pytest.approx(s) for i, s in index.search(terms, least)}
            assert got == {i: s for i, s in full.items() if s >= least}


def test_leaks_need_question_and_answer(spark):
    rng = random.Random(5)
    items = [(i, text_of(rng, 30), text_of(rng, 10)) for i in range(40)]
    bench = spark.createDataFrame([*items, (99, None, None)], "item_id long, text string, answer string")
    rows = [(1, text_of(rng, 500) + " " + items[7][1].upper() + ". " + items[7][2] + " " + text_of(rng, 90), "s"),
            (2, text_of(rng, 50) + " " + items[8][1], "s"), (3, text_of(rng, 50), "s"), (4, None, "s"), (5, "", "s")]
    found = decontamination.find_leaks(spark.createDataFrame(rows, DOCS), bench, "hits")
    assert {r["doc_id"]: [h["item_id"] for h in r["hits"]] for r in found.collect()} == {1: [7], 2: [], 3: [], 4: [], 5: []}
    assert decontamination.find_leaks(spark.createDataFrame(rows, DOCS), bench.limit(0), "hits").where("size(hits) > 0").count() == 0


def test_a_large_benchmark_is_searched_in_passes(spark, monkeypatch):
    rng = random.Random(14)
    items = [(i, text_of(rng, 30)) for i in range(40)]
    bench = spark.createDataFrame(items + items[:5], "item_id long, text string")
    rows = [(i % 30, f"{text_of(rng, 40)} {items[i % 30][1]} {items[i % 30 + 9][1]}", "s") for i in range(31)] + [(50, None, "s"), (51, "", "s")]
    docs = spark.createDataFrame(rows, DOCS).withColumnsRenamed({"source": "found"})
    monkeypatch.setattr(decontamination, "INDEX_ITEMS", 15)
    found = decontamination.find_leaks(docs, bench, "hits")
    assert found.columns == [*docs.columns, "hits"]
    got = sorted((r["doc_id"], sorted(h["item_id"] for h in r["hits"])) for r in found.collect())
    assert got == sorted((d, [d, d + 9] if d < 50 else []) for d, *_ in rows)


def test_short_answers_and_items_are_found(spark):
    rng = random.Random(13)
    questions = [text_of(rng, 12) for _ in range(8)]
    answered = [(i, questions[i], text_of(rng, i % 4 + 1)) for i in range(8)]
    whole = [(i, text_of(rng, n), None) for i, n in enumerate((2, 4, 5, 7, 9), 8)]
    bench = spark.createDataFrame([*answered, *whole], "item_id long, text string, answer string")
    leaked = [(i, f"{text_of(rng, 40)} {q} {a or ''} {text_of(rng, 40)}", "s") for i, q, a in [*answered, *whole]]
    clean = [(100 + i, f"{text_of(rng, 40)} {q}", "s") for i, q, _ in answered] + [(200, " and ".join(whole[1][1].split()), "s")]
    found = decontamination.find_leaks(spark.createDataFrame(leaked + clean, DOCS), bench, "hits")
    assert {r["doc_id"]: [h["item_id"] for h in r["hits"]] for r in found.collect()} == {i: [i] if i < 100 else [] for i, *_ in leaked + clean}


def test_near_duplicate_groups_match_brute_force(spark):
    rng = random.Random(6)
    texts: list = [None, "", " \n ", "one two", "One two", "one two three"]
    for _ in range(15):
        base = text_of(rng, 120).split()
        for k in (0, 0, 1, 2, 3, 5, 8):
            copy = list(base)
            for at in rng.sample(range(len(base)), k):
                copy[at] = "edited"
            texts.append(" ".join(copy))
    df = spark.createDataFrame([(i, t, "s") for i, t in enumerate(texts)], DOCS)
    shingles = lambda w: {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    sets = [shingles((t or "").lower().split()) for t in texts]
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= 80 * len(a | b):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in near_duplicates.find_groups(df).collect()}
    assert got == {i: (len(s), g, g == i) for i, (s, g) in enumerate(zip(sets, group))}
    assert near_duplicates.keep_one_of_each(df).count() == len(set(group))
    assert near_duplicates.keep_one_of_each(df.limit(0)).count() == 0


@pytest.mark.parametrize("group", [1, 1_000])
@pytest.mark.parametrize("keep_first", [True, False])
def test_repeated_strings_match_brute_force(spark, monkeypatch, keep_first, group):
    monkeypatch.setattr(repeated_substrings, "GROUP", group)
    rng, length = random.Random(7), 60
    shared = [text_of(rng, 20) for _ in range(4)]
    texts = [text_of(rng, 8) + rng.choice(shared)[rng.randint(0, 60):] + text_of(rng, 9) for _ in range(30)]
    texts += [texts[0], None, "", "ab" * 200, "é" * 100, shared[0] + shared[0]]
    df = spark.createDataFrame([(i, t, "s") for i, t in enumerate(texts)], DOCS)
    data = [(t or "").encode() for t in texts]
    places: dict = {}
    for i, b in enumerate(data):
        for k in range(len(b) - length + 1):
            places.setdefault(b[k:k + length], []).append((i, k))
    want = {}
    for i, b in enumerate(data):
        gone = {k + d for k in range(len(b) - length + 1) for d in range(length)
                if len(places[b[k:k + length]]) > 1 and not (keep_first and places[b[k:k + length]][0] == (i, k))}
        want[i] = (len(gone), sum(k - 1 not in gone for k in gone), bytes(c for k, c in enumerate(b) if k not in gone))
    got = {r["doc_id"]: (r["n_removed"], r["n_spans"], bytes(r["kept"])) for r in repeated_substrings.remove_repeats(df, length, keep_first).collect()}
    assert got == want
    assert repeated_substrings.remove_repeats(df.limit(0)).count() == 0


def test_members_outside_the_hubs_group_meet_all_others(spark):
    large = spark.createDataFrame([(0, 7, i, 10 - i) for i in range(1, 6)], "band int, key long, doc_id long, reach long")
    hubs = spark.createDataFrame([(0, 7, 1)], "band int, key long, hub long")
    groups = spark.createDataFrame([(1, 1), (2, 1), (3, 1)], "doc_id long, component long")
    rows = spark.createDataFrame([(i, "one text that all of them have") for i in range(1, 6)], "doc_id long, text string")
    pairs = near_duplicates.stray_candidates(large, hubs, groups, rows, 5, 80).collect()
    assert sorted(map(tuple, pairs)) == [(1, 4), (1, 5), (2, 4), (2, 5), (3, 4), (3, 5), (4, 5)]


def test_similar_pairs_in_a_large_family_are_found(spark):
    rng = random.Random(12)
    template, texts = text_of(rng, 177), []
    for _ in range(60):  # 0.79 alike across pairs, over 0.8 within
        both = text_of(rng, 4)
        texts += [f"{template} {both} {text_of(rng, 19)}" for _ in range(2)]
    df = spark.createDataFrame([(i, t, "s") for i, t in enumerate(texts)], DOCS)
    got = {r["doc_id"]: r["component_id"] for r in near_duplicates.find_groups(df).collect()}
    assert got == {i: i - i % 2 for i in range(len(texts))}
