"""Each corpus operator against a plain version of itself, on small rows with odd ones among them."""

from __future__ import annotations

import hashlib
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from wattline.llm import bpe, chat, neighbours, packing, quality, simhash, suffix_dedup, token_files, toxicity, warc
from wattline.llm.encoding import tokenizer_file

WORDS = "the of and meter reads power every hour while voltage stays near its level until evening".split()
SCHEMA = "doc_id long, text string, lang string, n_words string"


def _text(seed: int, words: int) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + pick.choice(["", "s", "ly", ",", ".\n"]) for _ in range(words))


@pytest.fixture(scope="module")
def rows():
    """Documents made up for the tests: copies, quotes, stutter, nulls, repeated rows and a column named like a result."""
    shared = _text(99, 60)
    texts = [_text(i, 20 + 9 * i) for i in range(12)]
    texts += [texts[3], texts[4] + " more", "left " + shared + " one", "right " + shared + " two", shared, "ha " * 300, "", None, "  \n\t ",
              "Crème brûlée 東京 😀 <|endoftext|> it's\x1c" * 9, _text(7, 9000),
              # Letters that turn into a letter and a mark, before punctuation.
              "İ. aİ, क़. ख़! ড়, ড়; אּ."]
    found = [(i, t, "en", "x") for i, t in enumerate(texts)]
    return [*found, found[2], (None, texts[5], None, None), (3, "another text under a used id", "en", "x")]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


def test_token_files_hold_every_id_in_order(spark, docs, rows, tmp_path):
    tokenizer = Tokenizer.from_str(tokenizer_file("word_bpe_49k.json"))
    written = token_files.write_token_files(docs, str(tmp_path / "t"), tokenizer_file("word_bpe_49k.json"), 49_408, 1)
    found = token_files.read_token_files(written, token_files.digests, token_files.DIGESTS).orderBy("start").collect()
    crc = lambda text: zlib.crc32(np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [1], "<u4").tobytes())
    assert sorted(r.ids_crc32 for r in found) == sorted(crc(r[1]) for r in rows)
    assert [r.start for r in found] == np.cumsum([0, *(r.n_tokens for r in found[:-1])]).tolist()
    ids = [-1 if r.doc_id is None else r.doc_id for r in found]
    assert ids == sorted(ids)


@pytest.mark.parametrize("bits", [1, 7, 16, 17, 24, 32])
def test_packed_ids_come_back(bits):
    ids = np.random.default_rng(1).integers(0, 1 << bits, 1001).astype(np.uint32)
    assert (token_files.unpack(token_files.pack(ids, bits), bits, len(ids)) == ids).all()


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_automaton_encodes_as_the_library(docs, rows, name):
    tokenizer = Tokenizer.from_str(tokenizer_file(name))
    found = bpe.encode_documents(docs, tokenizer_file(name)).collect()
    want = [tokenizer.encode(r[1] or "", add_special_tokens=False).ids for r in rows]
    assert sorted(r.ids for r in found) == sorted(want)
    assert all(r.decoded == tokenizer.decode(r.ids, skip_special_tokens=False) for r in found)


def test_short_sequences_cut_long_sentences(docs):
    pieces = packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.json"), 0, capacity=100)
    assert pieces.agg(F.max(F.col("offset") + F.col("length"))).first()[0] <= 100


def test_nothing_is_toxic_where_nothing_is_labelled(spark, docs, rows):
    chain = toxicity.fit_chain(docs, spark.createDataFrame([], "doc_id long, toxic int"), ["toxic"])
    assert toxicity.keep_civil(docs, chain).count() == len(rows)


def test_sequences_are_gapless_and_hold_every_token_once(docs, rows):
    pieces = packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.json"), 0, capacity=256).toPandas()
    for _, sequence in pieces.sort_values("offset").groupby("sequence_id"):
        ends = (sequence.offset + sequence.length).tolist()
        assert sequence.offset.tolist() == [0, *ends[:-1]] and ends[-1] <= 256
    assert len(pieces[pieces.start == 0]) == len(rows)
    assert pieces.length.sum() == pieces[pieces.start == 0].doc_tokens.sum()


def test_chosen_cuts_cost_least():
    places, costs = np.array([0, 3, 5, 8, 12, 13, 16, 21]), np.array([0, 2, 0, 24, 2, 0, 2, 0])

    def cost(cuts):
        sizes = np.diff(places[list(cuts)])
        return sum(0 if s & (s - 1) == 0 else 8 - s for s in sizes) + costs[list(cuts)].sum() + packing.WINDOW_COST * len(sizes)

    every = [[0, *(i for i in range(1, 7) if m >> i & 1), 7] for m in range(0, 128, 2)]
    least = min(cost(c) for c in every if np.diff(places[c]).max() <= 8)
    assert cost(np.searchsorted(places, packing.choose_cuts(places, costs, 8))) == least


@pytest.mark.parametrize("name_pieces", [suffix_dedup.NAME_PIECES, 1])
def test_repeated_strings_go_and_first_ones_stay(docs, rows, name_pieces):
    numbered = docs.filter("doc_id is not null and not text <=> 'another text under a used id'").dropDuplicates(["doc_id"])
    found = {r.doc_id: (r.n_removed, r.n_spans, bytes(r.kept)) for r in
             suffix_dedup.without_repeats(numbered, name_pieces).select("row.doc_id", "n_removed", "n_spans", "kept").collect()}
    seen: set[bytes] = set()
    for doc_id, text, *_ in rows[:-3]:
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for i in range(len(data) - 99):
            if data[i:i + 100] in seen:
                gone[i:i + 100] = True
            seen.add(data[i:i + 100])
        runs = int((np.diff(np.concatenate([[0], gone])) == 1).sum())
        assert found[doc_id] == (gone.sum(), runs, bytes(np.frombuffer(data, np.uint8)[~gone]))


def test_archives_give_back_every_page(spark, tmp_path):
    long, short = "<p>é</p>" * 200, "<p>short</p>"
    pages = [(1, "http://a/ b\r\n", long), (2, None, long), (5, "http://c", long), (3, "http://d", short), (4, "http://e", short), (6, "", None), (None, "x", long)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    found = {r.page_id: r for r in warc.read_archives(warc.write_archives(table, str(tmp_path / "w"))).collect()}
    assert {i: r.refers_to for i, r in found.items()} == {1: 5, 2: 5, 5: None, 3: None, 4: None, 6: None, None: 5}
    assert all(found[i].payload_digest == hashlib.sha1((h or "").encode()).hexdigest() for i, _, h in pages)
    assert found[5].html == long and found[1].html is None and found[6].payload_bytes == 0


@pytest.mark.parametrize("crowd", [simhash.CELL_POINTS, 1])
def test_fingerprints_within_two_bits_share_a_component(spark, monkeypatch, crowd):
    monkeypatch.setattr(simhash, "CELL_POINTS", crowd)
    pick = random.Random(5)
    points = {pick.getrandbits(64) for _ in range(40)}
    for p in list(points)[:20]:
        for _ in range(6):
            p ^= 1 << pick.randrange(64) | 1 << pick.randrange(64)
            points.add(p)
    points = sorted(p - (1 << 64) if p >> 63 else p for p in points)
    group = {p: p for p in points}
    before = None
    while group != before:
        before = dict(group)
        for a in points:
            for b in points:
                if ((a ^ b) & (2**64 - 1)).bit_count() <= 2:
                    group[a] = group[b] = min(group[a], group[b])
    links = simhash.fingerprint_links(spark.createDataFrame([(p,) for p in points], "point long"), 2)
    found = {r.node: r.component for r in simhash.connected_components(links).collect()}
    assert {p: found.get(p, p) for p in points} == group


def test_copies_keep_their_first_document(docs):
    kept = simhash.keep_first(docs)
    assert kept.columns == docs.columns
    found = [(r.doc_id, r.text) for r in kept.collect()]
    ids = [i for i, _ in found]
    assert len(found) == len(set(found)) and 3 in ids and 12 not in ids and None not in ids
    assert (3, "another text under a used id") in found and all(ids.count(i) == 1 for i in ids if i != 3)


def test_different_texts_stay_whatever_their_ids(spark):
    # Made-up documents: five without an id, five under one id, and a copy of each with a larger id.
    texts = [_text(i, 80) for i in range(10)]
    table = [(None if i < 5 else 7, t, "en", "x") for i, t in enumerate(texts)]
    table += [*table, *((100 + i, t, "en", "x") for i, t in enumerate(texts))]
    kept = simhash.keep_first(spark.createDataFrame(table, SCHEMA).repartition(3)).collect()
    assert sorted((r.doc_id, r.text) for r in kept) == sorted((100 + i if i < 5 else 7, t) for i, t in enumerate(texts))
    kept = simhash.keep_first(spark.createDataFrame(table[:20], SCHEMA).repartition(3)).collect()
    assert sorted(r.text for r in kept) == sorted(texts)


def test_toxicity_is_learnt_from_words(spark):
    # Invented insults: the words mean nothing outside this test.
    bad = ["grobnik", "flurze"]
    text = lambda i: _text(i, 60) + (" " + bad[i // 4 % 2] if i % 4 == 0 else "")
    table = spark.createDataFrame([(i, text(i)) for i in range(400)] + [(900, None), (None, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 8 == 0), int(i % 4 == 0)) for i in range(300)] + [(None, 1, 1)], "doc_id long, insult int, toxic int")
    kept = {r.doc_id for r in toxicity.keep_civil(table, toxicity.fit_chain(table, labels, ["insult", "toxic"])).collect()}
    assert {i for i in range(300, 400) if i % 4} <= kept and not {i for i in range(300, 400) if i % 4 == 0} & kept and 900 in kept


def test_nearest_vectors_are_found(spark):
    vectors = np.random.default_rng(3).normal(size=(3000, 16)).astype(np.float32)
    vectors[50:80] = vectors[50]
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    odd = [(5000, None), (5001, [0.0] * 16), (5002, [float("nan")] * 16), (None, [1.0] * 16)]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] + odd, "vec_id long, embedding array<float>")
    found = neighbours.nearest(table, table.filter("vec_id % 50 = 0"), 10).toPandas().sort_values(["query_id", "rank"])
    exact, hits = vectors.astype(float) @ vectors.astype(float).T, 0
    for query, group in found.groupby("query_id"):
        exact[query, query] = -np.inf
        hits += len(set(np.argsort(-exact[query], kind="stable")[:10]) & set(group.vec_id))
    assert len(found) == 600 and hits >= 0.9 * 600
    assert found[found.query_id == 50].vec_id.tolist() == list(range(51, 61))


def test_copies_of_a_vector_hide_no_neighbours(spark):
    vectors = np.random.default_rng(4).normal(size=(6000, 16)).astype(np.float32)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    vectors[::2] = vectors[0]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>")
    found = neighbours.nearest(table, table.filter("vec_id % 60 in (0, 1)"), 10).toPandas().sort_values(["query_id", "rank"])
    exact, hits, asked = vectors.astype(float) @ vectors.astype(float).T, 0, 0
    for query, group in found.groupby("query_id"):
        exact[query, query] = -np.inf
        best = np.argsort(-exact[query].round(9), kind="stable")[:10]
        if query % 2:
            hits, asked = hits + len(set(best) & set(group.vec_id)), asked + 10
        else:
            assert group.vec_id.tolist() == best.tolist()
    assert asked == 1000 and hits >= 0.9 * asked


def test_quality_counts(docs, rows):
    word = re.compile(r"[^\x20\x09-\x0D]+")
    want = []
    for _, text, *_ in rows:
        words = word.findall(text or "")
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        often = {w for w in set(windows) if windows.count(w) > 1} if len(words) < 2000 else None
        if often is not None:
            want.append((len(words), sum(map(len, words)), len({i + k for i, w in enumerate(windows) if w in often for k in range(3)})))
    found = quality.judge(docs).filter("n_words < 2000").collect()
    assert sorted((r.n_words, r.word_chars, r.n_repeat_words) for r in found) == sorted(want)
    assert quality.keep_good(docs).columns == docs.columns


def test_copies_of_junk_do_not_reject_clean_texts(spark):
    # Made-up texts: clean ones, and a junk text with more copies than there are clean ones.
    junk = " ".join(f"#{i}|{i * 7}$ QX{i % 40}" for i in range(300))
    table = spark.createDataFrame([(i, _text(i, 150), "en", "x") for i in range(40)] + [(100 + i, junk, "en", "x") for i in range(80)], SCHEMA)
    assert {r.doc_id for r in quality.keep_good(table).collect()} == set(range(40))


def test_tool_calls_are_linked_checked_and_ordered(spark):
    # Invented calls: a good one that waits, a wrong type, a circle, a result without a call.
    calls = spark.createDataFrame([
        (1, 1, "a", "f", '{"y": 2, "x": 1}', None), (1, 2, "b", "f", '{"x": "1"}', ["a"]), (1, 3, "c", "f", '{"x": 1}', ["b", "gone"]),
        (2, 1, "a", "f", '{"x": 1}', ["b"]), (2, 2, "b", "f", '{"x": 1}', ["a"]), (3, 1, "a", "g", "{}", None), (3, 2, "b", "f", "[", None),
    ], "conv_id long, turn long, call_id string, tool string, arguments string, after array<string>")
    results = spark.createDataFrame([(1, 4, "a", "done"), (1, 5, "c", None), (4, 1, "z", "?")], "conv_id long, turn long, call_id string, content string")
    tools = spark.sql("""select 'f' as tool, array(named_struct('name', 'x', 'type', 'integer', 'required', true),
        named_struct('name', 'y', 'type', 'integer', 'required', false)) as parameters""")
    found = {(r.conv_id, r.call_id): r for r in chat.link_tool_calls(calls, results, tools).collect()}
    assert {k: (r.level, r.status) for k, r in found.items()} == {
        (1, "a"): (0, "ok"), (1, "b"): (1, "bad_arguments"), (1, "c"): (2, "ok"), (2, "a"): (0, "circular"), (2, "b"): (0, "circular"),
        (3, "a"): (0, "unknown_tool"), (3, "b"): (0, "bad_arguments"), (4, "z"): (0, "no_call")}
    assert found[1, "a"].record == '{"arguments":{"x":1,"y":2},"id":"a","result":"done","status":"ok","tool":"f"}'


def test_empty_tables_give_empty_results(spark, docs, tmp_path):
    none = docs.filter("false")
    words = tokenizer_file("word_bpe_49k.json")
    written = token_files.write_token_files(none, str(tmp_path / "t"), words, 49_408, 1)
    results = [token_files.read_token_files(written, token_files.digests, token_files.DIGESTS), bpe.encode_documents(none, words),
               packing.pack_documents(none, words, 0), suffix_dedup.without_repeats(none), simhash.near_duplicates(none), quality.judge(none),
               neighbours.nearest(*[none.select(F.col("doc_id").alias("vec_id"), F.array(F.lit(1.0)).alias("embedding"))] * 2)]
    assert [r.count() for r in results] == [0] * len(results)


def test_texts_without_copies_are_not_shuffled_to_find_some(spark):
    rows = spark.createDataFrame([(f"text {i % 90}", "en" if i % 90 else None) for i in range(100)], "_text string, lang string")
    found = quality._distinct(rows)
    assert sorted(r._text for r in found.collect()) == sorted(f"text {i}" for i in range(90))
    assert "BroadcastHashJoin" in found._jdf.queryExecution().executedPlan().toString()
