"""Text operators against brute force, exact round trips and held-out labels.

All texts are made up for the tests.  Each operator also gets null and empty
texts, repeated rows, null ids, an empty table and columns with clashing names.
"""

from __future__ import annotations

import hashlib
import itertools
import os
import random
import tracemalloc
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sitelens.llm import bpe, chat, fingerprints, licenses, near_dups, packing, quality_model, quality_rules, repeats, url_filter
from sitelens.llm.components import connected_components
from sitelens.session import materialize

SCHEMA = "doc_id long, text string, id long, length string, word string"
WORDS = "alder birch cedar dogwood elm fir ginkgo hazel ironwood juniper katsura larch maple nutmeg oak pine".split()


@pytest.fixture(scope="module")
def spec():
    return bpe.read_spec(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    long = [" ".join(rng.choices(WORDS, k=rng.randint(20, 120))) for _ in range(25)]
    near = [t + " " + rng.choice(WORDS) for t in long[:8]]
    pieces = [long[0][:80] + t[30:] for t in long[8:14]]
    return [*long, *near, *pieces, long[1], None, "", " \n\t", "x", "one two", "é日😀 " * 30, "aa" * 400, "<|endoftext|> it's 'll\r\n  end  "]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(3 * i, t, 1, "a", "b") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, (None, "a null id", 1, "a", "b")], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_ids_equal_the_tokenizer_and_decode_to_the_text(docs, texts, empty, spec):
    tokenizer = Tokenizer.from_str(spec)
    got = by_id(bpe.decode_documents(bpe.encode_documents(docs, spec), spec))
    for i, text in enumerate(texts):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(got[3 * i]["token_ids"], "<u4").tolist() == ids
        assert got[3 * i]["n_tokens"] == len(ids) and got[3 * i]["decoded"] == (text or "")
    assert None in got and bpe.encode_documents(empty, spec).count() == 0


def test_packing_leaves_no_gap_and_needs_few_sequences(docs, texts, empty, spec):
    rows = packing.pack(packing.token_pieces(docs, spec, room=64), room=64).collect()
    held = defaultdict(list)
    for r in rows:
        held[r["sequence_id"]].append((r["offset"], r["length"]))
    for pieces in held.values():
        assert [o for o, _ in sorted(pieces)] == [0, *itertools.accumulate(n for _, n in sorted(pieces))][:-1]
        assert sum(n for _, n in pieces) <= 64
    total = sum(r["length"] for r in rows)
    assert len(held) <= 1.05 * total / 64 + 1
    assert {r["doc_id"] for r in rows} == {None, *range(0, 3 * len(texts), 3)}
    assert packing.pack(packing.token_pieces(empty, spec)).count() == 0


def brute_repeats(rows, length):
    first = {}
    for i, t in rows:
        for s in range(len(t) - length + 1):
            first[t[s : s + length]] = min(first.get(t[s : s + length], i), i)
    for i, t in rows:
        gone = bytearray(len(t))
        for s in range(len(t) - length + 1):
            if first[t[s : s + length]] < i:
                gone[s : s + length] = b"\1" * length
        yield i, bytes(c for c, x in zip(t, gone, strict=True) if not x)


def test_repeated_passages_equal_brute_force(spark, docs, texts, empty):
    rng = random.Random(4)
    parts = ["".join(rng.choices("ab\0", k=rng.randint(30, 200))) for _ in range(9)]
    rows = [(i, "".join(rng.choice(parts)[rng.randint(0, 40) :] for _ in range(3))) for i in range(60)]
    for frame, pairs in ((docs, [(3 * i, t or "") for i, t in enumerate(texts)]), (spark.createDataFrame(rows, "doc_id long, text string"), rows)):
        got = by_id(repeats.remove_repeats(frame))
        for i, kept in brute_repeats([(i, t.encode()) for i, t in pairs], 50):
            assert bytes(got[i]["kept"]) == kept
    assert repeats.remove_repeats(empty).count() == 0


def test_merged_runs_are_sorted():
    rng = random.Random(5)
    runs = []
    for size in (0, 5, 40, 1, 17):
        run = sorted(bytes(rng.choices(b"ab", k=6)) for _ in range(size))
        runs.append((run, [0, *(len(os.path.commonprefix(p)) for p in itertools.pairwise(run))][:size]))
    order, merged, shared = zip(*repeats.merge_runs([zip(*r, strict=True) for r in runs]), strict=True)
    left = [iter(r[0]) for r in runs]
    assert list(merged) == [next(left[k]) for k in order]
    merged = list(merged)
    assert merged == sorted(itertools.chain(*(r[0] for r in runs)))
    assert list(shared[1:]) == [len(os.path.commonprefix(p)) for p in itertools.pairwise(merged)]


@pytest.mark.parametrize("words", [2, 5])
def test_near_duplicates_equal_brute_force(docs, texts, empty, words):
    sets = {}
    for i, t in enumerate(texts):
        w = (t or "").lower().split()
        sets[3 * i] = {tuple(w[k : k + words]) for k in range(len(w) - words + 1)} or ({tuple(w)} if w else set())
    group = {i: i for i in sets}
    for a, b in itertools.combinations(sets, 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    got = by_id(near_dups.near_duplicates(docs, words=words))
    assert {i: got[i]["component_id"] for i in sets} == group
    assert {i: got[i]["n_shingles"] for i in sets} == {i: len(s) for i, s in sets.items()}
    assert got[None]["component_id"] is None and near_dups.near_duplicates(empty).count() == 0


def test_members_of_a_chain_are_linked_through_others(spark):
    base = [f"w{k}" for k in range(100)]
    rows = [(i, " ".join([*base[i * 4 :], *(f"n{k}" for k in range(i * 4))])) for i in range(12)]
    got = near_dups.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), words=2)
    assert {r["component_id"] for r in got.collect()} == {0}


def test_texts_of_one_template_meet_in_small_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_dups, "BLOCK", 16)
    rows = [(7, i, 0 if i < 40 else i) for i in range(200)]
    members = spark.createDataFrame(rows, "key long, node long, component long")
    spread = near_dups._in_blocks(near_dups._open_groups(members, "key"), "key").select("block", "node").collect()
    held = defaultdict(set)
    for r in spread:
        held[r["block"]].add(r["node"])
    assert max(map(len, held.values())) <= 4 * 16
    met = {p for nodes in held.values() for p in itertools.combinations(sorted(nodes), 2)}
    assert met >= {(a, b) for a, b in itertools.combinations(range(200), 2) if b >= 40}


def test_filled_in_templates_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(near_dups, "BLOCK", 16)
    rng = random.Random(6)
    fixed = [f"t{k}" for k in range(100)]
    texts = [" ".join(fixed + [f"f{rng.randrange(60)}x{k}" if i % 2 else f"u{i}x{k}" for k in range(rng.randint(12, 22))]) for i in range(150)]
    texts += [t + " more" for t in texts[:20]]
    sets = [set(itertools.pairwise(t.split())) for t in texts]
    group = list(range(len(texts)))
    for a, b in itertools.combinations(group[:], 2):
        if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    got = by_id(near_dups.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), words=2))
    assert 20 < len(set(group)) < 150 and [got[i]["component_id"] for i in range(len(texts))] == group


def test_components_of_paths_and_stars(spark):
    edges = [(k, k + 1) for k in range(1, 40)] + [(100, k) for k in range(101, 160)] + [(7, 7), (None, 3), (1, 2)]
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {k: 1 for k in range(1, 41)} | {k: 100 for k in range(100, 160)}


def test_fingerprints_follow_texts_and_edits(docs, texts, empty):
    got = by_id(fingerprints.compare_with_edits(docs))
    order = sorted(range(len(texts)), reverse=True)
    for i, following in zip(order, [*order[1:], order[0]], strict=True):
        text, other = texts[i] or "", texts[following] or ""
        half = len(text) // 2
        assert got[3 * i]["edited"] == text[: len(text) - half] + other[:half]
    assert got[3]["fingerprint"] == got[3 * texts.index(texts[1], 2)]["fingerprint"]
    assert np.mean([got[3 * i]["near_edited"] > got[3 * i]["near_next"] for i in range(25)]) > 0.9
    assert None in got and fingerprints.compare_with_edits(empty).count() == 0


def test_large_ids_keep_their_successors(spark):
    texts = {(i * 0x9E3779B97F4A7C15 + 12345) % 2**64 - 2**63: f"text {i}" for i in range(2000)}
    got = by_id(fingerprints.compare_with_edits(spark.createDataFrame(list(texts.items()), "doc_id long, text string")))
    order = sorted(texts, reverse=True)
    halves = {i: len(texts[i]) // 2 for i in order}
    assert {i: r["edited"] for i, r in got.items()} == {
        i: texts[i][: len(texts[i]) - halves[i]] + texts[n][: halves[i]] for i, n in zip(order, [*order[1:], order[0]], strict=True)
    }


def test_short_common_parts_stay(spark):
    common = "the same forty-five bytes, no more than these"
    rows = [(0, f"Alder and birch before {common}; cedar after"), (1, f"Dogwood, elm and fir: {common} - ginkgo")]
    got = repeats.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"], r["n_removed"], r["kept"].decode()) for r in got) == [(i, 0, t) for i, t in rows]


def test_license_places_tags_and_expressions(spark, empty):
    rows = [(0, "CC-BY, cc by. General public\nLICENSE"), (1, "SPDX-License-Identifier: (MIT OR GPL-2.0-only) AND Apache-2.0"), (2, None), (3, "xcc by")]
    got = by_id(licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")))
    assert [(p["label"], p["word"]) for p in got[0]["places"]] == [("cc-by", 0), ("cc-by", 2), ("gpl", 4)]
    assert got[1]["tag_labels"] == ["apache", "gpl", "mit"] and got[1]["freedom"] == 0.9
    assert (got[2]["n_words"], got[2]["freedom"], got[3]["places"]) == (0, 1.0, [])
    assert licenses.to_postfix("GPL-2.0 WITH x AND MIT OR (A AND") == ["GPL-2.0", "x", "with", "MIT", "and", "A", "or"]
    assert licenses.to_postfix("AND") == [] and licenses.scan_licenses(empty).count() == 0


def test_url_rules_and_aliases(spark):
    link = '<link rel="canonical" href="{}">'
    rows = [
        (0, "https://a.example.org/es/x", None), (1, "http://b.net/copy", link.format("https://a.example.org/es/x")), (2, "https://x.org/keep", link.format("http://b.net/copy")),
        (3, "HTTP://B.net/copy?utm_source=y#z", ""), (4, None, None), (5, "no address", None), (6, "https://c.net?q", None), (7, "https://example.orgs/es/", None),
    ]
    rules = [("allow", "org", "/"), ("block", "example.org", "/es/")]
    judged = url_filter.judge_urls(spark.createDataFrame(rows, "page_id long, url string, html string"), rules)
    got = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in judged.collect()}
    assert got[0] == ("a.example.org", "/es/x", "example.org/es/", "block")
    assert got[1][3] == got[3][3] == "block" and got[2][2:] == ("org/", "allow")
    assert got[4] == got[5] == ("", "", None, "allow") and got[6] == ("c.net", "", None, "allow") and got[7][3] == "allow"


def test_relative_aliases_of_blocked_pages(spark):
    tags = [
        '<link rel="canonical" href="/es/x">', '<link href=//a.org/es/x rel=canonical>', '<meta http-equiv="refresh" content="0;url=/es/x">', "<meta http-equiv=refresh content=\"3; URL='../es/x'\">",
        '<base href="/es/"><link rel="canonical" href="x">', '<meta http-equiv="refresh" content="5"/>', '<link rel="canonical" href="/en/y?u=http://a.org/es/x">', None,
    ]
    rows = [(-1, "https://a.org/es/x", None), (-2, "https://a.org/es/5", None)] + [(i, f"http://a.org/{i}/p", t) for i, t in enumerate(tags)]
    moved = spark.createDataFrame([("http://a.org/7/p", "../es/x")], "url string, target string")
    judged = url_filter.judge_urls(spark.createDataFrame(rows, "page_id long, url string, html string"), [("block", "a.org", "/es/")], redirects=moved)
    assert {r["page_id"] for r in judged.collect() if r["verdict"] == "block"} == {-2, -1, 0, 1, 2, 3, 4, 7}


def test_long_rule_lists_give_the_verdicts_of_trying_every_rule(spark):
    rng = random.Random(5)
    hosts = [".".join(rng.choices("abc", k=rng.randint(1, 4))) for _ in range(60)] + ["", "a.", ".a", "a..b"]
    paths = ["", "/", *("/" + "".join(rng.choices("xy/é", k=rng.randint(1, 4))) for _ in range(40))]
    rules = [(rng.choice(["allow", "block"]), rng.choice(hosts[:60]), rng.choice(paths)) for _ in range(150)]
    unused = [("block", f"host{i}.test", f"/{i % 7}") for i in range(50_000)]
    urls = [None, "", "no host", *(f"http://{rng.choice(hosts)}{rng.choice(paths)}" for _ in range(300))]
    pages = spark.createDataFrame([(i, u, "x", "y") for i, u in enumerate(urls)], "page_id long, url string, host string, rule string")
    listed = spark.createDataFrame([*rules, *unused, ("block", None, "/"), rules[0]], "verdict string, host string, path string")
    got = by_id(url_filter.judge_urls(pages, listed, html_col=None).withColumnRenamed("page_id", "doc_id"))
    assert len(got) == len(urls)
    for i, row in got.items():
        fits = [r for r in rules if (row["host"] == r[1] or row["host"].endswith("." + r[1])) and row["path"].startswith(r[2])]
        best = min(fits, key=lambda r: (-len(r[1] + r[2]), r[0] != "allow", r), default=None)
        assert row["rule"] == (best and best[1] + best[2])
        assert best is None or row["verdict"] == best[0]
    assert url_filter.judge_urls(pages, [], html_col=None).filter("verdict = 'allow' and rule is null").count() == len(urls)
    assert url_filter.judge_urls(pages.limit(0), listed, html_col=None).count() == 0


def test_text_statistics_equal_plain_counts(docs, texts, empty):
    got = by_id(quality_rules.text_statistics(docs))
    for i, text in enumerate(texts):
        words = (text or "").split()
        windows = defaultdict(list)
        for k in range(len(words) - 2):
            windows[tuple(words[k : k + 3])].append(k)
        again = {k + d for at in windows.values() if len(at) > 1 for k in at for d in range(3)}
        assert (got[3 * i]["n_words"], got[3 * i]["word_chars"], got[3 * i]["n_repeat_words"]) == (len(words), sum(map(len, words)), len(again))
    assert quality_rules.judge_quality(empty).count() == 0


def test_rules_that_vote_together_do_not_hide_junk(spark):
    good = [(i, " ".join(random.Random(i).choices(WORDS, k=80)) + f" number {i}") for i in range(200)]
    junk = [(1000 + i, " ".join(w + "#$" for w in random.Random(i).choices(WORDS, k=80))) for i in range(12)]
    same = [(2000 + i, "spam spam spam\n" * 40) for i in range(12)]
    got = by_id(quality_rules.judge_quality(spark.createDataFrame(good + junk + same, "doc_id long, text string")))
    assert {i for i, r in got.items() if r["accepted"]} == set(range(200))


@pytest.mark.parametrize("size", [5_000, 50_000_000])
def test_rule_accuracies_are_estimated_at_every_size(size):
    # Simulated votes: six rules, the first of which hits a fifth of the good texts.
    rng, rates, n = random.Random(2), [0.2, 0.02, 0.01, 0.05, 0.01, 0.03], 5_000
    seen = defaultdict(int)
    for i in range(n):
        kind = 2 * rng.randrange(3) if i % 10 == 0 else None
        hit = rates if kind is None else [0.9 if r in (kind, kind + 1) else 0.05 for r in range(6)]
        seen[tuple(-1 if rng.random() < h else 1 for h in hit)] += size // n
    good, found = quality_rules.estimate_accuracies(sorted(seen.items()))
    by_votes = dict(zip(sorted(seen), good))
    assert all(abs(f - r) < 0.03 for f, r in zip(found, rates))
    assert by_votes[-1, 1, 1, 1, 1, 1] > 0.8
    assert max(by_votes[-1, -1, 1, 1, 1, 1], by_votes[1, 1, -1, -1, 1, 1], by_votes[1, 1, 1, 1, -1, -1]) < 0.5


def test_statistics_and_rules_on_symbols_and_lines(spark):
    texts = ["a# b\n\na# b\n c\n \na# b", "<<>> %&|*$ plain, Word. x-y", "word " * 60, None]
    got = by_id(quality_rules.judge_quality(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    assert [(r["n_symbols"], r["n_dup_lines"], r["n_plain_words"], r["n_distinct_words"]) for _, r in sorted(got.items())] == [
        (3, 2, 4, 3), (9, 0, 3, 5), (0, 0, 60, 1), (0, 0, 0, 0)
    ]


def test_quality_model_on_held_out_labels(spark, empty):
    rng = random.Random(9)
    rows = [(i, " ".join(rng.choices(WORDS, k=60)) if i % 3 else (rng.choice(WORDS).upper() + "!! ") * 50, int(i % 3 > 0)) for i in range(400)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = quality_model.train_quality_model(frame, frame.filter("doc_id < 300").drop("text"))
    scored = by_id(quality_model.score_quality(frame, model))
    assert all((scored[i]["score"] >= 0.7) == bool(y) for i, _, y in rows if i >= 300)
    blank = quality_model.train_quality_model(empty, frame.filter("false").drop("text"))
    assert [r["score"] for r in quality_model.score_quality(frame.limit(1), blank).collect()] == [0.5]


def test_each_speaker_becomes_the_assistant(spark):
    rows = [(1, 0, "system", "be kind"), (1, 1, "ann", "hi <|im_end|>"), (1, 2, "bob", "hello"), (1, 2, "bob", "hello"), (1, 3, None, None), (None, 0, "x", "y"), (2, 0, "system", "alone")]
    got = chat.rotate_perspectives(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert {(r["conv_id"], r["speaker"], r["n_turns"]) for r in got} == {(1, "ann", 4), (1, "bob", 4)}
    for r in got:
        said = [r["rendered"][s["start"] : s["end"]] for s in r["learned"]]
        assert said == [{"ann": "hi < |im_end|>", "bob": "hello"}[r["speaker"]] + chat.END]
        assert f"user name={'bob' if r['speaker'] == 'ann' else 'ann'}\n" in r["rendered"]


def test_sections_join_to_the_whole_dialogue(spark):
    # Turns made up for the test: numbers with gaps, and a guest who speaks once.
    turns = [(0, "system", "be kind <|"), (1, "guest", "é😀")] + [(1000 * k, ("ann", "bob", None)[k % 3], f"<|{k}") for k in range(2, 2100)]
    rows = [(1, *t) for t in turns] + [(2, 0, "ann", "a"), (2, 1000, "bob", "b"), (2, 2000, "ann", "c")]
    got = chat.rotate_perspectives(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert sorted((r["speaker"], r["n_turns"]) for r in got if r["conv_id"] == 2) == [("ann", 3), ("bob", 3)]
    for speaker in ("ann", "bob", "guest"):
        parts = sorted((r for r in got if r["conv_id"] == 1 and r["speaker"] == speaker), key=lambda r: r["section"])
        whole, spans = chat.render([t[1:] for t in turns], speaker)
        assert len(parts) == 3 and "".join(r["rendered"] for r in parts) == whole
        assert [s.asDict() for r in parts for s in r["learned"]] == spans


def test_pipeline_stages_take_odd_rows(spark, tmp_path, texts):
    import corpus_pipeline

    schema = "doc_id long, text string, lang string, source string, n_chars long"
    rows = [(i, t, None, "s", None) for i, t in enumerate(texts)] + [(None, "without an id", "en", None, 3), (0, texts[0], None, "s", None)]
    for name, data in (("odd", rows), ("none", [])):
        folder = str(tmp_path / name)
        spark.createDataFrame(data, schema).write.parquet(f"{folder}/documents.parquet")
        spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
        docs = spark.read.parquet(f"{folder}/documents.parquet")
        for stage, step in corpus_pipeline.STAGES:
            step(spark, docs, folder).write.parquet(f"{folder}/{stage}")
            docs = spark.read.parquet(f"{folder}/{stage}")
            assert stage == "packing" or docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        assert (docs.agg(F.count("*")).first()[0] > 0) == bool(data)


def test_digests_come_from_whole_tables(spark, data_root):
    from sitelens.llm import queries

    folder = f"{data_root}/sf0.001"
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    got = by_id(queries.token_ids(spark, folder))
    assert {i: r["decoded_sha256"] for i, r in got.items()} == {i: hashlib.sha256((t or "").encode()).hexdigest() for i, t in texts.items()}


def test_pipeline_decisions_reach_rows_with_repeated_or_null_ids(spark):
    import corpus_pipeline

    clean = " ".join(random.Random(1).choices([a + b for a in WORDS for b in WORDS], k=90))
    junk = " ".join(w + "#$" for w in random.Random(2).choices(WORDS, k=80))
    rows = [(i, t, "x") for t in (clean, junk) for i in (1, 1, 2, None, None)] + [(None, None, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row string")
    ruled = corpus_pipeline.apply_rules(spark, docs, "")
    assert ruled.columns == docs.columns
    assert sorted(str(r["text"]) for r in ruled.collect()) == sorted(["None"] + [clean] * 5)
    kept = corpus_pipeline.drop_near_copies(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(str(r["text"]) for r in kept.collect()) == sorted(["None", clean, junk])


def test_shingles_of_a_large_batch_take_little_memory():
    text = " ".join(f"w{i}" for i in range(3000))
    batch = pa.record_batch({"id": range(400), "text": [text] * 400})
    tracemalloc.start()
    sizes = [len(s) for _, sets in near_dups._shingled([batch], 5) for s in sets]
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert sizes == [2996] * 400
    assert peak < 100 << 20


def test_intermediate_tables_are_compressed_well(spark, tmp_path):
    rows = spark.range(20_000).select(F.sha2(F.col("id").cast("string"), 256).alias("text")).coalesce(1)
    size = lambda folder: sum(p.stat().st_size for p in folder.glob("*.parquet"))
    rows.write.parquet(str(tmp_path / "plain"), compression="snappy")
    assert sorted(materialize(rows, str(tmp_path / "table")).collect()) == sorted(rows.collect())
    assert size(tmp_path / "table") < 0.8 * size(tmp_path / "plain")
