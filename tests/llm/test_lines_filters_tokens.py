"""Line removal, filter audits and token alignment against brute force.

All texts are made up for the tests.
"""

from __future__ import annotations

import hashlib
import itertools
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from tokenizers import Tokenizer

from sitelens.llm import alignment, bpe, filter_audit, line_index

SCHEMA = "doc_id long, text string, source string, id long, key string, held string, shard string, place string, first string"
LINES = [f"line number {i} of the Common kind" for i in range(12)] + ["short", "  Padded LINE here \t", "padded line here", "éèêëçà ü", "éèêëçà üöä", ""]
SPACE = " \t\n\v\f\r"


def some_texts(count: int = 60) -> list[str | None]:
    rng = random.Random(4)
    texts = ["\n".join(rng.choices(LINES, k=rng.randint(1, 6)) + [f"only document {i} says this"]) for i in range(count)]
    return [*texts, texts[3], texts[3], None, "", "\n\n", "x" * 5000, "one\0two ▁ ｆｕｌｌ", "日本語のテキスト 😀 " * 20, "<|endoftext|> <s> </s>", "  two  spaces \n\ttab "]


def rows_of(texts) -> list[tuple]:
    return [(7 * i % 1009, t, ("news", "web", None, "")[i % 4], 1, "a", "b", "c", "d", "e") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(rows_of(some_texts()), SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def line_key(line: str) -> str:
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(SPACE))


def without_shared_lines(texts: dict, held: dict) -> dict:
    """Expected results for ``texts`` when the documents ``held`` count."""
    first = {}
    for i, text in sorted(held.items()):
        for line in (text or "").split("\n"):
            first.setdefault(line_key(line), i)
    result = {}
    for i, text in texts.items():
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(line_key(x)) < 10 or first.get(line_key(x), i) >= i]
        result[i] = (len(lines), len(lines) - len(kept), "\n".join(kept))
    return result


def cleaned(index, docs, folder) -> dict:
    return {r["doc_id"]: (r["n_lines"], r["n_dropped"], r["kept"]) for r in index.clean(docs, str(folder)).collect()}


def test_lines_come_back_when_documents_leave(spark, docs, tmp_path):
    texts = {r[0]: r[1] for r in rows_of(some_texts())}
    index = line_index.LineIndex(spark, str(tmp_path / "index"))
    early = docs.filter("doc_id % 3 = 0")
    index.add(early)
    index.add(docs)
    index.add(early)
    assert cleaned(index, docs, tmp_path / "1") == without_shared_lines(texts, texts)
    gone = [i for i in sorted(texts) if i < 200]
    index.remove(docs.filter("doc_id < 200"))
    index.remove(docs.filter("doc_id < 100"))
    reopened = line_index.LineIndex(spark, str(tmp_path / "index"))
    assert reopened.version == 5
    held = {i: t for i, t in texts.items() if i not in gone}
    assert cleaned(reopened, docs.filter("doc_id >= 200"), tmp_path / "2") == without_shared_lines(held, held)


def test_documents_without_an_id_come_last(spark, empty, tmp_path):
    rows = [(None, "a line that is shared\nown words of the first"), (5, "A line that is shared "), (None, "a line that is shared"), (5, "A line that is shared ")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    index = line_index.LineIndex(spark, str(tmp_path / "index"))
    index.add(docs)
    got = sorted((str(r["doc_id"]), r["kept"]) for r in index.clean(docs, str(tmp_path / "1")).collect())
    assert got == [("5", "A line that is shared "), ("5", "A line that is shared "), ("None", ""), ("None", "own words of the first")]
    nothing = line_index.LineIndex(spark, str(tmp_path / "none"))
    nothing.add(empty)
    assert nothing.clean(empty, str(tmp_path / "2")).count() == 0


def test_a_filter_forgets_only_what_is_removed():
    hashes = np.random.default_rng(1).integers(0, 2**64, 150_000, np.uint64)
    held, others = hashes[: line_index.ROOM], hashes[line_index.ROOM :]
    known = line_index.CuckooFilter()
    known.add(held)
    assert known.knows(held).all() and known.knows(others).mean() < 0.001
    known.remove(held[:20_000])
    assert known.knows(held[20_000:]).all() and known.knows(held[:20_000]).mean() < 0.001
    with pytest.raises(ValueError):
        known.add(np.arange(200_000, dtype=np.uint64) << np.uint64(20))


def test_filters_grow_with_the_lines(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(line_index, "ROOM", 4)
    texts = {i: "\n".join(f"shared by two neighbours {k}" for k in (i, i + 1)) for i in range(60)}
    index = line_index.LineIndex(spark, str(tmp_path / "index"))
    for low in (0, 20):
        index.add(spark.createDataFrame([x for x in texts.items() if low <= x[0] < low + 20], "doc_id long, text string"))
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    index.add(docs)
    assert cleaned(index, docs, tmp_path / "1") == without_shared_lines(texts, texts)


def audit(rows, quality, toxic) -> dict:
    """Apply all orders of the filters one document at a time."""
    failed, first = [], {}
    for i, text, *_ in sorted(rows, key=lambda r: r[0]):
        first.setdefault(text or "", i)
    for i, text, part, *_ in rows:
        text = text or ""
        words = text.encode().split()
        fails = {
            "A": len(words) < 50,
            "B": 100 * len(set(words)) < 65 * len(words),
            "C": 100 * sum("A" <= c <= "Z" for c in text) > 5 * len(text),
            "D": any(c in text for c in "#$%&*|"),
            "E": first[text] < i,
        }
        failed.append((i, part or "", {k for k, v in fails.items() if v}))
    result = defaultdict(Counter)
    for order in map("".join, itertools.permutations("ABCDE")):
        for i, part, fails in failed:
            hit = next((k for k, f in enumerate(order) if f in fails), 5)
            for k, f in enumerate(order):
                row = result[part, order, k + 1]
                row["kept"] += hit > k
                row["removed"] += hit == k
                row["redundant"] += f in fails and hit < k
                row["unique_fails"] += fails == {f}
                row["good_lost"] += hit == k and i in quality
                row["toxic_lost"] += hit == k and i in toxic
    shares = Counter()
    for (part, order, step), row in result.items():
        shares[part, order[step - 1]] += row["removed"]
    return {key: (*(row[c] for c in filter_audit.COUNTS[:-1]), shares[key[0], key[1][key[2] - 1]]) for key, row in result.items()}


def test_filters_in_every_order(spark, empty):
    rng = random.Random(8)
    words = [f"w{i}" for i in range(90)] + ["LOUD", "VERY", "c#"]
    texts = [" ".join(rng.choices(words[: rng.choice((20, 90, 93))], k=rng.choice((10, 60, 80)))) for _ in range(60)]
    rows = rows_of([*some_texts(10), *texts, *texts[:9]])
    labels = [(i, int(i % 2), int(i % 5 == 0)) for i, *_ in rows[::2]]
    marks = spark.createDataFrame([*labels, (None, 1, 1), labels[0]], "doc_id long, quality int, toxic int")
    got = filter_audit.audit_filters(spark.createDataFrame(rows, SCHEMA), marks).collect()
    expected = audit(rows, {i for i, q, _ in labels if q}, {i for i, _, t in labels if t})
    assert {(r["part"], r["filter_order"], r["step"]): tuple(r[c] for c in filter_audit.COUNTS) for r in got} == expected
    assert len(got) == 3 * 600 and filter_audit.audit_filters(empty, marks).count() == 0


def test_words_have_one_number_in_all_shards(spark, docs, tmp_path):
    matrix = filter_audit.term_matrix(docs.repartition(5).select("doc_id", "text"), str(tmp_path))
    texts, numbers = {r[0]: r[1] for r in rows_of(some_texts())}, {}
    shards = matrix.collect()
    assert len(shards) == 5
    for shard in shards:
        for row, low, high in zip(shard["documents"], shard["starts"], shard["starts"][1:], strict=False):
            words = Counter((texts[row["doc_id"]] or "").encode().split())
            held = dict(zip(shard["terms"][low:high], shard["counts"][low:high], strict=True))
            assert sorted(held.values()) == sorted(words.values())
            if len(words) == 1:
                assert numbers.setdefault(*words, *held) == next(iter(held))
    assert len({t for s in shards for t in s["terms"]}) == len({w for t in texts.values() for w in (t or "").encode().split()})


def read_tokenizers() -> tuple[str, bytes]:
    folder = os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as file:
        return bpe.read_spec(os.path.join(folder, "byte_bpe_50k.json")), file.read()


def test_tokens_are_aligned_by_their_bytes(spark, docs, empty):
    spec, model = read_tokenizers()
    one, other = Tokenizer.from_str(spec), sentencepiece.SentencePieceProcessor(model_proto=model)
    one.encode_special_tokens = True
    alphabet = bpe.byte_alphabet()
    rows, totals = {}, Counter()
    for i, text, *_ in rows_of(some_texts()):
        a, b = one.encode(" " + (text or ""), add_special_tokens=False), other.encode(text or "")
        bytes_a = [bytes(alphabet[c] for c in t) for t in a.tokens]
        bytes_b = [bytes([int(p[3:5], 16)]) if other.is_byte(t) else p.replace("▁", " ").encode() for t, p in zip(b, map(other.id_to_piece, b), strict=True)]
        data = b" " + (text or "").encode()
        if not text or b"".join(bytes_a) != data or b"".join(bytes_b) != data:
            rows[i] = None
            continue
        ends_a, ends_b = (list(itertools.accumulate(map(len, x))) for x in (bytes_a, bytes_b))
        links = [(x, y) for x, p, e in zip(a.ids, bytes_a, ends_a, strict=True) for y, q, f in zip(b, bytes_b, ends_b, strict=True) if e - len(p) < f and f - len(q) < e]
        groups, low = [], 0
        for high in sorted(set(ends_a) & set(ends_b)):
            inside = [",".join(str(t) for t, e in zip(ids, ends, strict=True) if low < e <= high) for ids, ends in ((a.ids, ends_a), (b, ends_b))]
            groups.append("|".join(inside))
            low = high
        rows[i] = (len(a.ids), len(b), len(groups), links, hashlib.sha256(";".join(groups).encode()).hexdigest())
        totals.update(links)
    most = Counter()
    for (_, y), n in totals.items():
        most[y] = max(most[y], n)
    got = {r["doc_id"]: tuple(r)[1:] for r in alignment.align_documents(docs.repartition(3), spec, model).collect()}
    assert sum(r is None for r in rows.values()) == 3
    for i, row in rows.items():
        if row is None:
            assert got[i] == (0,) * 6 + ("",)
        else:
            n_a, n_b, n_groups, links, digest = row
            assert got[i] == (n_a, n_b, n_groups, len(links), sum(totals[x] == most[x[1]] for x in links), sum(totals[x] for x in links), digest)
    assert got.keys() == rows.keys() and alignment.align_documents(empty, spec, model).count() == 0


def test_memory_of_aligned_words_is_bounded(monkeypatch):
    aligner = alignment.Aligner(*read_tokenizers())
    monkeypatch.setattr(alignment, "WORD_BYTES", 20_000)
    for i in range(30):
        # One long word a text, made up for this test.
        aligner.words([f"{i}字" * 500])
        assert len(aligner.numbers) <= 5
    found, starts = aligner.words(["the same word and the same word", "", "the word"])
    assert starts.tolist() == [0, 7, 7, 9] and len({*found.tolist()}) == 4


def test_packed_lists_come_back():
    lists = [pa.array(["a", None]), pa.array([1, 2, 3]), pa.array([], pa.int32())]
    value = pa.array([alignment._pack(lists, ["x", "y", "z"])], pa.binary())[0]
    assert alignment._unpack(value) == dict(zip("xyz", lists, strict=True))
