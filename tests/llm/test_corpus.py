"""Corpus operators against brute-force versions on small made-up documents."""

import hashlib
import os
import re
import zlib
from itertools import combinations

import numpy as np
import pytest
from tokenizers import Tokenizer

from geosurge.llm import (
    embeddings, fingerprints, lines, mixing, packing, passages, quality, shingles, suffixes, toxicity,
)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, size int"


def invented(seed, n):
    """Made-up words, so that documents share passages only where a test copies them."""
    rng = np.random.default_rng(seed)
    return " ".join("".join(rng.choice(list("abcdefgé"), rng.integers(2, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    base, other, long = invented(1, 120), invented(2, 90), invented(3, 4000)
    edited = base.split(" ")
    edited[60] = "changed"
    texts = [
        base, base, " ".join(edited), other, f"{other}\n{base[:300]}", None, "", "  \t ", "one", "one two three",
        "ab " * 400, long, f"{invented(4, 30)}\n{other}", "ONE two Three",
    ]
    return [(i, t, "en", f"s{i % 3}" if i % 5 else None, 7) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def test_passages_equal_brute_force(docs, rows):
    got = {r.doc_id: r for r in passages.without_repeated_passages(docs).collect()}
    seen = set()
    for doc, text, *_ in rows:
        words = WORD.findall(text or "")
        runs = [tuple(words[i : i + 13]) for i in range(len(words) - 12)]
        gone = {j for i, run in enumerate(runs) if run in seen for j in range(i, i + 13)}
        seen.update(runs)
        kept = " ".join(w for i, w in enumerate(words) if i not in gone)
        assert (got[doc].n_words, got[doc].n_removed, got[doc].kept_text) == (len(words), len(gone), kept)


@pytest.mark.parametrize("length", [24, 100, 400])
def test_repeated_bytes_equal_brute_force(docs, rows, length):
    got = {r.doc_id: r for r in suffixes.without_repeated_bytes(docs, length=length).collect()}
    seen = set()
    for doc, text, *_ in rows:
        data, gone = (text or "").encode(), set()
        for i in range(len(data) - length + 1):
            if data[i : i + length] in seen:
                gone.update(range(i, i + length))
            seen.add(data[i : i + length])
        kept = bytes(b for i, b in enumerate(data) if i not in gone)
        r = got[doc]
        assert (r.n_bytes, r.n_removed, bytes(r.kept)) == (len(data), len(gone), kept)
        assert r.kept_sha256 == hashlib.sha256(kept).hexdigest()
        assert r.n_spans == sum(i - 1 not in gone for i in gone)


def test_runs_fill_ranges_evenly():
    text = invented(9, 20_000)
    sizes = [len(x) for part in suffixes._runs([text], np.array([1]), 100, 48) for x in part["names"]]
    assert len(sizes) == 48 and max(sizes) < 0.05 * sum(sizes)


def test_similar_documents_equal_brute_force(docs, rows):
    sets = {}
    for doc, text, *_ in rows:
        w = WORD.findall((text or "").lower())
        sets[doc] = {tuple(w[i : i + 5]) for i in range(max(len(w) - 4, 1))} if w else set()
    group = {d: d for d in sets}
    for a, b in combinations(sets, 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            old, new = max(group[a], group[b]), min(group[a], group[b])
            group = {d: new if g == old else g for d, g in group.items()}
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in shingles.similar_documents(docs).collect()}
    assert got == {d: (len(s), group[d]) for d, s in sets.items()}


def test_packing_round_trip(docs, rows):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encode = Tokenizer.from_file(path).encode
    pieces = packing.pack_documents(docs, path).collect()
    used = {}
    for p in pieces:
        used.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for parts in used.values():
        assert sum(n for _, n in parts) <= 2048
        assert all(a + n == b for (a, n), (b, _) in zip(sorted(parts), sorted(parts)[1:] + [(sum(n for _, n in parts), 0)]))
    for doc, text, *_ in rows:
        ids = np.array([*encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        own = sorted((p for p in pieces if p.doc_id == doc), key=lambda p: p.piece)
        assert sum(p.length for p in own) == len(ids)
        assert all(zlib.crc32(ids[p.start : p.start + p.length].tobytes()) == p.ids_crc32 for p in own)


def test_mix_meets_targets(docs):
    got = mixing.words_taken(mixing.mix_sources(docs, block_words=16)).collect()
    assert len(got) == 14 and all(r.taken <= 2 * r.size for r in got)
    by_target = {}
    for r in got:
        by_target.setdefault((r.source_size, r.target), []).append(r.taken)
    assert all(abs(sum(taken) - target) <= 1 for (_, target), taken in by_target.items())


def test_fingerprints(docs):
    got = {r.doc_id: r for r in fingerprints.edit_robustness(docs).collect()}
    assert len(got) == 14 and got[0].fingerprint == got[1].fingerprint and got[5].fingerprint == ""
    assert got[11].near_edited > 0.3 > got[11].near_next


def test_a_common_passage_fills_no_index(spark, monkeypatch):
    """Made-up documents that only share a passage are told apart before their shingles are listed."""
    passage = invented(70, 20)
    texts = [f"{invented(100 + i, 280)} {passage}" for i in range(40)]
    texts.append(f"{texts[7]} hij")
    listed, index = [], shingles._index

    def watched(sets, percent):
        listed.extend(r.id for r in sets.select("id").collect())
        return index(sets, percent)

    monkeypatch.setattr(shingles, "_index", watched)
    got = shingles.similar_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in got} == {i: i for i in range(40)} | {40: 7}
    assert sorted(listed) == [7, 40]


def test_documents_of_shared_passages_are_not_compared(spark, monkeypatch):
    """Made-up documents in which every passage is another document's too, but no two share more than one of four."""
    passages = [[invented(500 + 7 * k + i, 60) for i in range(7)] for k in range(4)]
    texts = [" ".join(passages[k][(i + k * j) % 7] for k in range(4)) for i in range(7) for j in range(7)]
    texts.append(f"{texts[7]} hij")
    read, matching = set(), shingles.matching

    def watched(sets, column, needed):
        read.update(r.id for r in needed.collect())
        return matching(sets, column, needed)

    monkeypatch.setattr(shingles, "matching", watched)
    got = shingles.similar_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in got} == {i: i for i in range(49)} | {49: 7}
    assert {7, 49} <= read and len(read) < 15


def test_repeated_lines(docs):
    got = {r.doc_id: r for r in lines.repeated_lines(docs).collect()}
    assert got[0].n_removed == 0 and got[1].removed == [0] and got[2].removed == [0]
    assert got[12].removed == [1] and 5 not in got


def _edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_near_lines_equal_brute_force(spark):
    """Made-up lines of 5 to 50 words with words changed, added and left out, and short ones with wrong letters."""
    rng, texts = np.random.default_rng(5), []
    for i in range(24):
        line = invented(1000 + i, 5 + i * 45 // 23)
        texts.append(line)
        for _ in range(3):
            words = line.split(" ")
            for _ in range(1 + len(words) // 15):
                at = int(rng.integers(len(words)))
                words[at : at + 1] = [[], ["hij"], [words[at], "kl"]][rng.integers(3)]
            texts.append(" ".join(words))
        if len(line) <= 40:
            texts.append("".join("z" if j % 10 == 5 and c != " " else c for j, c in enumerate(line)))
    group = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        x, y = texts[a], texts[b]
        longer = max(len(x), len(y))
        if abs(len(x) - len(y)) * 10 <= longer and group[a] != group[b] and _edits(x, y) * 10 <= longer:
            group = [group[a] if g == group[b] else g for g in group]
    first = {g: group.index(g) for g in group}
    repeats = {i for i, g in enumerate(group) if first[g] != i}
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert len(repeats) > 30
    assert {r.doc_id for r in lines.repeated_lines(table).collect() if r.n_removed} == repeats


def test_lines_unlike_the_first_are_compared(spark, monkeypatch):
    """Two nearly equal lists of words, and a third with the same words in another order."""
    words = invented(11, 40).split(" ")
    texts = [" ".join(words[20:] + words[:20]), " ".join(words), " ".join([*words[:-1], "hij"])]
    monkeypatch.setattr(lines, "PAIRS_A_LINE", 0)
    got = lines.repeated_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: r.n_removed for r in got} == {0: 0, 1: 0, 2: 1}


def test_embeddings_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(60, 16))
    x[20:40] = x[0] + rng.normal(size=(20, 16)) * 0.1
    x[40:45] = x[1]
    data = [(i, v.tolist()) for i, v in enumerate(x)] + [(60, None), (61, [0.0] * 16), (62, [float("nan")] * 16)]
    got = {r.vec_id: r for r in embeddings.near_duplicates(spark.createDataFrame(data, "vec_id long, embedding array<double>")).collect()}
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.95).sum(axis=1) - 1
    assert sum(got[i].n_links for i in range(60)) >= 0.9 * links.sum()
    assert all(got[i].n_links <= links[i] for i in range(60))
    assert all(got[i].kept and got[i].n_links == 0 for i in (60, 61, 62)) and got[44].component_id == 1


def test_learned_scores(spark):
    """Made-up insults and debris, learned from labels of documents only."""
    clean = [(i, invented(100 + i, 60), "en", "s", 0) for i in range(40)]
    bad = [(i, f"{invented(100 + i, 30)} zzfool {invented(200 + i, 30)}", "en", "s", 1) for i in range(40, 60)]
    junk = [(i, "### $$$ ### " * 20, "en", "s", 0) for i in range(60, 80)]
    table = spark.createDataFrame(clean + bad + junk, "doc_id long, text string, lang string, source string, toxic int")
    field = toxicity.train(table)
    scores = {r.doc_id: r.score for r in toxicity.tag(table, field).collect()}
    assert all((scores[i] >= 0.5) == (40 <= i < 60) for i in range(80))
    labels = table.selectExpr("doc_id", "int(doc_id < 60) quality")
    scores = {r.doc_id: r.score for r in quality.score(table, labels).collect()}
    assert all((scores[i] >= 0.5) == (i < 60) for i in range(80))


def test_toxic_words_that_stand_together(spark):
    """Made-up insults: each counts, also without the one beside it."""
    bad = [(i, f"{invented(100 + i, 30)} zzfool {'yymoron' if i % 2 else ''} {invented(200 + i, 30)}", 1) for i in range(20)]
    clean = [(i, invented(100 + i, 60), 0) for i in range(20, 60)]
    field = toxicity.train(spark.createDataFrame(bad + clean, "doc_id long, text string, toxic int"))
    found, n = toxicity.sparse_tokens(f"{invented(7, 20)} yymoron {invented(8, 20)}", field.known, {})
    assert max(field.marginals(found, n), default=0) >= 0.5


def test_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    labels = spark.createDataFrame([], "doc_id long, quality int")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    results = [
        passages.without_repeated_passages(empty), suffixes.without_repeated_bytes(empty), shingles.similar_documents(empty),
        packing.pack_documents(empty, path), mixing.words_taken(mixing.mix_sources(empty)), fingerprints.edit_robustness(empty),
        lines.repeated_lines(empty), quality.score(empty, labels), toxicity.tag(empty, None),
        embeddings.near_duplicates(spark.createDataFrame([], "vec_id long, embedding array<double>")),
    ]
    assert all(r.count() == 0 for r in results)
