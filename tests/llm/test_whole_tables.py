"""Tables as users bring them: columns of any name, repeated rows, and all stages in turn."""

from collections import Counter

import pytest
from pyspark.sql import functions as F
from geosurge.llm import lines, mixing, shingles, suffixes

#: Names that the operators use for columns of their own.
OWN_NAMES = ["size", "best", "pass", "_id", "taken", "n_lines", "n_removed", "removed", "chars", "plain", "h1", "facts", "_facts"]


@pytest.fixture(scope="module")
def docs(spark):
    # made-up texts; id 4 stands for two different documents, and id 5 has the same row twice
    long = " ".join(f"word{i * i % 97}" for i in range(300))
    texts = [
        (1, "first line here\nanother line there"), (2, "first line here\nsomething else"), (3, None), (4, "one two three"),
        (4, long), (5, "a row that is there twice"), (5, "a row that is there twice"), (6, ""), (7, " . \n - "), (None, "no id at all"),
    ]
    return spark.createDataFrame([(i, t, "a" if (i or 0) % 2 else None) for i, t in texts], "doc_id long, text string, source string")


@pytest.mark.parametrize("operator", [lines.without_repeated_lines, lambda d: mixing.mixed_documents(d, block_words=16)])
def test_columns_of_any_name(docs, operator):
    wide = docs.withColumns({c: F.lit(c) for c in OWN_NAMES})
    got = operator(wide)
    assert got.columns == wide.columns
    found = got.collect()
    assert all(r[c] == c for r in found for c in OWN_NAMES)
    plain = operator(docs).collect()
    assert Counter((r.doc_id, r.text) for r in found) == Counter((r.doc_id, r.text) for r in plain)


def test_texts_with_one_id_keep_their_own_words(docs):
    """Every text that the mix gives is made of words of a document with its id."""
    words = {}
    for r in docs.collect():
        words.setdefault(r.doc_id, []).append(Counter((r.text or "").split()))
    got = mixing.mixed_documents(docs, block_words=16).collect()
    assert all(any(not Counter(r.text.split()) - own for own in words[r.doc_id]) for r in got)
    taken = mixing.words_taken(mixing.mix_sources(docs, block_words=16)).agg(F.sum("taken")).first()[0]
    assert sum(len(r.text.split()) for r in got) == taken


def test_lengths_out_of_range_are_refused(docs):
    for length in (20, 1 << 16):
        with pytest.raises(ValueError, match="length"):
            suffixes.without_repeated_bytes(docs, length=length)


def test_similar_documents_of_repeated_rows(spark):
    """Made-up texts that share 78 % of their shingles; one row is there twice."""
    words = [f"w{i}" for i in range(200)]
    other = [f"x{i}" if i in (30, 70, 110, 150, 190) else w for i, w in enumerate(words)]
    rows = [(1, " ".join(words)), (1, " ".join(words)), (2, " ".join(other))]
    got = shingles.similar_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.component_id) for r in got} == {(1, 1), (2, 1)}


def test_few_pairs_of_unlike_copies(spark, monkeypatch):
    """Made-up copies of one text, each with changes of its own, share too little to be similar."""
    texts = [" ".join(f"x{c}y{i}" if (i + c) % 25 == 0 else f"w{i}" for i in range(200)) for c in range(25)]
    pairs = []

    def counted(df, *args):
        kept = keep(df, *args)
        if kept.columns == ["id", "other"]:
            pairs.append(kept.count())
        return kept

    keep = shingles.keep
    monkeypatch.setattr(shingles, "keep", counted)
    got = shingles.similar_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert all(r.component_id == r.doc_id for r in got)
    assert sum(pairs) < len(texts)
