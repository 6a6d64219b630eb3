"""Removing passages that occur in an earlier document.

Every window of ``length`` successive words is looked up among all windows of
the corpus, by a 64-bit hash.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geosurge.llm import lookup
from geosurge.llm.rolling import portions, run_hashes, word_hashes

_SPACES = bytes([32, *range(9, 14)])


def _windows(texts: list[str | None], ids: np.ndarray, length: int, ranges: int) -> Iterator[pd.DataFrame]:
    """Packed windows of one batch of documents."""
    for first, part in portions(texts):
        words, begin = word_hashes(part)
        keys = run_hashes(words, length)
        ends = np.repeat(begin[1:], np.diff(begin))[: len(keys)]
        at = np.flatnonzero(np.arange(len(keys)) + length <= ends)
        own = ids[first : first + len(part)]
        if len(at):
            yield pd.DataFrame(lookup.packed(keys[at], at, own, begin[:-1], ranges, within=False))


def _kept(text: str | None, starts: bytes | None, length: int) -> tuple[int, int, str, str]:
    words = (text or "").encode("utf-8", "surrogatepass").translate(bytes.maketrans(_SPACES, b" " * 6)).split(b" ")
    words = [w for w in words if w]
    n = len(words)
    if starts:
        cover = np.zeros(n + 1, "i8")
        at = np.frombuffer(starts, "i4")
        np.add.at(cover, at, 1)
        np.add.at(cover, at + length, -1)
        words = [w for w, c in zip(words, np.cumsum(cover)[:n].tolist(), strict=True) if not c]
    rest = b" ".join(words)
    return n, n - len(words), hashlib.sha256(rest).hexdigest(), rest.decode("utf-8", "surrogatepass")


def without_repeated_passages(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 13, with_text: bool = True
) -> DataFrame:
    """Per document: doc_id, n_words, n_removed, kept_sha256 and, if asked for,
    kept_text: its words joined by single spaces, without those covered by a
    window of ``length`` words that also starts in a document with a smaller id.

    Windows are judged on the input.  A null text has no words.  Ids must be
    whole numbers, unique and not null.
    """
    chosen = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    ranges = lookup.hash_ranges(docs.sparkSession)

    def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield from _windows(batch["text"].to_list(), batch["doc_id"].to_numpy("i8"), length, ranges)

    def finished(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [_kept(t, s, length) for t, s in zip(batch["text"], batch["starts"], strict=True)]
            out = pd.DataFrame(rows, columns=["n_words", "n_removed", "kept_sha256", "kept_text"])
            out.insert(0, "doc_id", batch["doc_id"])
            yield out if with_text else out.drop(columns="kept_text")

    windows = chosen.mapInPandas(packed, lookup.SCHEMA)
    found = windows.groupBy("range").applyInPandas(
        lambda rows: lookup.found_earlier(rows, ranges, within=False), lookup.SENT
    )
    starts = found.groupBy("bucket").applyInPandas(lookup.gathered, lookup.FOUND)
    schema = "doc_id long, n_words long, n_removed long, kept_sha256 string" + ", kept_text string" * with_text
    return chosen.join(starts, "doc_id", "left").mapInPandas(finished, schema)
