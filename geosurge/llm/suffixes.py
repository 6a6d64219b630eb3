"""Removing text that repeats earlier text, byte by byte.

Every byte goes that is covered by a string of ``length`` bytes which also starts
earlier.  As in a suffix array built from a difference cover, only sampled
suffixes are sorted, and the others are settled through the sampled one that
follows them.  The sample is chosen by content, not by position: of each string
of ``length`` bytes, the place of its least hashed gram of ``GRAM`` bytes.  Equal
strings have it at the same offset, so they meet there, and the sample is a
fortieth of the text instead of two thirds.

1. Strings that follow each other and share their sampled place form a run.
   Runs are sorted by the gram at that place and by the name (hash) of all
   bytes they span.  Of equal neighbours all but the earliest repeat as a whole.
2. Where runs with the same gram differ, their earliest ones may still share
   some strings, at the ends of repeats.  Those strings are sorted one by one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geosurge.llm import lookup
from geosurge.llm.rolling import Substrings, portions, scrambled
from geosurge.llm.storage import keep

GRAM = 24


def _joined(part: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a portion, and where its texts begin and end."""
    return np.frombuffer(b"".join(part), "u1"), np.cumsum([0] + [len(t) for t in part])


def _least_places(grams: np.ndarray, width: int) -> np.ndarray:
    """Place of the least value (the first of equal ones, by 32 bits) in every
    ``width`` successive grams."""
    n = len(grams) - width + 1
    marked = (grams & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(grams), dtype="u8")
    blocks = np.full(-(-len(grams) // width) * width, np.iinfo("u8").max, "u8")
    blocks[: len(grams)] = marked
    blocks = blocks.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return (np.minimum(behind[:n], ahead[width - 1 : width - 1 + n]) & np.uint64(0xFFFFFFFF)).astype("i8")


def _runs(texts: list[str | None], ids: np.ndarray, length: int, ranges: int) -> Iterator[pd.DataFrame]:
    """Packed runs of strings of one batch, by range of their gram's hash."""
    for first, part in portions(texts):
        data, begin = _joined(part)
        if len(data) < length:
            continue
        strings = Substrings(data)
        at = np.arange(len(data) - GRAM + 1)
        grams = strings.hashes(at, at + GRAM)
        place = _least_places(grams, length - GRAM + 1)
        doc = np.repeat(np.arange(len(part)), np.diff(begin))[: len(place)]
        valid = np.arange(len(place)) + length <= begin[doc + 1]
        new = np.ones(len(place), bool)
        new[1:] = (place[1:] != place[:-1]) | (doc[1:] != doc[:-1])
        starts = np.flatnonzero(new & valid)
        if not len(starts):
            continue
        # a run ends before the next one or before the first string that leaves the document
        stops = np.minimum(np.append(np.flatnonzero(new), len(place))[np.searchsorted(np.flatnonzero(new), starts) + 1],
                           begin[doc[starts] + 1] - length + 1)
        anchor = place[starts]
        name = strings.hashes(starts, stops + length - 1) ^ (anchor - starts).astype("u8")
        # the least of many hashes is nearly always low; scrambled, they fill all ranges evenly
        spread = scrambled(grams[anchor])
        order = np.argsort(spread)
        key = spread[order]
        cuts = np.searchsorted(key, np.arange(1, ranges, dtype="u8") * np.uint64((1 << 64) // ranges))
        own = ids[first : first + len(part)]
        shared = {"ids": lookup.planes(np.diff(own, prepend=0)), "begin": lookup.planes(np.diff(begin[:-1], prepend=0).astype("i8"))}
        yield pd.DataFrame(
            [
                shared | {
                    "range": r, "keys": lookup.planes(np.diff(spread[i], prepend=np.uint64(0))), "names": name[i].tobytes(),
                    "places": lookup.planes(starts[i].astype("u4")), "counts": (stops - starts)[i].astype("u2").tobytes(),
                }
                for r, i in enumerate(np.split(order, cuts))
                if len(i)
            ]
        )


def _sorted_runs(rows: pd.DataFrame, ranges: int) -> pd.DataFrame:
    """Runs of one range that repeat as a whole (open: false) or may in part."""
    columns: list[list[np.ndarray]] = [[], [], [], [], []]
    for row in rows.itertuples():
        ids, begin = np.cumsum(lookup.unplanes(row.ids, "i8")), np.cumsum(lookup.unplanes(row.begin, "i8"))
        place = lookup.unplanes(row.places, "u4").astype("i8")
        doc = np.searchsorted(begin, place, side="right") - 1
        got = (np.cumsum(lookup.unplanes(row.keys, "u8"), dtype="u8"), np.frombuffer(row.names, "u8"), ids[doc],
               (place - begin[doc]).astype("i4"), np.frombuffer(row.counts, "u2"))
        for column, x in zip(columns, got, strict=True):
            column.append(x)
    key, name, doc, place, count = map(np.concatenate, columns)
    order = np.lexsort((place, doc, name, key))
    key, name, doc, place, count = (x[order] for x in (key, name, doc, place, count))
    new_key = np.concatenate([[True], key[1:] != key[:-1]])
    lead = new_key | np.concatenate([[True], name[1:] != name[:-1]])
    names_of_key = np.bincount(np.cumsum(new_key) - 1, lead)[np.cumsum(new_key) - 1]
    out = []
    for rows_of, is_open in ((~lead, False), (lead & (names_of_key > 1), True)):
        out.append(lookup.by_bucket(doc[rows_of], ranges, starts=place[rows_of], counts=count[rows_of]).assign(open=is_open))
    return pd.concat(out)


def _expanded(starts: bytes | None, counts: bytes | None) -> np.ndarray:
    """Every string of the runs, by its start."""
    a, n = np.frombuffer(starts or b"", "i4").astype("i8"), np.frombuffer(counts or b"", "u2").astype("i8")
    return np.repeat(a - np.cumsum(n) + n, n) + np.arange(n.sum())


def _kept(text: str | None, starts: np.ndarray, length: int) -> tuple[int, int, int, str, bytes]:
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), "u1")
    cover = np.zeros(len(data) + 1, "i8")
    np.add.at(cover, starts, 1)
    np.add.at(cover, starts + length, -1)
    gone = np.cumsum(cover)[:-1] > 0
    spans = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
    rest = data[~gone].tobytes()
    return len(data), int(gone.sum()), spans, hashlib.sha256(rest).hexdigest(), rest


def without_repeated_bytes(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 100, with_rest: bool = True
) -> DataFrame:
    """Per document: doc_id, n_bytes, n_removed, n_spans, kept_sha256 and, if asked
    for, kept, the UTF-8 bytes that are left.

    A byte is removed if a string of ``length`` bytes covers it that also starts in
    a document with a smaller id or earlier in the same one.  Strings are judged
    on the input and never cross documents.  A null text is empty.  Ids must be
    whole numbers, unique and not null.  ``length`` is from 24 to 65535.
    """
    if not GRAM <= length < 1 << 16:
        raise ValueError(f"length must be from {GRAM} to 65535")
    chosen = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    ranges = lookup.hash_ranges(docs.sparkSession)

    def runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield from _runs(batch["text"].to_list(), batch["doc_id"].to_numpy("i8"), length, ranges)

    def strings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for first, part in portions(batch["text"].to_list()):
                data, begin = _joined(part)
                rows = range(first, first + len(part))
                at = np.concatenate([_expanded(batch["starts"][i], batch["counts"][i]) + b for i, b in zip(rows, begin[:-1], strict=True)])
                keys = Substrings(data).hashes(at, at + length)
                ids = batch["doc_id"].to_numpy("i8")[first : first + len(part)]
                if len(at):
                    yield pd.DataFrame(lookup.packed(keys, at, ids, begin[:-1], ranges, within=True))

    def finished(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc, text, starts, counts, single in zip(*(batch[c] for c in ("doc_id", "text", "starts", "counts", "single")), strict=True):
                at = np.concatenate([_expanded(starts, counts), np.frombuffer(single or b"", "i4").astype("i8")])
                rows.append((doc, *_kept(text, at, length)))
            out = pd.DataFrame(rows, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])
            yield out if with_rest else out.drop(columns="kept")

    schema = f"{lookup.SCHEMA}, names binary, counts binary"
    found = keep(
        chosen.mapInPandas(runs, schema).groupBy("range")
        .applyInPandas(lambda rows: _sorted_runs(rows, ranges), f"{lookup.SENT}, counts binary, open boolean")
    )
    listed = f"{lookup.FOUND}, counts binary"
    partly = found.where("open").groupBy("bucket").applyInPandas(lookup.gathered, listed)
    single = (
        chosen.join(partly, "doc_id").mapInPandas(strings, lookup.SCHEMA).groupBy("range")
        .applyInPandas(lambda rows: lookup.found_earlier(rows, ranges, within=True), lookup.SENT)
    )
    single = keep(single).groupBy("bucket").applyInPandas(lookup.gathered, lookup.FOUND).withColumnRenamed("starts", "single")
    whole = found.where("not open").groupBy("bucket").applyInPandas(lookup.gathered, listed)
    result = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string" + ", kept binary" * with_rest
    return chosen.join(whole.join(single, "doc_id", "full"), "doc_id", "left").mapInPandas(finished, result)
