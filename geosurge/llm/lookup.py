"""Finding which of many hashed strings occur earlier in a corpus.

Hashes travel in packed arrays, one row per portion of text and range of
hashes, so a task sorts numbers instead of handling a row per string.  Strings
that repeat within a portion are settled there; only the portion's first
occurrence of each is looked up, which bounds what a very frequent one adds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import SparkSession

from geosurge.llm.rolling import scrambled

SCHEMA = "ids binary, begin binary, range int, keys binary, places binary"
SENT = "bucket int, docs binary, starts binary"
FOUND = "doc_id long, starts binary"


def hash_ranges(spark: SparkSession) -> int:
    """Ranges of hashes: a few for each shuffle partition, to keep groups small."""
    return 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))


def planes(x: np.ndarray) -> bytes:
    """The array's bytes, all lowest ones first, so that leading zeros compress."""
    return np.ascontiguousarray(x.view("u1").reshape(len(x), x.itemsize).T).tobytes()


def unplanes(data: bytes, kind: str) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, "u1").reshape(size, -1).T).view(kind).ravel()


def packed(
    keys: np.ndarray, places: np.ndarray, ids: np.ndarray, begin: np.ndarray, ranges: int, within: bool
) -> Iterator[dict]:
    """Rows to look up for one portion of text: the strings with these hashes
    start at ``places`` of the portion, whose documents ``ids`` start at ``begin``.
    Earlier means a smaller id or, if ``within``, also a smaller place in the same
    document."""
    if not len(keys):
        return
    docs = ids[np.searchsorted(begin, places, side="right") - 1]
    order = np.lexsort((places, docs, keys))
    keys, places, docs = keys[order], places[order], docs[order]
    lead = np.concatenate([[True], keys[1:] != keys[:-1]])
    repeated = ~lead if within else docs > docs[np.flatnonzero(lead)][np.cumsum(lead) - 1]
    names = {"ids": planes(np.diff(ids, prepend=0)), "begin": planes(np.diff(begin, prepend=0).astype("i8"))}
    if repeated.any():
        # any range will do for these; a hash spreads the portions over tasks
        yield names | {"range": int(keys[-1] ^ keys[0]) % ranges, "keys": b"", "places": planes(np.sort(places[repeated]).astype("u4"))}
    keys, places = keys[~repeated], places[~repeated]
    cuts = np.searchsorted(keys, np.arange(1, ranges, dtype="u8") * np.uint64((1 << 64) // ranges))
    for r, (k, p) in enumerate(zip(np.split(keys, cuts), np.split(places, cuts), strict=True)):
        if len(k):
            yield names | {"range": r, "keys": planes(np.diff(k, prepend=np.uint64(0))), "places": planes(p.astype("u4"))}


def found_earlier(rows: pd.DataFrame, ranges: int, within: bool) -> pd.DataFrame:
    """Where strings of one range start that occur earlier too, for ``gathered``."""
    docs, places, keys, settled = [], [], [], []
    for row in rows.itertuples():
        ids, begin = np.cumsum(unplanes(row.ids, "i8")), np.cumsum(unplanes(row.begin, "i8"))
        place = unplanes(row.places, "u4").astype("i8")
        doc = np.searchsorted(begin, place, side="right") - 1
        docs.append(ids[doc])
        places.append((place - begin[doc]).astype("i4"))
        keys.append(np.cumsum(unplanes(row.keys, "u8"), dtype="u8") if row.keys else np.zeros(len(place), "u8"))
        settled.append(np.full(len(place), not row.keys))
    docs, places, keys, known = map(np.concatenate, (docs, places, keys, settled))
    rest = np.flatnonzero(~known)
    order = rest[np.lexsort((places[rest], docs[rest], keys[rest]))]
    if len(order):
        lead = np.concatenate([[True], keys[order][1:] != keys[order][:-1]])
        least = docs[order][np.flatnonzero(lead)][np.cumsum(lead) - 1]
        known[order] = ~lead if within else docs[order] > least
    return by_bucket(docs[known], ranges, starts=places[known])


def _split(keys: np.ndarray, **values: np.ndarray) -> tuple[np.ndarray, dict[str, list[bytes]]]:
    """The distinct keys, and the bytes of each one's values."""
    order = np.argsort(keys, kind="stable")
    distinct, at = np.unique(keys[order], return_index=True)
    return distinct, {k: [x.tobytes() for x in np.split(v[order], at[1:])] if len(at) else [] for k, v in values.items()}


def by_bucket(docs: np.ndarray, ranges: int, **values: np.ndarray) -> pd.DataFrame:
    """Values of many documents, packed in one row per bucket of documents: a row
    per document from every range would grow with the square of the input."""
    buckets = (scrambled(docs.astype("i8").view("u8")) % np.uint64(ranges)).astype("i4")
    distinct, parts = _split(buckets, docs=docs, **values)
    return pd.DataFrame({"bucket": distinct} | parts)


def gathered(rows: pd.DataFrame) -> pd.DataFrame:
    """One row per document of a bucket, with the bytes of its starts (32-bit
    places in the document) and, if there are any, counts."""
    kinds = {"starts": "i4", "counts": "u2"}
    docs = np.frombuffer(b"".join(rows["docs"]), "i8")
    values = {k: np.frombuffer(b"".join(rows[k]), kinds[k]) for k in kinds if k in rows}
    distinct, parts = _split(docs, **values)
    return pd.DataFrame({"doc_id": distinct} | parts)
