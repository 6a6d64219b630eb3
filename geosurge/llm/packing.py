"""Best-two-fit packing of tokenized documents into fixed-length sequences.

A sequence is filled greedily with the longest piece that still fits.  Then its
shortest piece is replaced by the two unpacked pieces that fit the widened gap
more tightly, if there are two.  Pieces are dealt by hash into groups of
bounded size, each packed in one task; since every group has the same mix of
lengths, only a group's last few sequences stay partly empty.
"""

from __future__ import annotations

import json
import zlib
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geosurge.llm.storage import keep

#: How the byte-level vocabulary splits text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Pieces packed together in one task.
GROUP = 20_000


@lru_cache(maxsize=4)
def _encoding(vocabulary: str) -> tiktoken.Encoding:
    """The byte-level BPE of a tokenizer's JSON text.  Its ids are merge ranks,
    which is all that an encoder of ordinary text needs; tokens added for
    special purposes are left out, so their names are ordinary text."""
    spec = json.loads(vocabulary)
    special = {t["content"] for t in spec.get("added_tokens", [])}
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(printable)]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    ranks = {
        bytes(byte_of[c] for c in token): i
        for token, i in spec["model"]["vocab"].items()
        if token not in special
    }
    return tiktoken.Encoding("vocabulary", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def token_pieces(
    docs: DataFrame,
    tokenizer: str,
    capacity: int = 2048,
    end_id: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    with_ids: bool = False,
) -> DataFrame:
    """Token ids of every document followed by ``end_id``, in pieces of at most
    ``capacity``: doc_id, piece, start, length, ids_crc32 (of the little-endian
    32-bit ids) and, on request, ids.

    Only longer documents are cut, into full pieces after a first one that may
    be shorter.  A null or empty text is the end token alone; rows that repeat
    an id are documents of their own.  ``tokenizer`` is the path of a byte-level
    BPE vocabulary in JSON.
    """
    with open(tokenizer, encoding="utf-8") as f:
        vocabulary = docs.sparkSession.sparkContext.broadcast(f.read())

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = _encoding(vocabulary.value).encode_ordinary
        for batch in batches:
            rows = []
            for doc, text in zip(batch["doc_id"], batch["text"], strict=True):
                ids = np.array([*encode(text or ""), end_id], dtype="<u4")
                start, stop = 0, len(ids) % capacity or capacity
                piece = 0
                while start < len(ids):
                    part = ids[start:stop]
                    row = (doc, piece, start, len(part), zlib.crc32(part.tobytes()))
                    rows.append((*row, part.astype("i4")) if with_ids else row)
                    start, stop, piece = stop, stop + capacity, piece + 1
            names = ["doc_id", "piece", "start", "length", "ids_crc32"] + ["ids"] * with_ids
            out = pd.DataFrame(rows, columns=names)
            yield out.astype({"doc_id": batch["doc_id"].dtype})

    kind = docs.schema[id_col].dataType.simpleString()
    schema = f"doc_id {kind}, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids
    return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).mapInPandas(cut, schema)


def best_two_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece, given lengths up to ``capacity``."""
    waiting: dict[int, list[int]] = defaultdict(list)
    for i, n in enumerate(lengths.tolist()):
        waiting[n].append(i)
    sizes = sorted(waiting)  # lengths that still have unpacked pieces
    bins, offsets = np.zeros(len(lengths), "i8"), np.zeros(len(lengths), "i8")

    def take(n: int) -> int:
        item = waiting[n].pop()
        if not waiting[n]:
            del sizes[bisect_right(sizes, n) - 1]
        return item

    number = 0
    while sizes:
        packed, gap = [], capacity
        while (at := bisect_right(sizes, gap)) > 0:
            n = sizes[at - 1]
            packed.append((n, take(n)))
            gap -= n
        if gap and len(packed) > 1 and sizes:
            smallest, item = packed[-1]
            if pair := _tighter_pair(sizes, waiting, gap + smallest, smallest):
                packed[-1:] = [(n, take(n)) for n in pair]
                if not waiting[smallest]:
                    sizes.insert(bisect_right(sizes, smallest), smallest)
                waiting[smallest].append(item)
        at = 0
        for n, item in packed:
            bins[item], offsets[item] = number, at
            at += n
        number += 1
    return bins, offsets


def _tighter_pair(sizes: list[int], waiting: dict, gap: int, least: int) -> tuple[int, int] | None:
    """The two unpacked lengths with the greatest sum in (least, gap]."""
    best, pair = least, None
    low, high = 0, bisect_right(sizes, gap) - 1
    while low <= high:
        total = sizes[low] + sizes[high]
        if total > gap or low == high and len(waiting[sizes[low]]) < 2:
            high -= 1
            continue
        if total > best:
            best, pair = total, (sizes[high], sizes[low])
            if total == gap:
                break
        low += 1
    return pair


def pack(pieces: DataFrame, capacity: int = 2048, group: int = GROUP) -> DataFrame:
    """``pieces`` with the sequence_id each is packed into and its offset there,
    gapless from 0.  An empty table gives an empty table."""
    groups = -(-max(pieces.count(), 1) // group)

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        bins, offsets = best_two_fit(rows["length"].to_numpy(), capacity)
        first = int(rows["_group"].iloc[0]) << 32
        return rows.drop(columns="_group").assign(sequence_id=first + bins, offset=offsets)

    dealt = pieces.withColumn("_group", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(groups)))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return dealt.groupBy("_group").applyInPandas(fit, f"{schema}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048, **columns: str) -> DataFrame:
    """Tokenize ``docs`` and pack them: one row per piece."""
    return pack(keep(token_pieces(docs, tokenizer, capacity, **columns)), capacity)
