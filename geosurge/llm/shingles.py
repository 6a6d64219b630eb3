"""Documents whose sets of word shingles are nearly equal.

Sets are compared by Jaccard similarity, exactly.  Equal sets are one from the
start, and sets are left out if too few of their ``ORDERS`` least hashes are
another set's too: a pair at the threshold shares so few with a chance below one in
a thousand million.  A passage that other documents hold lets no set in by itself.

The others enter index lists, one for each shingle.  A set's shingles are put in
order, rarest first, and only those at its first positions have lists: similar
sets must share one there.  So a passage that many otherwise different documents
hold fills no list, and where two sets stand in a list bounds what they can share,
which skips most of the list.

Sets in a common list form a pair only if their sketches are alike: ``BITS`` bits, one
for the least hash under each order, of which similar sets share most with the same
certainty.  So sets that share a passage and little else are told apart in the lists.

Each list names one of its sets, and every set is compared with the one most like it
of those that its lists name.  What a set is linked to follows from the sets linked
to it, so sets of one group need no further comparison, and lists that hold a single
group are skipped.  When few pairs of different groups are left in common lists, or
few new links are found, all of them are compared, but for sets that differ in too many
of ``SLOTS`` slots, which shows for certain that they are not similar.  No group of copies is ever paired
with itself.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geosurge.llm.components import components
from geosurge.llm.rolling import portions, run_hashes, scrambled, word_hashes
from geosurge.llm.storage import forget, keep, matching

ORDERS = 32
#: Bits of a set's sketch, in two numbers.
BITS = 128
#: Slots, 64 to a number, of which is known if a set has an odd number of shingles there.
SLOTS = 1024
#: Pairs per set, of different groups in a common list, up to which all are compared.
PAIRS_A_SET = 4
_FACTORS = scrambled(np.arange(1, BITS + 1, dtype="u8")) | np.uint64(1)


def shingle_sets(texts: list[str | None], length: int) -> Iterator[np.ndarray]:
    """The sorted distinct hashes of each text's shingles of ``length`` lower-case
    words; a text of fewer words has all of them as its one shingle."""
    for _, part in portions(texts):
        words, begin = word_hashes(part, lower=True)
        runs = run_hashes(words, length)
        for a, b in zip(begin[:-1], begin[1:], strict=True):
            if b - a >= length:
                yield np.unique(runs[a : b - length + 1])
            else:
                yield run_hashes(words[a:b], b - a) if b > a else np.zeros(0, "u8")


def _least_hashes(shingles: np.ndarray, orders: int = ORDERS) -> np.ndarray:
    """The least hash under each order, told apart by the order's number."""
    least = np.full(orders, np.iinfo("u8").max, "u8")
    with np.errstate(over="ignore"):
        for i in range(0, len(shingles), 4096):
            mixed = shingles[i : i + 4096] * _FACTORS[:orders, None]
            np.minimum(least, (mixed ^ (mixed >> np.uint64(32))).min(axis=1), out=least)
        return scrambled(least + np.arange(orders, dtype="u8")).view("i8")


def _sketch(shingles: np.ndarray) -> np.ndarray:
    """A bit of the least hash under each order, as two numbers."""
    return np.packbits((_least_hashes(shingles, BITS) & 1).astype(bool)).view("i8")


def _odd_slots(shingles: np.ndarray) -> np.ndarray:
    """A bit for each slot that holds an odd number of the shingles.  Each slot in which
    two sets differ has a shingle that only one of them has."""
    slots = (scrambled(shingles) % np.uint64(SLOTS)).astype("i8")
    return np.packbits((np.bincount(slots, minlength=SLOTS) & 1).astype(bool)).view("i8")


def _surely_shared(p: float, orders: int) -> int:
    """Of so many orders, those under which similar sets agree, but for one pair in a
    thousand million; ``p`` is the chance that they agree under one."""
    chance, n = 0.0, 0
    while n < orders and (chance := chance + comb(orders, n) * p**n * (1 - p) ** (orders - n)) < 1e-9:
        n += 1
    return max(n, 1)


def _similar(a: Column, b: Column, percent: int) -> Column:
    return _enough(F.size(F.array_intersect(a, b)), F.size(a), F.size(b), percent)


def _enough(shared: Column, a: Column, b: Column, percent: int) -> Column:
    """Whether sets of sizes a and b with so many common shingles are similar."""
    return shared * 100 >= (a + b - shared) * percent


def similar_documents(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 5, percent: int = 75
) -> DataFrame:
    """Per document: doc_id, n_shingles and component_id, the least doc_id that
    links reach; two documents link when their sets' Jaccard similarity is at
    least ``percent`` hundredths.

    Null texts and texts without words have no shingles and link with nothing.
    Rows that repeat an id are linked if their texts are similar.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    kind = texts.schema["doc_id"].dataType.simpleString()

    def sketched(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for s in shingle_sets(batch["text"].to_list(), length):
                with np.errstate(over="ignore"):
                    names = s.sum(dtype="u8"), scrambled(s).sum(dtype="u8")
                rows.append((len(s), *np.array(names, "u8").view("i8").tolist(), _least_hashes(s) if len(s) else None))
            out = pd.DataFrame(rows, columns=["n_shingles", "s1", "s2", "keys"])
            yield out.assign(doc_id=batch["doc_id"].to_numpy())

    schema = f"doc_id {kind}, n_shingles long, s1 long, s2 long, keys array<long>"
    sketches = keep(texts.mapInPandas(sketched, schema))
    named = sketches.where("n_shingles > 0").groupBy("s1", "s2", "n_shingles").agg(F.min("doc_id").alias("id"))
    named = keep(named)
    firsts = sketches.join(named.select(F.col("id").alias("doc_id")), "doc_id", "left_semi")
    keyed = firsts.select("doc_id", F.explode("keys").alias("key"))
    shared = keyed.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key")

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [s.view("i8") for s in shingle_sets(batch["text"].to_list(), length)]
            bits = np.array([_sketch(s.view("u8")) for s in sets], "i8").reshape(-1, 2)
            yield pd.DataFrame({
                "id": batch["doc_id"], "n_shingles": [len(s) for s in sets], "bits1": bits[:, 0], "bits2": bits[:, 1], "shingles": sets,
                "odd": [_odd_slots(s.view("u8")) for s in sets],
            })

    met = keyed.join(shared, "key", "left_semi").groupBy("doc_id").agg(F.count("*").alias("n"))
    wanted = met.where(F.col("n") >= _surely_shared(percent / 100, ORDERS)).select("doc_id")
    schema = f"id {kind}, n_shingles long, bits1 long, bits2 long, shingles array<long>, odd array<long>"
    sets = keep(texts.join(wanted, "doc_id", "left_semi").mapInPandas(hashed, schema))
    links = components(_links(_index(sets, percent), sets, percent))
    grouped = named.join(links, "id", "left").select("s1", "s2", "n_shingles", F.coalesce("component", "id").alias("component"))
    return sketches.join(grouped, ["s1", "s2", "n_shingles"], "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")
    )


def _index(sets: DataFrame, percent: int) -> DataFrame:
    """The lists: key (a shingle), id, n_shingles, the set's sketch and position, from 0,
    of the shingle among the set's shingles with the rarest first."""
    shingles = sets.select("id", F.explode("shingles").alias("key"))
    uses = shingles.groupBy("key").agg(F.count("*").alias("uses")).where("uses > 1")
    ranked = shingles.join(uses, "key").groupBy("id").agg(F.sort_array(F.collect_list(F.struct("uses", "key"))).alias("ranked"))
    # shingles of no other set come first; their lists would have one entry
    alone = F.col("n_shingles") - F.size("ranked")
    first = F.col("n_shingles") - F.ceil(F.col("n_shingles") * percent / 100) + 1
    listed = F.slice("ranked", F.lit(1), F.greatest(first - alone, F.lit(0)).cast("int"))
    facts = ["id", "n_shingles", "bits1", "bits2"]
    rows = sets.select(*facts).join(ranked, "id").select(*facts, alone.alias("alone"), F.posexplode(listed))
    return keep(rows.select("col.key", *facts, (F.col("alone") + F.col("pos")).alias("position")))


def _links(rows: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """(a, b): similar sets, enough of them to connect all that are linked.
    ``rows`` holds the lists."""
    n, turn, stalled = sets.count(), 0, False
    odd, sets = sets.select("id", "odd"), sets.select("id", "shingles")
    found = sets.select(F.col("id").alias("a"), F.col("id").alias("b")).limit(0)
    written, rows = rows, rows.withColumn("group", F.col("id"))
    facts = ["id", "n_shingles", "bits1", "bits2", "group", "position"]
    names = ["other", "other_n", "other_bits1", "other_bits2", "other_group", "other_position"]
    as_other = [F.col(c).alias(name) for c, name in zip(facts, names, strict=True)]
    # the first shingle that two sets share has nothing shared before it
    after = F.least(F.col("n_shingles") - F.col("position"), F.col("other_n") - F.col("other_position"))
    unlike = sum(F.bit_count(F.col(b).bitwiseXOR(F.col(f"other_{b}"))) for b in ("bits1", "bits2"))
    # unequal least hashes agree in every other bit
    alike = unlike <= BITS - _surely_shared((1 + percent / 100) / 2, BITS)
    possible = alike & _enough(after, F.col("n_shingles"), F.col("other_n"), percent)
    differ = sum(F.bit_count(F.col("odd")[i].bitwiseXOR(F.col("other_odd")[i])) for i in range(SLOTS // 64))
    both = F.col("n_shingles") + F.col("other_n")
    # no more than half of what the sets hold without these
    close = _enough((both - differ) / 2, F.col("n_shingles"), F.col("other_n"), percent)
    while True:
        one = F.min(F.struct(F.xxhash64("id", F.lit(turn)).alias("h"), *facts)).alias("one")
        groups = rows.groupBy("key", "group").agg(F.count("*").alias("n"), one)
        lists = groups.groupBy("key").agg(
            F.sum("n").alias("n"), F.sum(F.col("n") * F.col("n")).alias("within"), F.min("one").alias("one")
        ).where("n * n > within")
        lists = keep(lists)
        pairs = lists.agg(F.sum(F.col("n") * F.col("n") - F.col("within")) / 2).first()[0] or 0
        if not pairs:
            return found
        rows = keep(rows.join(lists.select("key"), "key"))
        forget(written)
        written = rows
        last = stalled or pairs <= PAIRS_A_SET * n
        apart = F.col("group") != F.col("other_group")
        if last:
            known = rows.join(odd, "id")
            met = known.join(known.select("key", *as_other, F.col("odd").alias("other_odd")), "key")
            met = met.where(apart & (F.col("id") > F.col("other")) & possible & close).select("id", "other").distinct()
        else:
            met = rows.join(lists.select("key", "one.*").select("key", *as_other), "key").where(apart & possible)
            met = met.groupBy("id").agg(F.min(F.struct(unlike.alias("unlike"), "other")).alias("best")).select("id", "best.other")
        met = keep(met)
        needed = matching(sets, "id", met.select(F.explode(F.array("id", "other")).alias("id")).distinct())
        others = needed.select(F.col("id").alias("other"), F.col("shingles").alias("other_shingles"))
        compared = met.join(needed, "id").join(others, "other")
        near = compared.where(_similar(F.col("shingles"), F.col("other_shingles"), percent))
        near = keep(near.select(F.col("id").alias("a"), F.col("other").alias("b")))
        found = found.union(near)
        if last:
            return found
        stalled = near.count() * 50 < n
        joined = components(found)
        rows = rows.drop("group").join(joined, "id", "left").select(
            "key", *[c for c in facts if c != "group"], F.coalesce("component", "id").alias("group")
        )
        turn += 1
