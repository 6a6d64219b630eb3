"""Mixing sources to target weights.

Every source's words, document after document, form one stream that is cut into
blocks of a fixed number of words.  A source whose target is R words fills
slots of output shards with its blocks: slot j of a pass over the stream takes
the block that the source's pseudorandom permutation of that pass maps j to, and
the last slot takes only the words still missing.  Each slot draws its shard by
hash, so a shard's source counts are a multinomial draw whose totals over all
shards are exactly the targets.

Only DataFrame functions are used, and no step needs all rows of a source in
one task: positions in a stream come from sums over hashed buckets, and slots
and documents meet on (source, block).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geosurge.llm.storage import WORD, beside, keep, let, numbered

#: Buckets that a source's documents are spread over to sum up their sizes.
BUCKETS = 1024
#: Slots that one row of the slot table's first step stands for.
CHUNK = 4096


@dataclass
class Mix:
    """``documents``: one row per document (id, size, source_size, target, stream,
    start); ``slots``: one row per block taken (stream, pass, slot, shard, block,
    words); ``segments``: the part of each document in each taken block."""

    documents: DataFrame
    slots: DataFrame
    segments: DataFrame


def source_targets(
    sizes: DataFrame, weights: tuple[int, ...] = (5, 2, 1), share: float = 1.5, most: float = 2.0
) -> DataFrame:
    """Target words per source, from (source, source_size).

    Sources in code point order, null last, weigh ``weights`` in turn and share
    ``share`` times all words.  A target stops at ``most`` times its source's
    size; the excess is shared again by weight until no target is above.
    """
    turn = F.array(*[F.lit(float(w)) for w in weights])
    sources = keep(
        numbered(sizes, F.asc_nulls_last("source"), name="stream").select(
            "source",
            "stream",
            "source_size",
            F.element_at(turn, (F.col("stream") % len(weights) + 1).cast("int")).alias("weight"),
            (F.col("source_size") * most).alias("cap"),
        )
    )
    level, full = 0.0, -1
    while True:
        closed = F.col("cap") <= F.col("weight") * level
        total, capped, n, open_weight = sources.agg(
            F.coalesce(F.sum("source_size"), F.lit(0)) * F.lit(share),
            F.coalesce(F.sum(F.when(closed, F.col("cap"))), F.lit(0.0)),
            F.count(F.when(closed, 1)),
            F.coalesce(F.sum(F.when(~closed, F.col("weight"))), F.lit(0.0)),
        ).first()
        if n == full or not open_weight:
            break
        full, level = n, (total - capped) / open_weight
    target = F.least("cap", F.col("weight") * level)
    return sources.select("source", "stream", "source_size", target.alias("target"))


def permuted(x: Column, n: Column, *key: Column) -> Column:
    """A pseudorandom permutation of 0..n-1 applied to ``x``, chosen by ``key``:
    rounds of a rotation of all n values and an xor-shift of the largest power
    of two below them, each of which maps values one to one."""
    bits = F.length(F.bin(n)) - 1
    mask = F.call_function("shiftleft", F.lit(1).cast("long"), bits) - 1
    half = F.greatest(F.floor(bits / 2).cast("int"), F.lit(1))

    def mixed(low: Column) -> Column:
        return low.bitwiseXOR(F.call_function("shiftleft", low, half)).bitwiseAND(mask)

    def turn(value: Column, shift: Column) -> Column:
        return let(
            F.pmod(value + shift, n),
            lambda v: F.when(
                v <= mask, let(v.bitwiseXOR(F.call_function("shiftright", v, half)), mixed)
            ).otherwise(v),
        )

    shifts = F.array(*[F.pmod(F.xxhash64(*key, F.lit(i)), n) for i in range(4)])
    return F.aggregate(shifts, x, turn)


def mix_sources(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: tuple[int, ...] = (5, 2, 1),
    share: float = 1.5,
    most: int = 2,
    block_words: int = 512,
    shard_slots: int = 1024,
    seed: int = 17,
) -> Mix:
    """Decide which words of which documents a weighted mix of sources takes.

    A null text has no words and is taken 0 times; null sources are one source;
    rows that repeat an id, or whole rows, are documents of their own.  Other
    columns are ignored.  No word is taken more than ``most`` times, and the
    same input gives the same mix.
    """
    words = F.regexp_count(F.coalesce(F.col(text_col), F.lit("")), F.lit(WORD)).cast("long")
    sized = keep(docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), words.alias("size")))
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = keep(source_targets(sizes, weights, share, most))

    bucket = F.pmod(F.xxhash64("id"), F.lit(BUCKETS)).alias("bucket")
    known = sized.withColumnRenamed("source", "named").join(
        sources, F.col("named").eqNullSafe(F.col("source"))
    ).select("id", "size", "stream", "source_size", "target", bucket)
    sums = known.groupBy("stream", "bucket").agg(F.sum("size").alias("words"))
    before = F.sum("words").over(Window.partitionBy("stream").orderBy("bucket")) - F.col("words")
    within = F.sum("size").over(
        Window.partitionBy("stream", "bucket").orderBy("id", "size").rowsBetween(Window.unboundedPreceding, 0)
    )
    placed = keep(
        known.withColumn("within", within - F.col("size"))
        .join(sums.select("stream", "bucket", before.alias("before")), ["stream", "bucket"])
        .select("id", "size", "source_size", "target", "stream", (F.col("before") + F.col("within")).alias("start"))
    )

    slots = keep(_slots(sources, block_words, shard_slots, most, seed))
    first = F.floor(F.col("start") / block_words)
    last = F.floor((F.col("start") + F.col("size") - 1) / block_words)
    spans = placed.where("size > 0").select("*", F.explode(F.sequence(first, last)).alias("block"))
    offset = F.greatest(F.col("start"), F.col("block") * block_words)
    end = F.least(
        F.col("start") + F.col("size"), F.col("block") * block_words + F.col("words")
    )
    segments = (
        spans.join(slots, ["stream", "block"])
        .where(end > offset)
        .select(
            "id", "stream", "start", "size", "pass", "shard", "slot",
            (offset - F.col("start")).alias("from_word"), (end - offset).alias("n_words"),
        )
    )
    return Mix(placed, slots, segments)


def _slots(sources: DataFrame, block_words: int, shard_slots: int, most: int, seed: int) -> DataFrame:
    """One row per block that the mix takes."""
    size, want = F.col("source_size"), F.round("target").cast("long")
    passes = F.explode(F.sequence(F.lit(0), F.lit(most - 1))).alias("pass")
    rest = F.least(F.greatest(F.col("want") - F.col("pass") * size, F.lit(0)), size)
    needed = F.ceil(F.col("rest") / block_words)
    shards = F.ceil(F.col("all_words") / (block_words * shard_slots))
    everything = sources.agg(F.coalesce(F.sum("target"), F.lit(0.0)).alias("all_words"))
    chunks = (
        sources.crossJoin(F.broadcast(everything))  # one row: the sum over all sources
        .select("stream", "source_size", want.alias("want"), shards.alias("shards"), passes)
        .withColumn("rest", rest)
        .where("rest > 0")
        .select("*", F.explode(F.sequence(F.lit(0), F.floor((needed - 1) / CHUNK))).alias("chunk"))
        .repartition(int(sources.sparkSession.conf.get("spark.sql.shuffle.partitions")), "stream", "pass", "chunk")
    )
    last = F.least((F.col("chunk") + 1) * CHUNK, needed) - 1
    slot = chunks.select("*", F.explode(F.sequence(F.col("chunk") * CHUNK, last)).alias("slot"))
    whole = F.floor(size / block_words)
    key = (F.col("stream"), F.col("pass"), F.lit(seed))
    block = F.when(
        F.col("slot") < whole, permuted(F.col("slot"), F.greatest(whole, F.lit(1)), *key)
    ).otherwise(F.col("slot"))
    return slot.select(
        "stream",
        "pass",
        "slot",
        F.pmod(F.xxhash64(*key, "slot"), F.greatest("shards", F.lit(1))).alias("shard"),
        block.alias("block"),
        F.least(F.lit(block_words), F.col("rest") - F.col("slot") * block_words).alias("words"),
    )


def words_taken(mix: Mix) -> DataFrame:
    """Per document: id, size, source_size, target (its source's) and taken, the
    words the mix takes from it, repeats counted."""
    key = ["id", "stream", "start", "size"]
    taken = mix.segments.select(*key, "n_words")
    every = mix.documents.select(*key, "source_size", "target", F.lit(0).cast("long").alias("n_words"))
    return (
        taken.withColumns({"source_size": F.lit(None).cast("long"), "target": F.lit(None).cast("double")})
        .unionByName(every)
        .groupBy(*key)
        .agg(
            F.max("source_size").alias("source_size"),
            F.max("target").alias("target"),
            F.sum("n_words").alias("taken"),
            F.count("target").alias("copies"),
        )
        .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
        .select("id", "size", "source_size", "target", "taken")
    )


def mixed_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """``docs`` as the mix takes them, all columns kept: one row per document and
    pass that takes words from it, with those words and the space after them."""
    mix = mix_sources(docs, id_col, text_col, **options)
    part = F.struct("from_word", "n_words")
    taken = mix.segments.groupBy(F.col("id").alias("_id"), "start", "stream", "size", "pass").agg(
        F.array_sort(F.collect_list(part)).alias("parts"), F.sum("n_words").alias("taken")
    )
    # rows that repeat an id would meet each other's parts
    taken = taken.groupBy("_id", "size", "pass").agg(F.max(F.struct("taken", "parts")).alias("best"))
    taken, own = beside(docs, taken)
    word = F.lit(WORD + r"[\x20\x09-\x0D]*")

    def chosen(words: Column) -> Column:
        pieces = F.transform(f"{own}.best.parts", lambda p: F.slice(words, (p["from_word"] + 1).cast("int"), p["n_words"].cast("int")))
        return F.array_join(F.flatten(pieces), "")

    some = let(F.regexp_extract_all(F.col(text_col), word, F.lit(0)), chosen)
    text = F.when(F.col(f"{own}.best.taken") == F.col(f"{own}.size"), F.col(text_col)).otherwise(some)
    same = F.col(id_col).eqNullSafe(F.col(f"{own}._id")) & (F.regexp_count(text_col, F.lit(WORD)) == F.col(f"{own}.size"))
    return docs.join(taken, same).withColumn(text_col, text).select(*docs.columns)
