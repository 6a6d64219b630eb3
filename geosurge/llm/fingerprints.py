"""Winnowing fingerprints of documents.

A text is a list of tokens: its words, the longer ones in parts of eight
characters.  Every run of ``GRAM`` tokens is hashed, and of every window of
successive hashes the least is kept, the rightmost of equal ones, together with
its position.  Two texts that share GRAM + window - 1 successive tokens
therefore share a fingerprint entry.  Windows span 16 hashes, less in short
texts, so that these keep several entries too.

Only built-in DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geosurge.llm.storage import let, numbered

TOKEN = r"[^\x20\x09-\x0D]{1,8}"
GRAM = 4
WINDOW = 16
#: A kept entry is one long: 35 bits of hash above 28 bits that hold the position.
PLACE_BITS = 28
LAST = (1 << PLACE_BITS) - 1


def winnow(text: Column) -> Column:
    """Fingerprint entries of a text, in order of position.  A null text counts
    as empty; a text without tokens has none; one of fewer than ``GRAM`` tokens
    has a single entry for all of them."""

    def entries(hashes: Column) -> Column:
        return F.transform(
            F.sequence(F.lit(0), F.greatest(F.size(hashes) - GRAM, F.lit(0))),
            lambda i: F.shiftleft(
                F.xxhash64(*[F.get(hashes, i + k) for k in range(GRAM)]).bitwiseAND((1 << 35) - 1), PLACE_BITS
            ).bitwiseOR(LAST - i),
        )

    def least_of_4(values: Column, step: int, count: Column) -> Column:
        return F.transform(
            F.sequence(F.lit(0), count - 1), lambda i: F.least(*[F.get(values, i + k * step) for k in range(4)])
        )

    def least(grams: Column) -> Column:
        n = F.size(grams)
        width = F.greatest(F.floor(n / 8).cast("int"), F.lit(1))
        narrow = let(
            width,
            lambda w: F.transform(F.sequence(F.lit(1), n - w + 1), lambda i: F.array_min(F.slice(grams, i, w))),
        )
        # the least of 16 is the least of 4 neighbouring leasts of 4
        wide = let(least_of_4(grams, 1, n), lambda fours: least_of_4(fours, 4, n - WINDOW + 1))
        return F.array_distinct(F.when(n < 8 * WINDOW, narrow).otherwise(wide))

    tokens = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(TOKEN), F.lit(0))
    empty = F.array().cast("array<bigint>")
    hashed = F.transform(tokens, lambda t: F.xxhash64(t))
    return let(hashed, lambda t: F.when(F.size(t) == 0, empty).otherwise(let(entries(t), least)))


def printed(entries: Column) -> Column:
    """A fingerprint as text: hash@position for each entry."""
    one = lambda x: F.concat(F.hex(F.shiftright(x, PLACE_BITS)), F.lit("@"), LAST - x.bitwiseAND(LAST))
    return F.array_join(F.transform(entries, one), " ")


def likeness(a: Column, b: Column) -> Column:
    """Jaccard similarity of two fingerprints' hashes, wherever they stand; 1 for
    two empty ones."""
    hashes = lambda x: F.array_distinct(F.transform(x, lambda e: F.shiftright(e, PLACE_BITS)))

    def ratio(pair: Column) -> Column:
        shared = F.size(F.array_intersect(pair["a"], pair["b"]))
        either = F.size(pair["a"]) + F.size(pair["b"]) - shared
        return F.when(either == 0, 1.0).otherwise(shared / either)

    return let(F.struct(hashes(a).alias("a"), hashes(b).alias("b")), ratio)


def edit_robustness(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How well fingerprints tell an edited text from a different one.

    Each text is compared with an edited copy, whose last third is replaced by
    the start of the next document (ids descending, the first follows the last),
    and with that next document.  Ids must be unique and not null; a null text
    is empty.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    base = docs.select(F.col(id_col).alias("doc_id"), text.alias("text"))
    order = numbered(base.select("doc_id", F.length("text").alias("n_chars")), F.desc("doc_id"))
    n = order.count()
    # each document's own text is also what the document before it borrows from
    before = order.select(
        F.pmod(F.col("ordinal") + 1, F.lit(max(n, 1))).alias("ordinal"),
        F.col("doc_id").alias("taker"),
        F.floor(F.col("n_chars") / 3).cast("int").alias("third"),
    )
    lent = order.select("doc_id", "ordinal").join(before, "ordinal").select("doc_id", "taker", "third")
    marked = base.withColumn("print", winnow(F.col("text")))
    given = marked.join(lent, "doc_id").select(
        F.col("taker").alias("doc_id"),
        "third",
        F.substring(F.col("text"), F.lit(1), F.col("third")).alias("head"),
        F.col("print").alias("next_print"),
    )
    kept = F.substring(F.col("text"), F.lit(1), F.length("text") - F.col("third"))
    return (
        marked.join(given, "doc_id")
        .withColumn("edited", F.concat(kept, F.col("head")))
        .withColumn("edited_print", winnow(F.col("edited")))
        .select(
            "doc_id",
            F.length("text").cast("long").alias("n_chars"),
            F.sha2(F.col("edited"), 256).alias("edited_sha256"),
            printed(F.col("print")).alias("fingerprint"),
            printed(F.col("edited_print")).alias("edited_fingerprint"),
            likeness(F.col("print"), F.col("edited_print")).alias("near_edited"),
            likeness(F.col("print"), F.col("next_print")).alias("near_next"),
        )
    )
