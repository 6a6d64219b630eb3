"""Removing lines that repeat, exactly or nearly, anywhere in a corpus.

Lines are compared without case, punctuation and the values of digits.  Near
lines meet in lists.  A line's runs of two or three successive words are hashed, and
each two that follow each other among its least hashes name a list: lines that share
most runs share some such two, while lines that only share common words do not.  So a
line enters some eleven lists, or twice as many if it has few words.  Short lines, and those
without spaces, enter the lists of their rarest runs of five characters instead, so
many that lines within the edit distance must meet.

Lines that meet are compared by edit distance.  While many lines share lists, each
list is compared with one of its lines first, and what is linked forms a group.  In
the end all pairs of different groups are compared.  Of each group, the first
occurrence stays.

Only DataFrame functions are used.  No group is collected or paired with itself.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geosurge.llm.components import components
from geosurge.llm.storage import beside, forget, keep, let, matching

#: Characters in a piece of a short line.
GRAM = 5
#: Up to so many characters a line is short.
SHORT = 40
#: Least hashes of a line's runs of three words that name its lists.  Lines of about
#: FEW_WORDS words or fewer have twice as many, of pairs of words.
LEAST, FEW_WORDS = 12, 24
#: Letters that are counted to rule out lines before they are compared.
LETTERS = "etaoinsrhldu"
#: Of the pieces that two short lines must share, so many must be found in lists.
MEETINGS = 3
#: Pairs per distinct line, of different groups in a common list, up to which all are compared.
PAIRS_A_LINE = 8


def normalised(line: Column) -> Column:
    """Lower-case words and zeros for digits, joined by single spaces."""
    # most gaps are single spaces already, and replacing one costs more than passing it
    plain = F.regexp_replace(F.lower(line), r"[^\p{L}\p{N}]{2,}|[^\p{L}\p{N} ]", " ")
    return F.trim(F.regexp_replace(plain, r"\p{N}", "0"))


def text_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, line_no, line): the newline-separated lines of every text."""
    return docs.select(F.col(id_col).alias("doc_id"), F.posexplode(F.split(F.col(text_col), "\n")).alias("line_no", "line"))


def _named(lines: DataFrame) -> DataFrame:
    """(doc_id, line_no, h1, h2, chars, plain) of all lines with words."""
    return lines.where(F.col("line").rlike(r"[\p{L}\p{N}]")).withColumn("plain", normalised(F.col("line"))).select(
        "doc_id", "line_no", F.xxhash64("plain").alias("h1"), F.xxhash64(F.lit(1), "plain").alias("h2"),
        F.length("plain").alias("chars"), "plain",
    )


def _by_characters() -> Column:
    """Whether a line is cut into characters.  Lines that are similar to a short
    one are, and so are those with few spaces, as in Chinese."""
    return F.size(F.split("plain", " ")) * 12 <= F.col("chars")


def _word_lists(plain: Column) -> Column:
    """Names of the lists that a line of words enters.  Lines near the limit of length
    are cut both ways."""

    def named(words: Column, run: int, n: int) -> Column:
        runs = F.transform(words, lambda x, i: F.xxhash64(x, *[F.get(words, i + k) for k in range(1, run)]))
        least = F.slice(F.sort_array(runs), F.lit(1), F.lit(n))
        return let(least, lambda h: F.transform(F.slice(h, F.lit(1), F.size(h) - 1), lambda y, i: F.xxhash64(y, F.get(h, i + 1))))

    def both(words: Column) -> Column:
        none = F.array().cast("array<bigint>")
        few = F.when(F.size(words) < FEW_WORDS * 1.2, named(words, 2, 2 * LEAST)).otherwise(none)
        many = F.when(F.size(words) > FEW_WORDS / 1.2, named(words, 3, LEAST)).otherwise(none)
        return F.array_distinct(F.concat(few, many))

    return let(F.split(plain, " "), both)


def _letters(plain: Column) -> Column:
    """How often each of some frequent letters occurs, and all other characters."""
    counts = [F.length(plain) - F.length(F.replace(plain, F.lit(x), F.lit(""))) for x in LETTERS]
    return let(F.array(*counts), lambda n: F.concat(n, F.array(F.length(plain) - F.aggregate(n, F.lit(0), lambda a, b: a + b))))


def _least_distance(a: Column, b: Column) -> Column:
    """Edits needed at least, from how often letters occur in two lines."""
    surplus = lambda x, y: F.aggregate(F.zip_with(x, y, lambda m, n: F.greatest(m - n, F.lit(0))), F.lit(0), lambda s, n: s + n)
    return F.greatest(surplus(a, b), surplus(b, a))


def _character_lists(lines: DataFrame, similarity: float) -> DataFrame:
    """(key, slot, h1, chars, size, meetings): the lists that each line enters by its
    rarest runs of characters.  A list holds lines of similar length only: each enters
    under its size and the next."""
    grams = F.transform(
        F.sequence(F.lit(1), F.greatest(F.col("chars") - GRAM + 1, F.lit(1))),
        lambda i: F.xxhash64(F.substring("plain", i, F.lit(GRAM))),
    )
    edits = F.floor(F.col("chars") / similarity * (1 - similarity) + 1e-9)
    cut = lines.select("h1", "chars", F.array_distinct(grams).alias("pieces"), edits.alias("edits"))
    shared = F.greatest(F.size("pieces") - F.col("edits") * GRAM, F.lit(1)).cast("int").alias("shared")
    pieces = cut.select("h1", "chars", shared, F.explode("pieces").alias("piece"))
    uses = pieces.groupBy("piece").agg(F.count("*").alias("uses")).where("uses > 1")
    ranked = pieces.join(uses, "piece").groupBy("h1", "chars", "shared").agg(
        F.sort_array(F.collect_list(F.struct("uses", "piece"))).alias("ranked")
    )
    # pieces of no other line are the rarest; their lists would have one entry
    meetings = F.least("shared", F.lit(MEETINGS))
    listed = F.greatest(F.size("ranked") - F.col("shared") + meetings, F.lit(0))
    size = F.floor(F.log("chars") / (1e-6 - math.log(similarity))).cast("int")
    entries = ranked.select("h1", "chars", size.alias("size"), meetings.alias("meetings"), F.explode(F.slice("ranked", F.lit(1), listed)).alias("x"))
    slots = entries.withColumn("slot", F.explode(F.array(F.col("size"), F.col("size") + 1)))
    return slots.select(F.xxhash64("x.piece", "slot").alias("key"), "slot", "h1", "chars", "size", "meetings")


def _lists(named: DataFrame, similarity: float) -> DataFrame:
    """All lists with more than one line.  Those of words hold lines of any length;
    their slot is null."""
    long = named.where(~_by_characters() & (F.col("chars") > SHORT)).select("h1", "chars", _word_lists(F.col("plain")).alias("keys"))
    # a line that occurs very often is one before anything is shuffled
    entries = long.groupBy("h1", "chars").agg(F.first("keys").alias("keys")).select(F.explode("keys").alias("key"), "h1", "chars")
    # counted where they lie, since most of the entries are alone in their list
    common = entries.withColumn("n", F.count("*").over(Window.partitionBy("key"))).where("n > 1")
    none = F.lit(None).cast("int")
    by_words = common.select("key", none.alias("slot"), "h1", "chars", none.alias("size"), F.lit(1).alias("meetings"))
    short = named.where(_by_characters() | (F.col("chars") * similarity <= SHORT))
    texts = short.groupBy("h1", "chars").agg(F.first("plain").alias("plain"))
    return by_words.union(_character_lists(texts, similarity))


def _distance(a: Column, b: Column, most: Column) -> Column:
    """Edit distance, or -1 if above ``most``.  What both lines begin or end with is
    cut off first: it changes no distance, and near lines are mostly that."""
    steps = F.array(*[F.lit(1 << i) for i in reversed(range(24))])

    def without_start(x: Column) -> Column:
        a, b = x["a"], x["b"]
        same = lambda n, step: F.substring(a, n + 1, step) == F.substring(b, n + 1, step)
        room = F.least(F.length(a), F.length(b))
        start = F.aggregate(steps, F.lit(0), lambda n, step: F.when((n + step <= room) & same(n, step), n + step).otherwise(n))
        rest = lambda text, n: F.reverse(F.substring(text, n + 1, F.length(text)))
        return let(start, lambda n: F.struct(rest(a, n).alias("a"), rest(b, n).alias("b"), x["most"].alias("most")))

    lines = let(F.struct(a.alias("a"), b.alias("b"), most.alias("most")), without_start)
    return let(let(lines, without_start), lambda x: F.call_function("levenshtein", x["a"], x["b"], x["most"]))


def _word_edits(a: Column, b: Column) -> Column:
    """Edits that surely suffice: those of each word into the one at its place.
    Null if the lines differ in how many words they have."""
    edits = lambda x, y: F.when(x == y, 0).otherwise(F.levenshtein(x, y))
    total = lambda w: F.aggregate(F.zip_with(w["a"], w["b"], edits), F.lit(0), lambda s, n: s + n)
    words = F.struct(F.split(a, " ").alias("a"), F.split(b, " ").alias("b"))
    return let(words, lambda w: F.when(F.size(w["a"]) == F.size(w["b"]), total(w)))


def _linked(links: DataFrame) -> DataFrame:
    """The fewest links (a, b) that connect what ``links`` connects."""
    return components(links).select(F.col("id").alias("a"), F.col("component").alias("b"))


def near_links(named: DataFrame, n: int, similarity: float) -> DataFrame:
    """(a, b): similar lines (h1), enough of them to connect all that are linked.
    ``named`` holds ``n`` different lines, each any number of times."""
    turn, stalled = 0, False
    tasks = int(named.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    found = named.select(F.col("h1").alias("a"), F.col("h1").alias("b")).limit(0)
    written = keep(_lists(named, similarity))
    rows = written.withColumn("group", F.col("h1"))
    facts = ["h1", "chars", "size", "meetings", "group"]
    as_other = [F.col(c).alias("other" if c == "h1" else f"other_{c}") for c in facts]
    shorter, longer = F.least("chars", "other_chars"), F.greatest("chars", "other_chars")
    # short lines of one size share two lists for each piece; one of them counts
    once = F.col("slot").isNull() | (F.col("slot") == F.greatest("size", "other_size"))
    possible = (F.col("group") != F.col("other_group")) & (shorter >= longer * similarity - 1e-9) & once
    most = F.floor(F.greatest(F.length("plain"), F.length("lead")) * (1 - similarity) + 1e-9).cast("int")
    while True:
        one = F.min(F.struct(F.xxhash64("h1", F.lit(turn)).alias("h"), *facts)).alias("one")
        groups = rows.groupBy("key", "group").agg(F.count("*").alias("n"), one)
        lists = keep(groups.groupBy("key").agg(
            F.sum("n").alias("n"), F.sum(F.col("n") * F.col("n")).alias("within"), F.min("one").alias("one")
        ).where("n * n > within"))
        pairs = lists.agg(F.sum(F.col("n") * F.col("n") - F.col("within")) / 2).first()[0] or 0
        if not pairs:
            return found
        rows = keep(rows.join(lists.select("key"), "key"))
        forget(written)
        written = rows
        last = stalled or pairs <= PAIRS_A_LINE * n
        against = rows.select("key", *as_other) if last else lists.select("key", "one.*").select("key", *as_other)
        ordered = F.col("h1") < F.col("other") if last else F.lit(True)
        met = rows.join(against, "key").where(possible & ordered).groupBy("h1", "other").agg(
            F.count("*").alias("met"), F.min(F.least("meetings", "other_meetings")).alias("enough")
        ).where("met >= enough").select("h1", "other")
        met = keep(met)
        needed = met.select(F.explode(F.array("h1", "other")).alias("h1")).distinct()
        texts = matching(named.select("h1", "plain"), "h1", needed).groupBy("h1").agg(F.first("plain").alias("plain"))
        texts = keep(texts.withColumn("letters", _letters(F.col("plain"))), "zstd")
        as_lead = texts.select(F.col("h1").alias("other"), F.col("plain").alias("lead"), F.col("letters").alias("lead_letters"))
        compared = met.join(texts, "h1").join(as_lead, "other").where(_least_distance(F.col("letters"), F.col("lead_letters")) <= most)
        sure = F.coalesce(_word_edits(F.col("plain"), F.col("lead")) <= most, F.lit(False))
        compared = keep(compared.select("h1", "other", sure.alias("sure")))
        # what these connect needs no full comparison
        before = found
        found = _linked(found.union(compared.where("sure").select("h1", "other")))
        group_of = lambda end: found.select(F.col("a").alias(end), F.col("b").alias(f"{end}_group"))
        apart = F.coalesce("h1_group", "h1") != F.coalesce("other_group", "other")
        open_ = compared.where("not sure").join(group_of("h1"), "h1", "left").join(group_of("other"), "other", "left").where(apart)
        # few rows that each take long, so their number of tasks is fixed
        near = open_.select("h1", "other").join(texts, "h1").join(as_lead, "other").select("h1", "other", "plain", "lead")
        near = near.repartition(tasks, "h1", "other").where(_distance(F.col("plain"), F.col("lead"), most) >= 0)
        found = _linked(found.union(keep(near.select("h1", "other"))))
        if last:
            return found
        stalled = (found.count() - before.count()) * 50 < n
        joined = found.select(F.col("a").alias("h1"), F.col("b").alias("component"))
        rows = rows.drop("group").join(joined, "h1", "left").withColumn("group", F.coalesce("component", "h1")).drop("component")
        turn += 1


def repeated_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", similarity: float = 0.9
) -> DataFrame:
    """Per document with words: doc_id, n_lines (lines with words), n_removed and
    removed, the numbers (from 0) of its lines that occur earlier, exactly or
    with at least this edit similarity; earlier is by doc_id, then line.

    Lines without letters or digits are never removed; null and empty texts have
    no row.  Rows that repeat an id and text count as one document.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    named = keep(_named(text_lines(texts)), "zstd")
    place = F.struct("doc_id", "line_no")
    distinct = keep(named.groupBy("h1", "h2", "chars").agg(F.min(place).alias("first")))
    groups = components(near_links(named, distinct.count(), similarity))
    grouped = distinct.join(groups, distinct["h1"] == groups["id"], "left")
    merged = grouped.where("component is not null").select("component", "first").union(
        distinct.join(groups.select("component").distinct(), F.col("h1") == F.col("component")).select("component", "first")
    )
    leads = merged.groupBy("component").agg(F.min("first").alias("lead"))
    whose = grouped.select("h1", "h2", "first", F.coalesce("component", "h1").alias("component"))
    firsts = whose.join(leads, "component", "left").select("h1", "h2", F.coalesce("lead", "first").alias("kept"))
    gone = F.struct("doc_id", "line_no") != F.col("kept")
    return (
        named.select("doc_id", "line_no", "h1", "h2").distinct().join(firsts, ["h1", "h2"])
        .groupBy("doc_id")
        .agg(
            F.count("*").alias("n_lines"), F.count(F.when(gone, 1)).alias("n_removed"),
            F.array_sort(F.collect_list(F.when(gone, F.col("line_no")))).alias("removed"),
        )
    )


def without_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", similarity: float = 0.9) -> DataFrame:
    """``docs``, all columns kept, without their repeated lines.  Documents that
    lose every line with words go; those that had none stay as they are."""
    found, own = beside(docs, repeated_lines(docs, id_col, text_col, similarity))
    n_lines, n_removed = F.col(f"{own}.n_lines"), F.col(f"{own}.n_removed")
    lines = F.split(F.col(text_col), "\n")
    kept = F.array_join(F.filter(lines, lambda _, i: ~F.array_contains(f"{own}.removed", i)), "\n")
    text = F.when(n_removed > 0, kept).otherwise(F.col(text_col))
    joined = docs.join(found, F.col(id_col).eqNullSafe(F.col(f"{own}.doc_id")), "left")
    return joined.where(n_removed.isNull() | (n_removed < n_lines)).withColumn(text_col, text).select(*docs.columns)
