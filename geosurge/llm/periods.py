"""Runs of words that repeat with a period, such as a sentence said again and again.

A run is a stretch of words in which words one period apart are equal and which
can't be made longer.  Each run holds a Lyndon word one period long: a word that is
less than all its proper suffixes, in one of two orders of the letters, the second
the reverse of the first.  So the longest Lyndon word at every place, under both
orders, names all periods there can be, and comparing the text with itself one
period on, to the left and to the right, gives the whole run.

The Lyndon words come from the grouping phase of a suffix sorter: suffixes are
grouped by their beginnings, and from the greatest group down every group's
beginnings are appended to those of the suffixes before them.

In a run, some window of words occurs twice.  Documents are first searched for such
windows by hash, and only stretches that are covered by them are sorted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geosurge.llm.rolling import portions, run_hashes, scrambled, word_hashes

_SPACES = bytes.maketrans(bytes(range(9, 14)), b" " * 5)


def lyndon_lengths(letters: list[int]) -> list[int]:
    """Length of the longest Lyndon word that begins at each place."""
    n = len(letters)
    distinct = sorted(set(letters))
    number = {letter: g for g, letter in enumerate(distinct)}
    # places count from 1; place 0 ends the list of those in groups not yet handled
    group = [0, *(number[x] for x in letters)]
    members: list[list[int]] = [[] for _ in distinct]
    for place in range(1, n + 1):
        members[group[place]].append(place)
    length, lower = [1] * len(distinct), list(range(-1, len(distinct) - 1))
    upper = list(range(1, len(distinct) + 1))
    before, after = list(range(-1, n + 1)), list(range(1, n + 3))
    found = [0] * (n + 1)
    current = len(distinct) - 1
    while current >= 0:
        extended: dict[int, int] = {}
        for place in members[current]:
            if group[place] == current:
                found[place] = length[current]
                left, right = before[place], after[place]
                after[left], before[right] = right, left
                if left:
                    extended[left] = extended.get(left, 0) + 1
        moved: dict[tuple[int, int], int] = {}
        for place, times in sorted(extended.items(), key=lambda x: -x[1]):
            old = group[place]
            new = moved.get((old, times))
            if new is None:
                # right above the old group, and below those extended more often
                new = moved[old, times] = len(members)
                members.append([])
                length.append(length[old] + times * length[current])
                lower.append(old)
                upper.append(upper[old])
                lower[upper[old]] = new
                upper[old] = new
            members[new].append(place)
            group[place] = new
        current = lower[current]
    return found[1:]


def _agree(x: np.ndarray, y: np.ndarray) -> int:
    """How many first elements of x and y are equal."""
    n, step = 0, 64
    while n < len(x):
        differ = np.flatnonzero(x[n : n + step] != y[n : n + step])
        if len(differ):
            return n + int(differ[0])
        n, step = n + step, 2 * step
    return len(x)


def runs(letters: np.ndarray, min_length: int, min_repeats: int) -> set[tuple[int, int, int]]:
    """(start, length, period) of all runs of at least ``min_length`` letters and
    ``min_repeats`` periods."""
    found: set[tuple[int, int, int]] = set()
    n = len(letters)
    for order in (letters, -letters):
        period = np.array(lyndon_lengths(order.tolist()), "i8")
        at = np.arange(n)
        again = np.minimum(at + period, n - 1)
        # one more letter to either side must repeat, or else this is no run
        near = (at + period < n) & (letters[at] == letters[again])
        near |= (at > 0) & (letters[at - 1] == letters[at + period - 1])
        last: dict[int, int] = {}
        for i in np.flatnonzero(near & (min_repeats * period <= n)).tolist():
            p = int(period[i])
            if i + p <= last.get(p, 0):
                continue  # inside the last run of this period
            left = _agree(letters[:i][::-1], letters[p : i + p][::-1])
            right = _agree(letters[i : n - p], letters[i + p :])
            last[p] = i + p + right
            if left + p + right >= max(min_length, min_repeats * p):
                found.add((i - left, left + p + right, p))
    return found


def _repetitive(texts: list[bytes], window: int) -> Iterator[tuple[int, int, int]]:
    """(document, first word, word after the last) of the stretches covered by
    windows of words that occur more than once in a document."""
    words, begin = word_hashes(texts)
    keys = run_hashes(words, window)
    doc = np.repeat(np.arange(len(texts)), np.diff(begin))
    at = np.flatnonzero(doc[: len(keys)] == doc[window - 1 :][: len(keys)])
    keys = keys[at] ^ scrambled(doc[at].astype("u8") + np.uint64(1))
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    repeated = at[order[np.append(same, False) | np.append(False, same)]] if len(at) else at
    change = np.zeros(len(words) + 1, "i8")
    np.add.at(change, repeated, 1)
    np.add.at(change, repeated + window, -1)
    covered = np.cumsum(change)[:-1] > 0
    first = covered & np.append(True, ~covered[:-1] | (doc[1:] != doc[:-1]))[: len(doc)]
    last = covered & np.append(~covered[1:] | (doc[1:] != doc[:-1]), True)[: len(doc)]
    for a, b in zip(np.flatnonzero(first).tolist(), np.flatnonzero(last).tolist(), strict=True):
        yield int(doc[a]), a - int(begin[doc[a]]), b + 1 - int(begin[doc[a]])


def _collapsed(texts: list[str | None], min_length: int, min_repeats: int) -> Iterator[tuple[int, list, str]]:
    """Number of words, runs and remaining text of each document."""
    window = min_length - min_length // min_repeats
    for _, part in portions(texts):
        stretches: dict[int, list[tuple[int, int]]] = {}
        for doc, a, b in _repetitive(part, window):
            stretches.setdefault(doc, []).append((a, b))
        for doc, text in enumerate(part):
            words = [w for w in text.translate(_SPACES).split(b" ") if w]
            n, found = len(words), []
            for a, b in stretches.get(doc, ()):
                number: dict[bytes, int] = {}
                letters = np.array([number.setdefault(w, len(number)) for w in words[a:b]])
                found += [(a + start, p, length) for start, length, p in runs(letters, min_length, min_repeats)]
            if found:
                gone = np.zeros(n, bool)
                for start, p, length in found:
                    gone[start + p : start + length] = True
                words = [w for w, x in zip(words, gone.tolist(), strict=True) if not x]
            yield n, sorted(found), b" ".join(words).decode("utf-8", "surrogatepass")


def collapse_periodic_runs(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_length: int = 24, min_repeats: int = 3
) -> DataFrame:
    """Per row: doc_id, n_words, runs and collapsed_text.

    ``runs`` holds (start, period, length), in words, in this order, of every
    run of at least ``min_length`` words and ``min_repeats`` periods.
    ``collapsed_text`` has the words, joined by single spaces, that no run contains
    after its first period.  Words are separated by spaces, tabs and line ends.

    Every row is handled by itself: null and repeated ids are returned as they are,
    and a null text has no words.  Memory grows with the longest text only, which
    has to fit into a task.  Other columns are not read.
    """
    if min_repeats < 2 or min_length < 2:
        raise ValueError("a run has at least two words and two periods")
    chosen = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))

    def collapsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "period", "length")]))
        for batch in batches:
            rows = list(_collapsed(batch["text"].to_pylist(), min_length, min_repeats))
            n_words, found, texts = zip(*rows, strict=True) if rows else ((), (), ())
            columns = [batch["doc_id"], pa.array(n_words, pa.int64()), pa.array(found, run), pa.array(texts, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "runs", "collapsed_text"])

    kind = chosen.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, n_words long, runs array<struct<start: long, period: long, length: long>>, collapsed_text string"
    return chosen.mapInArrow(collapsed, schema)


def run_digests(collapsed: DataFrame) -> DataFrame:
    """Per row of ``collapse_periodic_runs``: doc_id, n_runs; start, length, period
    and exponent_milli (1000 * length / period, rounded down) of the run with most
    periods, the first of them and of the shortest period if there are several;
    runs_sha256 of all runs and collapsed_sha256 of the text that is left."""
    best = F.expr(
        "aggregate(runs, runs[0], (a, b) -> if(b.length * a.period > a.length * b.period, b, a))"
    )
    lines = F.expr("array_join(transform(runs, r -> concat_ws(',', r.start, r.length, r.period) || '\\n'), '')")
    return collapsed.withColumn("best", F.when(F.size("runs") > 0, best)).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "best.start",
        "best.length",
        "best.period",
        F.expr("best.length * 1000 div best.period").alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"),
        F.sha2("collapsed_text", 256).alias("collapsed_sha256"),
    )
