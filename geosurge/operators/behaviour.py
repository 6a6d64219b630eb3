"""Customer behaviour lookups: each customer's newest history rows.

The newest rows of a customer are those with its greatest ``recorded_date``;
if all its dates are NULL, all its rows are newest.  They are found with an
aggregate of the greatest date per customer joined back with null-safe
equality, which adaptive execution can split for a customer with many rows
(a window would hold all of that customer's rows in one task).  Ranking
before joining with requests avoids building every request x history pair.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geosurge.functions.stamps import stamp_columns
from geosurge.sources.files import DEMAND_TOPIC

BEHAVIOUR_COLUMNS = ["customerId", "buy_history", "search_history", "item", "recorded_date"]


def newest_behaviour_rows(behaviour: DataFrame) -> DataFrame:
    """Every newest row of every customer; repeated rows stay repeated.
    Rows with a NULL ``customerId`` never match and are left out."""
    rows = behaviour.where(F.col("customerId").isNotNull()).groupBy(*BEHAVIOUR_COLUMNS).agg(F.count("*").alias("_copies"))
    # the greatest date tests the count, which is always positive, so that both
    # sides of the join need the same columns and share one scan and shuffle
    newest = rows.groupBy(F.col("customerId").alias("_cid")).agg(
        F.max(F.when(F.col("_copies") > 0, F.col("recorded_date"))).alias("_newest")
    )
    joined = rows.join(
        newest,
        (F.col("customerId") == F.col("_cid")) & F.col("recorded_date").eqNullSafe(F.col("_newest")),
        "inner",
    )
    copies = F.explode(F.sequence(F.lit(1), F.col("_copies")))
    return joined.select(*BEHAVIOUR_COLUMNS, copies.alias("_copy")).drop("_copy")


def latest_behaviour_snapshot(behaviour: DataFrame) -> DataFrame:
    """Distinct newest rows per customer, ready to join with requests."""
    return newest_behaviour_rows(behaviour).distinct()


LATEST_BEHAVIOUR_COLUMNS = [
    "customerId",
    "geoHash",
    "buy_history",
    "search_history",
    "item",
    "recorded_date",
    "asOfDate",
    "latestRank",
]


def latest_behaviour(priced: DataFrame, behaviour: DataFrame) -> DataFrame:
    """Each priced request with every newest row of its customer.

    ``priced`` needs ``customerID``, ``geoHash`` and ``asOfDate``: the rows of
    surge pricing, or just the demand events with the run's date (the surge
    counts are not needed, and one row per request is all that matters).
    Ids are compared exactly as text.  ``r`` requests and ``t`` tied newest
    rows give ``r * t`` rows.
    """
    newest = newest_behaviour_rows(behaviour)
    req = priced.select(F.col("customerID").alias("_cid"), "geoHash", "asOfDate")
    joined = req.join(newest, F.col("_cid") == F.col("customerId"), "inner")
    return joined.select(
        "customerId",
        "geoHash",
        "buy_history",
        "search_history",
        "item",
        "recorded_date",
        "asOfDate",
        F.lit(1).cast("int").alias("latestRank"),
    )


def requests_of(events: DataFrame, as_of=None) -> DataFrame:
    """One row per demand event: ``customerID``, ``geoHash``, ``asOfDate``."""
    _, day = stamp_columns(as_of)
    return events.where(F.col("type") == "demanddata").select(
        F.col("id").alias("customerID"), "geoHash", day.alias("asOfDate")
    )


def behaviour_messages(latest: DataFrame) -> DataFrame:
    """Keyed messages: key = customer, value = search history (NULL kept)."""
    return latest.select(
        F.col("customerId").cast("string").alias("key"),
        F.col("search_history").cast("string").alias("value"),
    )


def search_term_counts(behaviour: DataFrame) -> DataFrame:
    """Occurrences of each search phrase and the customers having it.

    Histories are split at every `` | ``; an empty piece is a phrase.
    """
    h = behaviour.where(F.col("search_history").isNotNull() & (F.col("search_history") != ""))
    phrases = h.select("customerId", F.explode(F.split("search_history", r" \| ", -1)).alias("phrase"))
    return phrases.groupBy("phrase").agg(
        F.count(F.lit(1)).alias("count"),
        F.count_distinct("customerId").alias("customers"),
    )


def cell_search_interest(events: DataFrame, behaviour: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` phrases that most customers of each cell have in their newest search
    histories; a customer belongs to every cell it requested a ride from.

    Both sides of the join are distinct pairs, so each joined row is another
    customer of a cell and phrase, and plain counts do.  They are summed up before
    they are shuffled, which spreads a hub cell over all tasks; each of these also
    ranks its share of a cell before the cell's best are compared.
    """
    customers = events.where(F.col("type") == DEMAND_TOPIC).select("geoHash", F.col("id").alias("customerId")).distinct()
    histories = newest_behaviour_rows(behaviour).where("search_history != ''")
    phrases = histories.select("customerId", F.explode(F.split("search_history", r" \| ", -1)).alias("phrase")).distinct()
    counts = customers.join(phrases, "customerId").groupBy("geoHash", "phrase").agg(F.count(F.lit(1)).alias("customers"))
    rank = F.row_number().over(Window.partitionBy("geoHash").orderBy(F.desc("customers"), "phrase"))
    return counts.withColumn("rank", rank).where(F.col("rank") <= k).select("geoHash", "rank", "phrase", "customers")


BEHAVIOUR_CHECKS = [
    "null_customer_id",
    "padded_customer_id",
    "leading_zero_id",
    "null_date",
    "repeated_row",
    "no_search_history",
]


def behaviour_quality(behaviour: DataFrame) -> DataFrame:
    """Counts of rows with each known fault, one row per check.

    All per-row checks come from one pass; repeated rows need a distinct count
    over all five columns with NULLs equal, which ``count(DISTINCT struct)``
    gives since a struct of NULLs is itself not NULL.
    """
    cid = F.col("customerId")
    row = F.struct(*BEHAVIOUR_COLUMNS)
    agg = behaviour.agg(
        F.count_if(cid.isNull()).alias("null_customer_id"),
        F.count_if(cid.startswith(" ") | cid.endswith(" ")).alias("padded_customer_id"),
        F.count_if((F.length(cid) >= 2) & cid.startswith("0")).alias("leading_zero_id"),
        F.count_if(F.col("recorded_date").isNull()).alias("null_date"),
        (F.count(F.lit(1)) - F.count_distinct(row)).alias("repeated_row"),
        F.count_if(F.col("search_history").isNull() | (F.col("search_history") == "")).alias("no_search_history"),
    )
    stack = ", ".join(f"'{c}', `{c}`" for c in BEHAVIOUR_CHECKS)
    return agg.selectExpr(f"stack({len(BEHAVIOUR_CHECKS)}, {stack}) AS (check_name, rows)")


def merge_behaviour_batch(table, batch: DataFrame, version: int) -> None:
    """Merge arriving behaviour rows into a newest-behaviour snapshot table.

    Only customers present in the batch are rewritten: their current rows and
    the batch's rows are combined and reduced to the newest distinct rows.  A
    newer date replaces a customer's rows, an equal date adds ties, an older
    date or a repeated row changes nothing.  ``table`` is a
    ``snapshot.VersionedTable`` keyed by ``customerId``.
    """
    rows = batch.where(F.col("customerId").isNotNull()).select(*BEHAVIOUR_COLUMNS)
    current = table.read(before=version)
    if current is not None:
        touched = rows.select("customerId").distinct()
        rows = rows.unionByName(current.select(*BEHAVIOUR_COLUMNS).join(touched, "customerId", "left_semi"))
    table.write_version(latest_behaviour_snapshot(rows), version)


class BehaviourQualityError(ValueError):
    """A behaviour table check exceeded its configured limit."""


def enforce_quality_limits(report: DataFrame, limits: dict[str, int], fail: bool = True) -> list[str]:
    """Compare the six-row quality report with per-check limits.

    Returns the messages of exceeded checks; raises ``BehaviourQualityError``
    when ``fail`` is set, otherwise logs them as warnings.  The report has one
    row per check, so reading it on the driver is bounded.
    """
    import logging

    counts = {r["check_name"]: r["rows"] for r in report.collect()}
    problems = [
        f"{name}: {counts.get(name, 0)} rows over the limit of {limit}"
        for name, limit in sorted(limits.items())
        if counts.get(name, 0) > limit
    ]
    if problems and fail:
        raise BehaviourQualityError("; ".join(problems))
    for p in problems:
        logging.getLogger(__name__).warning("behaviour quality: %s", p)
    return problems
