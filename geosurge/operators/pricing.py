"""Surge pricing: demand and supply counts per geohash cell.

Counts are of messages, not people: repeated requests and producer retries
count again.  Everything is aggregated per cell with one ``groupBy`` of two
conditional counts, so a busy cell shrinks in map-side partial aggregation.
The per-cell result is then joined back onto the demand events; adaptive
execution broadcasts it when it is small at run time and otherwise keeps a
sort-merge join whose skewed partitions it splits.

The optional ``scope`` columns add grouping keys (an hour, a day, a
6-second window) and leave the rest of the logic unchanged; an empty scope
treats the whole input as one batch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geosurge.functions.stamps import stamp_columns
from geosurge.functions.surge import surge_multiplier
from geosurge.sources.files import DEMAND_TOPIC, SUPPLY_TOPIC



def _is_demand():
    return F.col("type") == DEMAND_TOPIC


def _is_supply():
    return F.col("type") == SUPPLY_TOPIC


def cell_message_counts(events: DataFrame) -> DataFrame:
    """Events per (geoHash, type)."""
    return events.groupBy("geoHash", "type").count()


def present(columns: Sequence[str]):
    """True when all ``columns`` are non-NULL.

    Counts that join back onto detail rows test the detail columns (always
    present on events) so that both branches read identically pruned
    records; Spark then reuses the deduplication shuffle, and the scan and
    parse beneath it, instead of running them once per branch.
    """
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return cond


def cell_demand_supply(
    events: DataFrame, scope: Sequence[str] = (), cell: str = "geoHash", shared: Sequence[str] = ()
) -> DataFrame:
    """``demand`` and ``supply`` event counts per scope and cell."""
    keep = present(shared)
    return events.groupBy(*scope, cell).agg(
        F.count_if(_is_demand() & keep).alias("demand"),
        F.count_if(_is_supply() & keep).alias("supply"),
    )


def surge_from_counts(counts: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Cells with demand: ``num_customers``, ``num_drivers`` (NULL without
    supply) and ``surgePriceMultiplier`` (0.0 without supply)."""
    return counts.where(F.col("demand") > 0).select(
        *scope,
        "geoHash",
        F.col("demand").alias("num_customers"),
        F.nullif(F.col("supply"), F.lit(0)).alias("num_drivers"),
        surge_multiplier(F.col("demand"), F.col("supply")).alias("surgePriceMultiplier"),
    )


def cell_surge(events: DataFrame, scope: Sequence[str] = (), shared: Sequence[str] = ()) -> DataFrame:
    """One row per scope and cell that has demand."""
    return surge_from_counts(cell_demand_supply(events, scope, shared=shared), scope)


def priced_requests(events: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Each demand event with its cell's counts and multiplier.

    Keeps ``partition_id``, ``msg_offset``, ``ts``, ``id`` and ``location``
    of the event.
    """
    stats = cell_surge(events, scope, shared=("id", "location"))
    demand = events.where(_is_demand())
    return demand.join(stats, [*scope, "geoHash"], "inner")


SURGE_PRICING_COLUMNS = [
    "geoHash",
    "supplyDemandType",
    "num_customers",
    "num_drivers",
    "surgePriceMultiplier",
    "customerLocation",
    "customerID",
    "measuredTimestamp",
    "asOfDate",
]


def surge_pricing(events: DataFrame, as_of=None) -> DataFrame:
    """One row per demand event with its cell's counts and multiplier,
    treating ``events`` as one batch, stamped with one ``as_of``."""
    ts, day = stamp_columns(as_of)
    return priced_requests(events).select(
        "geoHash",
        F.col("type").alias("supplyDemandType"),
        "num_customers",
        "num_drivers",
        "surgePriceMultiplier",
        F.col("location").alias("customerLocation"),
        F.col("id").alias("customerID"),
        ts.alias("measuredTimestamp"),
        day.alias("asOfDate"),
    )


def demand_only(priced: DataFrame) -> DataFrame:
    """Drop supply rows once they have been counted."""
    return priced.where(F.col("supplyDemandType") == DEMAND_TOPIC)
