"""Connected congestion zones: heavy cells that touch, grouped.

Two cells of one precision touch (share an edge or a corner) exactly when
their column and row indexes each differ by at most one; there is no wrap
across the antimeridian.  Edges come from an equi-join of every cell's eight
shifted neighbour keys with the cells themselves, so no pairs are enumerated.
Components are found by minimum-label propagation; the labels are
checkpointed every round, which cuts the lineage that iteration would grow.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geosurge.functions.geohash import cell_indexes
from geosurge.sources.workspace import materialize

NEIGHBOUR_OFFSETS = [(dx, dy) for dx in (-1, 0, 1) for dy in (-1, 0, 1) if (dx, dy) != (0, 0)]


def cell_adjacency(cells: DataFrame) -> DataFrame:
    """Undirected edges ``(geoHash, neighbour)`` between touching cells."""
    nodes = cells.select("geoHash").distinct().withColumn("_i", cell_indexes(F.col("geoHash")))
    nodes = nodes.select("geoHash", F.col("_i.lon_idx").alias("x"), F.col("_i.lat_idx").alias("y"))
    shifts = F.explode(F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy")) for dx, dy in NEIGHBOUR_OFFSETS]))
    probes = nodes.select("geoHash", "x", "y", shifts.alias("s")).select(
        "geoHash", (F.col("x") + F.col("s.dx")).alias("x"), (F.col("y") + F.col("s.dy")).alias("y")
    )
    targets = nodes.select(F.col("geoHash").alias("neighbour"), "x", "y")
    return probes.join(targets, ["x", "y"], "inner").select("geoHash", "neighbour")


def connected_zones(cells: DataFrame, checkpoint_every: int = 4) -> DataFrame:
    """``geoHash, zone_id, zone_cells``: zone_id is the smallest geohash of
    the cell's component.

    Each round a cell takes the smallest label among itself and its
    neighbours, then the label of its label (pointer jumping), so labels cross
    a zone in a logarithmic number of rounds.  Labels are always cells of the
    same zone and only decrease; the fixpoint labels every zone with its
    smallest cell.  Rounds are persisted, and every ``checkpoint_every``-th
    round is written as a reliable checkpoint, so a lost executor recomputes
    at most that many rounds.
    """
    nodes = materialize(cells.select("geoHash").distinct())
    edges = materialize(cell_adjacency(nodes))
    labels = nodes.select("geoHash", F.col("geoHash").alias("label"))
    previous = None
    for round_no in count(1):
        via = edges.join(labels.select(F.col("geoHash").alias("neighbour"), F.col("label").alias("nl")), "neighbour")
        offers = via.groupBy("geoHash").agg(F.min("nl").alias("offer"))
        step = labels.join(offers, "geoHash", "left").select(
            "geoHash", F.col("label").alias("old"), F.least("label", F.coalesce("offer", "label")).alias("label")
        )
        jump = labels.select(F.col("geoHash").alias("label"), F.col("label").alias("jumped"))
        updated = step.join(jump, "label", "left").select(
            "geoHash", "old", F.least("label", F.coalesce("jumped", "label")).alias("label")
        )
        updated = materialize(updated) if round_no % checkpoint_every == 0 else updated.persist()
        changed = updated.where(F.col("label") < F.col("old")).count()
        if previous is not None:
            previous.unpersist()
        previous = updated
        labels = updated.drop("old")
        if changed == 0:
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("zone_cells"))
    return labels.join(sizes, "label").select("geoHash", F.col("label").alias("zone_id"), "zone_cells")
