"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geosurge.llm.storage import keep


def components(links: DataFrame) -> DataFrame:
    """(id, component) for every id in ``links`` (columns a, b) other than the
    components' least ids, which are the component numbers.

    Every round links each id's neighbours to the least id it knows of, first
    upwards, then downwards, until all links are stars.  No id's neighbours are
    ever gathered in one row, and each round's links are written out.
    """
    stars = keep(_downward(links.select("a", "b")))
    seen = None
    while True:
        n, mark = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if (n, mark) == seen:
            return stars.select(F.col("a").alias("id"), F.col("b").alias("component"))
        seen = (n, mark)
        if n:
            both = stars.union(stars.select("b", "a"))
            least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
            up = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
            up = _downward(up)
            least = up.groupBy("a").agg(F.min("b").alias("m"))
            down = up.join(least, "a").select(F.explode(F.array(F.col("a"), F.col("b"))).alias("a"), F.col("m").alias("b"))
            stars = keep(_downward(down))


def _downward(links: DataFrame) -> DataFrame:
    """Each link once, from its greater to its smaller end."""
    return (
        links.where("a != b")
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct()
    )
