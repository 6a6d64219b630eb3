"""Where a stream's outputs go besides their folders: tables, topics, the console.

A stream repeats its last batch after a failure, so a sink is told which batch rows
belong to.  ``replace(output, rows, batch)`` makes ``rows`` all that the sink holds of
that output and batch.  Any object with this method is a sink.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geosurge.sources.files import write_console
from geosurge.sources.jdbc import JdbcTarget, replace_jdbc_rows


@dataclass(frozen=True)
class DatabaseSink:
    """Appends outputs to database tables, ``tables`` by output; the column
    ``run_id`` holds the stream's name and the batch, whose rows a repeated batch
    replaces."""

    target: JdbcTarget
    tables: dict[str, str]
    stream: str = "stream"

    def replace(self, output: str, rows: DataFrame, batch: int) -> None:
        if output in self.tables:
            run = f"{self.stream}-{batch}"
            replace_jdbc_rows(rows.withColumn("run_id", F.lit(run)), self.target, self.tables[output], "run_id", run)


@dataclass(frozen=True)
class TopicSink:
    """Publishes outputs to topics, ``topics`` by output.  ``key`` names the column
    that keys an output's messages; their value is the row as JSON, or the column
    ``value`` if it has one.

    A topic can't take messages back, so a repeated batch sends its messages again.
    Each carries its output, its batch and a name of its own as headers, which are
    the same every time, so consumers can drop repeats.
    """

    brokers: str
    topics: dict[str, str]
    key: dict[str, str] = field(default_factory=dict)

    def messages(self, output: str, rows: DataFrame, batch: int) -> DataFrame:
        """``key``, ``value`` and ``headers`` of an output's rows."""
        value = F.col("value") if "value" in rows.columns else F.to_json(F.struct(*rows.columns))
        key = F.col(self.key[output]).cast("string") if output in self.key else F.lit(None).cast("string")
        texts = rows.select(key.alias("key"), value.alias("value"))
        # equal messages of one batch are told apart by their number
        same = texts.groupBy("key", "value").agg(F.count(F.lit(1)).alias("n"))
        each = same.select("key", "value", F.explode(F.sequence(F.lit(1), F.col("n").cast("int"))).alias("copy"))
        name = F.sha2(F.concat_ws("\0", F.coalesce("key", F.lit("")), "value", F.col("copy").cast("string")), 256)
        headers = {"output": F.lit(output), "batch": F.lit(str(batch)), "message": name}
        header = [F.struct(F.lit(k).alias("key"), v.cast("binary").alias("value")) for k, v in headers.items()]
        return each.select("key", "value", F.array(*header).alias("headers"))

    def replace(self, output: str, rows: DataFrame, batch: int) -> None:
        if output in self.topics:
            writer = self.messages(output, rows, batch).write.format("kafka").option("includeHeaders", "true")
            writer.option("kafka.bootstrap.servers", self.brokers).option("topic", self.topics[output]).save()


@dataclass(frozen=True)
class ConsoleSink:
    """Prints the first rows of each batch's outputs."""

    rows: int = 20

    def replace(self, output: str, rows: DataFrame, batch: int) -> None:
        print(f"{output}, batch {batch}")
        write_console(rows, self.rows)
