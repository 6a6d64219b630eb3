"""Database tables through JDBC: parallel lookup reads, appends, and replacing what
an earlier run or batch wrote.  Connection settings are parameters."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class JdbcTarget:
    """Where a JDBC table lives.  Credentials come from the caller."""

    url: str
    properties: dict = field(default_factory=dict)

    def options(self) -> dict:
        return dict(self.properties)


def read_jdbc_table(
    spark: SparkSession,
    target: JdbcTarget,
    table: str,
    *,
    partition_column: str | None = None,
    lower_bound: int | str | None = None,
    upper_bound: int | str | None = None,
    num_partitions: int | None = None,
    fetch_size: int = 10_000,
) -> DataFrame:
    """Scan a JDBC table, in parallel slices of a numeric, date or timestamp
    column if one is given.  Bounds that are not given are read from the table;
    rows beyond them, or with a null there, are read too."""
    if partition_column is not None and (lower_bound is None or upper_bound is None):
        query = f"SELECT MIN({partition_column}) AS least, MAX({partition_column}) AS greatest FROM {table}"
        found = spark.read.format("jdbc").options(url=target.url, query=query, **target.options()).load().first()
        lower_bound = found["least"] if lower_bound is None else lower_bound
        upper_bound = found["greatest"] if upper_bound is None else upper_bound
    reader = spark.read.format("jdbc").option("url", target.url).option("dbtable", table)
    reader = reader.option("fetchsize", fetch_size)
    for k, v in target.options().items():
        reader = reader.option(k, v)
    if lower_bound is not None and upper_bound is not None and partition_column is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", lower_bound)
            .option("upperBound", upper_bound)
            .option("numPartitions", num_partitions or 8)
        )
    return reader.load()


def append_jdbc_table(df: DataFrame, target: JdbcTarget, table: str, *, batch_size: int = 10_000, num_partitions: int | None = None) -> None:
    """Append rows to a JDBC table.  Writes are at-least-once; carry a run or
    batch id column when readers must spot repeats."""
    if num_partitions:
        df = df.coalesce(num_partitions)
    writer = df.write.format("jdbc").mode("append").option("url", target.url).option("dbtable", table)
    writer = writer.option("batchsize", batch_size)
    for k, v in target.options().items():
        writer = writer.option(k, v)
    writer.save()


def run_statements(spark: SparkSession, target: JdbcTarget, statements: list[str]) -> None:
    """Run statements on one connection as one transaction."""
    jvm = spark._jvm
    settings = jvm.java.util.Properties()
    for k, v in target.options().items():
        settings.setProperty(k, str(v))
    if driver := target.options().get("driver"):
        jvm.org.apache.spark.sql.execution.datasources.jdbc.DriverRegistry.register(driver)
    connection = jvm.java.sql.DriverManager.getConnection(target.url, settings)
    try:
        connection.setAutoCommit(False)
        statement = connection.createStatement()
        for text in statements:
            statement.executeUpdate(text)
        connection.commit()
    finally:
        connection.close()


def replace_jdbc_rows(
    df: DataFrame,
    target: JdbcTarget,
    table: str,
    key: str,
    value: str,
    *,
    run: Callable[[SparkSession, JdbcTarget, list[str]], None] = run_statements,
    **how,
) -> None:
    """Make ``df``, whose column ``key`` is ``value`` throughout, all that the table
    holds of that value, so that a repeated run or batch adds nothing.

    Tasks write to a staging table of this call.  One transaction then deletes the
    old rows and copies the new ones, so readers never see half of them.
    """
    spark, staging = df.sparkSession, f"{table}_{uuid.uuid4().hex[:12]}"
    append_jdbc_table(df.limit(0), target, table)  # creates a missing table
    append_jdbc_table(df, target, staging, **how)
    columns, quoted = ", ".join(df.columns), value.replace("'", "''")
    try:
        run(spark, target, [
            f"DELETE FROM {table} WHERE {key} = '{quoted}'",
            f"INSERT INTO {table} ({columns}) SELECT {columns} FROM {staging}",
        ])
    finally:
        run(spark, target, [f"DROP TABLE {staging}"])
