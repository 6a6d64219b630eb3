"""File connectors round trip; Kafka options and payloads have the right shape.

Text lines below are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from geosurge.operators import behaviour as B
from geosurge.plans import feeds, rides
from geosurge.sources import files as Fs
from geosurge.sources import kafka as K
from tests.oracle import assert_same_rows, rows_of_spark

AS_OF = dt.datetime(2026, 3, 9, tzinfo=dt.timezone.utc)


def _write_lines(folder, name, lines, ending="\n"):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as fh:
        fh.write(ending.join(lines) + ending)


def test_text_folders_give_the_same_surge_as_the_landed_lines(spark):
    base = tempfile.mkdtemp(prefix="geosurge-text-")
    demand, supply = os.path.join(base, "demand"), os.path.join(base, "supply")
    _write_lines(demand, "a.txt", ["1,1.30:103.80", "1,1.30:103.80", "2,1.35:103.90", "header"])
    _write_lines(demand, "b.txt", ["3,1.30:103.80", ""], ending="\r\n")
    _write_lines(supply, "c.txt", ["d1,1.30:103.80,0:0,0:0.063,10", "d2,1.30:103.80", "d3,abc"])
    rows = feeds.surge_from_text_folders(spark, demand, supply, AS_OF).collect()
    got = sorted((r.customerID, r.geoHash, r.num_customers, r.num_drivers, r.surgePriceMultiplier) for r in rows)
    assert got == [
        ("1", "w21z6h", 3, 2, 1.5),
        ("1", "w21z6h", 3, 2, 1.5),
        ("2", "w21zsm", 1, None, 0.0),
        ("3", "w21z6h", 3, 2, 1.5),
    ]
    # The CRLF file keeps its carriage returns: "3,1.30:103.80\r" still parses.
    assert "3" in {r.customerID for r in rows}


def test_orc_and_csv_sinks_round_trip(spark, odd):
    out = tempfile.mkdtemp(prefix="geosurge-sinks-")
    surge = rides.surge_pricing(spark, odd, AS_OF)
    Fs.append_orc(surge, os.path.join(out, "orc"), partition_by=["asOfDate"])
    Fs.append_orc(surge, os.path.join(out, "orc"), partition_by=["asOfDate"])
    back = spark.read.orc(os.path.join(out, "orc"))
    assert back.count() == 2 * surge.count()
    cols = ["geoHash", "customerID", "num_customers", "surgePriceMultiplier"]
    Fs.append_csv(surge.select(*cols), os.path.join(out, "csv"))
    csv = spark.read.schema("geoHash STRING, customerID STRING, num_customers BIGINT, surgePriceMultiplier DOUBLE").csv(os.path.join(out, "csv"))
    assert csv.count() == surge.count()
    assert csv.agg(F.sum("num_customers")).first()[0] == surge.agg(F.sum("num_customers")).first()[0]


def test_kafka_options_and_payload(spark, odd):
    opts = K.kafka_source_options("b1:9092,b2:9092", ["supplydata", "demanddata"], max_offsets_per_trigger=1000)
    assert opts["subscribe"] == "supplydata,demanddata"
    assert opts["startingOffsets"] == "earliest"
    assert opts["maxOffsetsPerTrigger"] == "1000"
    raw = spark.createDataFrame(
        [("demanddata", 3, 42, dt.datetime(2026, 3, 2), bytearray(b"1,1.3:103.8"))],
        "topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP, value BINARY",
    )
    env = K.envelope_from_kafka(raw).first()
    assert (env.topic, env.partition_id, env.msg_offset, env.value) == ("demanddata", 3, 42, "1,1.3:103.8")
    msgs = B.behaviour_messages(rides.latest_behaviour(spark, odd, AS_OF))
    assert msgs.columns == ["key", "value"]
    assert_same_rows(
        rows_of_spark(K.keyed_payload(msgs, "key", "value")), rows_of_spark(msgs)
    )


def test_console_sink_prints(spark, capsys):
    df = spark.createDataFrame([("a", 1)], "w STRING, n INT")
    Fs.write_console(df, 5)
    assert "|a  |1  |" in capsys.readouterr().out
