"""Sources and sinks: typed loading, schema verification, versioned tables, histories."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tidemark.sources import sinks
from tidemark.sources.tables import SchemaMismatchError, load_csv, verify_schema


def test_csv_load_is_typed_and_strict(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # Made-up truck rows; the second file carries a malformed year.
    with open(f"{folder}/good.csv", "w") as f:
        f.write("1,10,Port Ka,North,NO,Avelor,AV,1,2019,Ford,T,0,7,2020-05-01\n")
    trucks = load_csv(spark, f"{folder}/good.csv", "truck")
    row = trucks.first()
    assert (row.truck_id, row.year, str(row.truck_opening_date)) == (1, 2019, "2020-05-01")
    with open(f"{folder}/bad.csv", "w") as f:
        f.write("2,10,Port Ka,North,NO,Avelor,AV,1,twenty,Ford,T,0,7,2020-05-01\n")
    with pytest.raises(Exception):
        load_csv(spark, f"{folder}/bad.csv", "truck").collect()


def test_schema_mismatch_stops_the_job(spark, sf001):
    verify_schema(spark, sf001, "truck")
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.read.parquet(f"{sf001}/truck.parquet").withColumn(
        "year", F.col("year").cast("string")).write.parquet(f"{folder}/truck.parquet")
    with pytest.raises(SchemaMismatchError):
        verify_schema(spark, folder, "truck")


def test_publish_keeps_versions_and_repoints_the_table(spark):
    first = sinks.publish_table(spark.range(3), "versioned_example")
    second = sinks.publish_table(spark.range(5), "versioned_example")
    assert first.count() == 3 and second.count() == 5
    assert spark.table("versioned_example").count() == 5
    root = spark.conf.get("spark.sql.warehouse.dir").replace("file:", "")
    assert len(os.listdir(f"{root}/versioned_example")) == 2


def test_history_returns_only_this_runs_rows(spark):
    a = sinks.append_history(spark.range(2).withColumn("v", F.lit("a")), "example_history")
    b = sinks.append_history(spark.range(3).withColumn("v", F.lit("b")), "example_history")
    assert a.count() == 2 and {r.v for r in b.collect()} == {"b"}
    assert sinks.read_history(spark, "example_history").count() == 5
