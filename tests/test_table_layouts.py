"""Tables stored as one file or as a folder of part files."""

import pytest
from pyspark.sql import functions as F

from tidemark.sources.tables import SchemaMismatchError, read_table, verify_schema
from tidemark.streaming import ingest

STREAMS = [("order_header", ingest.run_stream_hourly_truck_orders),
           ("card_transactions", ingest.run_stream_terminal_daily_fraud),
           ("card_transactions", ingest.run_stream_dedup_transactions)]


@pytest.mark.parametrize("table,run", STREAMS)
def test_streams_read_both_layouts_and_new_files(spark, data_root, tmp_path, table, run):
    source = read_table(spark, f"{data_root}/sf0.001", table)
    expected = sorted(map(str, run(spark, f"{data_root}/sf0.001").collect()))
    path = f"{tmp_path}/{table}.parquet"
    late = F.xxhash64(*source.columns) % 2 == 0
    source.filter(~late).repartition(3).write.parquet(path)
    assert 0 < run(spark, str(tmp_path)).count() <= len(expected)
    source.filter(late).write.mode("append").parquet(path)
    for _ in range(2):  # a restart counts nothing twice
        assert sorted(map(str, run(spark, str(tmp_path)).collect())) == expected


@pytest.mark.parametrize("place", [0, 4, 9])
def test_one_bad_part_file_stops_the_job(spark, data_root, tmp_path, place):
    good = read_table(spark, f"{data_root}/sf0.001", "country")
    for i in range(10):
        part = good.drop("city") if i == place else good
        part.coalesce(1).write.parquet(f"{tmp_path}/country.parquet/{i}")
    folder = tmp_path / "country.parquet"
    for part in sorted(folder.glob("*/part-*.parquet")):
        part.rename(folder / f"part-{part.parent.name}.parquet")
    for part in folder.glob("[0-9]*"):
        part.rename(tmp_path / part.name)
    with pytest.raises(SchemaMismatchError, match=f"part-{place}"):
        verify_schema(spark, str(tmp_path), "country")


def test_tables_of_several_good_files_pass(spark, data_root, tmp_path):
    read_table(spark, f"{data_root}/sf0.001", "truck").repartition(4).write.parquet(
        f"{tmp_path}/truck.parquet")
    verify_schema(spark, str(tmp_path), "truck")
