"""Documents, prompts, broker options and the always-on console; all texts are made up for the test."""

import glob
import time
from tidewater.sources.documents import read_pages
from tidewater.sources.tables import kafka_options
from tidewater.streaming import cdc


def test_files_become_numbered_pages(spark, tmp_path):
    (tmp_path / "a.txt").write_bytes("Ação\fdois\f".encode())
    (tmp_path / "b.txt").write_bytes(b"")
    (tmp_path / "c.txt").write_bytes(b"bad \xff byte")
    pages = read_pages(spark, str(tmp_path), doc_id=lambda path: ord(path[-5])).collect()
    assert sorted((r["doc_id"], r["page"], r["text"]) for r in pages) == [
        (97, 1, "Ação"), (97, 2, "dois"), (97, 3, ""), (99, 1, "bad � byte")]


def test_the_broker_is_read_from_the_start_and_tolerates_lost_offsets():
    assert kafka_options("broker:1", ["a", "b"], max_offsets_per_trigger=500, min_partitions=4) == {
        "kafka.bootstrap.servers": "broker:1", "subscribe": "a,b", "startingOffsets": "earliest", "failOnDataLoss": "false",
        "maxOffsetsPerTrigger": "500", "minPartitions": "4"}


def test_the_console_follows_a_source_continuously(spark, scratch):
    ticks = spark.readStream.format("rate").option("rowsPerSecond", 20).option("numPartitions", 1).load()
    query = cdc.console_tail(ticks.select("value"), f"{scratch}/checkpoint", continuous=True)
    epochs = lambda: [f for f in glob.glob(f"{scratch}/checkpoint/commits/*") if f.rsplit("/", 1)[1].isdigit()]
    try:
        until = time.time() + 60
        while len(epochs()) < 2 and time.time() < until:
            time.sleep(0.5)
        assert query.isActive and query.exception() is None
        assert len(epochs()) >= 2
    finally:
        query.stop()


def test_the_console_shows_rows_in_full(spark, capsys):
    long = "x" * 500
    cdc.print_rows(spark.createDataFrame([(1, long), (2, None), (3, "a\nb")], "id int, text string").coalesce(1), 7)
    assert capsys.readouterr().out.splitlines() == ["Batch: 7", "id|text", f"1|{long}", "2|NULL", "3|a\\nb"]
