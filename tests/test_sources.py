"""Source selection: catalog table or files, and the board's stream-or-archive choice."""

import os
import shutil
import uuid

import pyarrow as pa
import pyarrow.parquet as pq

from barometer import presets
from barometer.plans import boards
from barometer.plans.archive_reports import stored_source_fallback
from barometer.sources.archive import (
    file_lines,
    line_fields,
    read_archive,
    read_archive_listing,
    register_archive_table,
)


def _fresh(spark, name):
    return os.path.join(spark.conf.get("spark.checkpoint.dir"), f"{name}-{uuid.uuid4().hex[:8]}")


def _archive_folder(spark, small):
    """A real archive folder restored from the small listing (checksum sidecars left out)."""
    folder = _fresh(spark, "archive")
    os.makedirs(folder)
    for r in pq.read_table(f"{small}/archive_files.parquet").to_pylist():
        name = r["path"].rsplit("/", 1)[-1]
        if not name.endswith(".crc"):
            with open(os.path.join(folder, name), "wb") as fh:
                fh.write(r["content"])
    return folder


def test_missing_table_reads_the_files(spark, small):
    folder = _archive_folder(spark, small)
    rows, branch = read_archive(spark, table="no_such_db.no_such_table", folder=folder)
    assert branch == "files"
    assert rows.columns == list(presets.ARCHIVE_COLUMNS) and rows.count() > 0


def test_empty_table_is_an_answer(spark):
    spark.sql("CREATE DATABASE IF NOT EXISTS empty_db")
    spark.sql("DROP TABLE IF EXISTS empty_db.readings")
    spark.sql("CREATE TABLE empty_db.readings (CityName STRING, Temperature DOUBLE, Humidity INT, "
              "CreationTime STRING, CreationDate STRING) USING parquet")
    rows, branch = read_archive(spark, table="empty_db.readings", folder="/nonexistent/folder")
    assert branch == "table" and rows.count() == 0


def test_missing_folder_gives_zero_rows_with_five_columns(spark):
    rows, branch = read_archive(spark, table=None, folder=_fresh(spark, "missing"))
    assert branch == "files" and rows.count() == 0
    assert rows.columns == list(presets.ARCHIVE_COLUMNS)


def test_listing_reads_part_files(spark, small):
    folder = _archive_folder(spark, small)
    names = {r["path"].rsplit("/", 1)[-1] for r in read_archive_listing(spark, folder).select("path").collect()}
    assert names and all(not n.startswith(".") for n in names)


def test_auto_mode_falls_back_to_the_archive(spark, small):
    folder = _fresh(spark, "no-live")
    os.makedirs(folder)
    # Made-up topic holding only undecodable values, so nothing is accepted.
    topic = pq.read_table(f"{small}/topic_messages.parquet").slice(0, 5)
    topic = topic.set_column(topic.schema.get_field_index("value"), "value",
                             pa.array([b"not json"] * 5, type=pa.binary()))
    pq.write_table(topic, f"{folder}/topic_messages.parquet")
    for t in ("archive_files", "board_refreshes", "api_responses"):
        shutil.copy(f"{small}/{t}.parquet", f"{folder}/{t}.parquet")
    got = boards.board_auto_mode(spark, folder).collect()
    want = boards.stored_board(spark, folder).collect()
    assert {r["source"] for r in got} == {"stored"}
    assert sorted((r["position"], r["CreationTime"]) for r in got) == sorted(
        (r["position"], r["CreationTime"]) for r in want)


def test_long_quoted_fields_and_a_blank_last_line(spark):
    long = '"' + 'a,\\"' * 50_000 + '",1.0,2,t,d'
    content = f"{long}\nRabat,1.0,2,t,d\n\n".encode()
    rows = spark.createDataFrame([(bytearray(content),)], "content binary")
    lines = rows.select(file_lines(rows.content).alias("lines")).first().lines
    assert len(lines) == 3 and lines[2] == ""
    assert rows.select(line_fields(file_lines(rows.content)[0])).first()[0] == 5


def test_stored_archive_is_whole_after_another_folder_was_registered(spark, data_dir, small):
    odd = f"{data_dir}/odd"
    before = stored_source_fallback(spark, small).count()
    empty = _fresh(spark, "another")
    spark.createDataFrame([("Rabat,1.0,2,t,d",)], "value string").write.text(empty)
    register_archive_table(spark, empty)
    rows = stored_source_fallback(spark, small)
    assert rows.count() == before > 500 and {row.source for row in rows.select("source").distinct().collect()} == {"files"}
    assert stored_source_fallback(spark, odd).count() > 0
