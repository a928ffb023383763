"""Jobs that write files: exact text format, ordering, existing outputs and reruns."""

import datetime as dt
import gzip
import os
import random
import re

import pytest
from tally.plans import jobs
from tally.sources import files
from tally.sources.sinks import OutputExistsError, read_back_lines, write_key_values, write_table_once
from tests.conftest import lines_df


def part_lines(folder):
    """All lines of a written text folder, part files in name order."""
    out = []
    for name in sorted(os.listdir(folder)):
        if name.startswith("part-"):
            with open(os.path.join(folder, name), encoding="utf-8") as fh:
                out.extend(fh.read().split("\n")[:-1])
    return out


def test_key_values_format_order_and_existing_folder(spark, scratch):
    df = spark.createDataFrame([("a", 2), ("Z", None), ("10", 5), ("2", 1)], "k string, v long")
    out = os.path.join(scratch, "kv")
    write_key_values(df.repartition(3), out, "k", "v")
    assert part_lines(out) == ["10\t5", "2\t1", "Z", "a\t2"]
    with pytest.raises(OutputExistsError):
        write_key_values(df, out, "k", "v")
    assert part_lines(out) == ["10\t5", "2\t1", "Z", "a\t2"]


def test_integer_keys_sort_numerically(spark, scratch):
    df = spark.createDataFrame([(200, "x"), (2, "y"), (10, "z")], "k long, v string")
    out = os.path.join(scratch, "kv")
    write_key_values(df, out, "k", "v")
    assert part_lines(out) == ["2\ty", "10\tz", "200\tx"]


def test_word_frequency_job_round_trip(spark, scratch):
    out = os.path.join(scratch, "wf")
    lines = lines_df(spark, ["b a a", "", "c\tb a"])
    result = jobs.word_frequency_job(lines, out)
    assert sorted(result.collect()) == sorted(spark.createDataFrame([("a", 3), ("b", 2), ("c", 1)], "word string, n long").collect())
    assert part_lines(out) == ["a\t3", "b\t2", "c\t1"]


def test_catalog_lines_read_back_in_written_order(spark, scratch):
    movies = spark.createDataFrame(
        [(30, " Spaced  Title "), (4, None), (12, "Élan (1999)")], "item_id long, title string"
    )
    out = os.path.join(scratch, "cat")
    jobs.catalog_lines_job(movies.repartition(2), out)
    got = [(r.line_no, r.line) for r in read_back_lines(spark, out).orderBy("line_no").collect()]
    assert got == [(1, "4"), (2, "12\tÉlan (1999)"), (3, "30\t Spaced  Title ")]


def test_ingest_rerun_leaves_same_table(spark, scratch):
    lines = lines_df(spark, ["1,2,3.0", "bad", "4,5,NaN"])
    table, bad = os.path.join(scratch, "t"), os.path.join(scratch, "q")
    first = sorted(repr(r) for r in jobs.ratings_ingest(lines, table, bad).collect())
    again = sorted(repr(r) for r in jobs.ratings_ingest(lines, table, bad).collect())
    assert first == again and len(first) == 2
    assert [r.reason for r in spark.read.parquet(bad).collect()] == ["too_few_fields"]


def test_stopped_write_leaves_no_visible_output(spark, scratch):
    target = os.path.join(scratch, "t")
    os.makedirs(target + ".staging-abandoned")
    assert write_table_once(spark.range(3), target)
    assert sorted(r.id for r in spark.read.parquet(target).collect()) == [0, 1, 2]
    assert not write_table_once(spark.range(5), target)
    assert spark.read.parquet(target).count() == 3


def test_upsert_is_idempotent_and_keeps_newest(spark, scratch):
    # Made-up rating events for the test.
    t0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    ev = spark.createDataFrame(
        [
            (1, 7, 10, 4.0, t0, t0, "web"),
            (2, 7, 10, 2.0, t0 + dt.timedelta(days=1), t0 + dt.timedelta(days=2), "web"),
            (3, 7, 10, 5.0, t0 - dt.timedelta(days=1), t0 + dt.timedelta(days=3), "ios"),
            (4, None, 10, 5.0, t0, t0, "ios"),
            (5, 8, 11, float("nan"), t0, t0, "tv"),
        ],
        "event_id long, user_id long, item_id long, rating double, rated_at timestamp, ingested_at timestamp, client string",
    )
    table = os.path.join(scratch, "current")
    jobs.rating_log_upsert(ev.where("event_id <= 2"), table)
    jobs.rating_log_upsert(ev.where("event_id >= 2"), table)
    last = jobs.rating_log_upsert(ev, table)
    assert [(r.user_id, r.item_id, r.rating, r.event_id) for r in last.collect()] == [(7, 10, 2.0, 2)]


def test_upsert_rewrites_only_the_buckets_of_new_events(spark, scratch):
    t0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    schema = "event_id long, user_id long, item_id long, rating double, rated_at timestamp, ingested_at timestamp"
    events = lambda users, at: spark.createDataFrame([(u, u, 1, 4.0, at, at) for u in users], schema)
    table = os.path.join(scratch, "current")
    before = jobs.rating_log_upsert(events(range(500), t0), table)
    files = set(before.inputFiles())
    after = jobs.rating_log_upsert(events([3], t0 + dt.timedelta(days=1)), table)
    assert len(files) == 64 and len(files - set(after.inputFiles())) == 1
    # Who opened the table before the merge still reads it as it was.
    assert before.where("rated_at > timestamp'2026-03-01 12:00:00'").count() == 0 and before.count() == after.count() == 500
    assert [r.user_id for r in after.where("rated_at > timestamp'2026-03-01 12:00:00'").collect()] == [3]
    # Files without a list, as a stopped merge leaves them, are not part of the table.
    os.makedirs(os.path.join(table, "data-stopped", "bucket=1"))
    assert jobs.rating_log_upsert(events([], t0), table).count() == 500


def test_file_table_readers(spark, scratch):
    # Made-up files for the test: paths, a binary blob and deliberately invalid UTF-8.
    blob = bytes(range(256)) * 20
    rows = [
        ("hdfs://nn:8020/landing/a.csv", b"1,2,3\r\n4,5,6\r\n"),
        ("hdfs://nn:8020/landing/sub/b.txt", b"x\ry\n\nz"),
        ("hdfs://nn:8020/landing/c.csv.gz", gzip.compress(b"7,8,9\n")),
        ("hdfs://nn:8020/landing/_SUCCESS", b""),
        ("file:/elsewhere/d.bin", blob),
        ("hdfs://nn:8020/landing/e.txt", b""),
        ("hdfs://nn:8020/landing/f.txt", b"ok\xff\xfe end\n"),
    ]
    table = spark.createDataFrame(rows, "path string, content binary")
    lines = {(r.source.rsplit("/", 1)[1], r.line_no): r.line for r in files.lines_of_files(table).collect()}
    blob_lines = re.split("\r\n|\r|\n", blob.decode("utf-8", "replace"))
    expected = {
        ("a.csv", 1): "1,2,3", ("a.csv", 2): "4,5,6",
        ("b.txt", 1): "x", ("b.txt", 2): "y", ("b.txt", 3): "", ("b.txt", 4): "z",
        ("c.csv.gz", 1): "7,8,9",
        ("f.txt", 1): "ok\ufffd\ufffd end",
    }
    expected.update({("d.bin", i + 1): line for i, line in enumerate(blob_lines)})
    assert lines == expected
    counts = {r.path.rsplit("/", 1)[1]: (r.stored_bytes, r.lines, r.empty_lines) for r in files.line_counts_of_files(table).collect()}
    assert counts["b.txt"] == (6, 4, 1) and counts["e.txt"] == (0, 0, 0) and "_SUCCESS" not in counts
    under = {r.path: bytes(r.content) for r in files.files_under(table.unionByName(table), "hdfs://nn:8020/landing/").collect()}
    assert len(under) == 6 and under["hdfs://nn:8020/landing/_SUCCESS"] == b""
    text = {r.path: r.text for r in files.files_as_text(table).collect()}
    assert text["hdfs://nn:8020/landing/a.csv"] == "1,2,3\r\n4,5,6\r\n"


def test_filesystem_readers_split_large_files(spark, scratch):
    folder = os.path.join(scratch, "files")
    os.makedirs(folder)
    big = "".join(f"line {i}\r\n" if i % 3 else f"line {i}\n" for i in range(20000))
    with open(os.path.join(folder, "big.txt"), "w", newline="") as fh:
        fh.write(big)
    with open(os.path.join(folder, "small.txt"), "wb") as fh:
        fh.write(b"a\rb\r")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    try:
        got = files.read_lines(spark, folder)
        by_file = {}
        for r in got.collect():
            by_file.setdefault(r.source.rsplit("/", 1)[1], {})[r.line_no] = r.line
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert by_file["small.txt"] == {1: "a", 2: "b"}
    assert by_file["big.txt"] == {i + 1: f"line {i}" for i in range(20000)}
    raw = {r.path.rsplit("/", 1)[1]: bytes(r.content) for r in files.read_files(spark, folder).collect()}
    assert raw["big.txt"] == big.encode() and raw["small.txt"] == b"a\rb\r"


def test_single_file_output_keeps_order(spark, scratch):
    df = spark.createDataFrame([(k, k * 2) for k in range(50, 0, -1)], "k long, v long").repartition(5)
    out = os.path.join(scratch, "one")
    write_key_values(df, out, "k", "v", single_file=True)
    parts = [n for n in os.listdir(out) if n.startswith("part-")]
    assert len(parts) == 1
    assert part_lines(out) == [f"{k}\t{k * 2}" for k in range(1, 51)]


def test_fail_mode_stops_on_malformed_line(spark):
    from pyspark.errors import PySparkException

    from tally.sources import parse

    good = lines_df(spark, ["1,2,3.0", "4,5,2.5"])
    assert parse.valid_ratings(good, on_error="fail").count() == 2
    with pytest.raises(PySparkException):
        parse.valid_ratings(lines_df(spark, ["1,2,3.0", "oops"]), on_error="fail").count()


def test_landed_ratings_of_all_layouts(spark, scratch):
    # Made-up files for the test; one is deliberately cut off.
    rows = [
        ("hdfs://nn/in/a.csv", b"userId,movieId,rating\r\n1, 2 ,3.5,99\r\n\r\n4,5,NaN"),
        ("hdfs://nn/in/b.data", b"7\t8\t4\t880000000\n7\t8\n"),
        ("hdfs://nn/in/packed-1.txt", b",1,2,3,,4,5,0.5\n\n1,2,3,4\n"),
        ("hdfs://nn/in/c.csv.gz", gzip.compress(b"9,9,1\n9,9,1\n")),
        ("hdfs://nn/in/d.csv.gz", gzip.compress(b"1,1,1\n" * 50)[:-12]),
        ("hdfs://nn/in/_e.csv", b"1,1,1\n"),
        ("hdfs://nn/in/notes.txt", b"1,1,1\n"),
    ]
    stored = spark.createDataFrame(rows, "path string, content binary")
    out = [os.path.join(scratch, x) for x in ("ratings", "bad", "damaged")]
    for _ in range(2):
        found = jobs.landed_ratings_ingest(stored, *out)
        got = sorted((r.source.rsplit("/", 1)[1], r.line_no, r.pos, r.user_id, r.item_id, str(r.rating)) for r in found.collect())
        assert got == [
            ("a.csv", 2, 0, 1, 2, "3.5"), ("a.csv", 4, 0, 4, 5, "nan"), ("b.data", 1, 0, 7, 8, "4.0"),
            ("c.csv.gz", 1, 0, 9, 9, "1.0"), ("c.csv.gz", 2, 0, 9, 9, "1.0"),
            ("packed-1.txt", 1, 0, 1, 2, "3.0"), ("packed-1.txt", 1, 1, 4, 5, "0.5"),
        ]
    bad = sorted((r.source.rsplit("/", 1)[1], r.line_no, r.line) for r in spark.read.parquet(out[1]).collect())
    assert bad == [("a.csv", 1, "userId,movieId,rating"), ("a.csv", 3, ""), ("b.data", 2, "7\t8"), ("packed-1.txt", 3, "1,2,3,4")]
    assert [r.path for r in spark.read.parquet(out[2]).collect()] == ["hdfs://nn/in/d.csv.gz"]


def written(folder):
    return sorted(line for name in os.listdir(folder) if name.startswith("part-") for line in open(os.path.join(folder, name), encoding="utf-8").read().splitlines())


def test_written_folders_and_quarantines(spark, scratch):
    """What the jobs write, line by line, is what they return."""
    at = lambda name: os.path.join(scratch, name)
    reasons = lambda name: sorted((r.line, r.reason) for r in spark.read.parquet(at(name)).collect())

    ratings = lines_df(spark, ["1,10,4", "1,11,5", "2,10,3.0", "2,12,3", "2,12,4", "3,13,5", "x,1,2", ""])
    bag = jobs.recommendation_job(ratings, at("bag"), at("bag-aside"))
    assert written(at("bag")) == ["1\t12", "1\t12", "2\t11"] == sorted(f"{r.user_id}\t{r.item_id}" for r in bag.collect())
    assert reasons("bag-aside") == [("", "empty"), ("x,1,2", "bad_user")]

    index = jobs.users_of_item_job(lines_df(spark, ["b\t7\t1\t0", "a\t7", "a\t7", " a\t5", "a"]), at("index"), at("index-aside"))
    assert written(at("index")) == ["5\t a", "7\ta,a,b"] and index.count() == 2
    assert reasons("index-aside") == [("a", "too_few_fields")]

    triples = jobs.unpack_ratings_job(lines_df(spark, ["1,2,3,, 4 ,5,NaN", "", "1,2", "1,2,x"]), at("triples"), at("triples-aside"))
    assert written(at("triples")) == ["1,2,3", "4,5,NaN"] == [r.line for r in triples.orderBy("line_id", "pos").collect()]
    assert reasons("triples-aside") == [("1,2", "partial_triple"), ("1,2,x", "bad_field")]
