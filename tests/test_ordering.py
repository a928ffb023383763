"""Row numbers over many partitions, text ends, and jobs that are run again after a stop."""

import os

import pytest
from pyspark.sql import functions as F

from tally.functions.text import is_ascii_digits
from tally.operators.ordering import global_row_number
from tally.plans import jobs
from tally.session import is_single_machine
from tally.sources import files, parse
from tally.sources.sinks import OutputExistsError, read_back_lines, write_key_values
from tests.conftest import lines_df


@pytest.fixture()
def many_partitions(spark):
    changed = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.shuffle.partitions": "16"}
    before = {k: spark.conf.get(k) for k in changed}
    for k, v in changed.items():
        spark.conf.set(k, v)
    yield spark
    for k, v in before.items():
        spark.conf.set(k, v)


def test_row_numbers_with_many_partitions(many_partitions, scratch):
    df = many_partitions.range(20_000).select(F.sha2(F.col("id").cast("string"), 256).alias("word"), "id")
    got = [r.position for r in global_row_number(df, ["word"]).orderBy("word").select("position").collect()]
    assert got == list(range(1, 20_001))
    out = os.path.join(scratch, "lines")
    write_key_values(df, out, "word", "id")
    lines = [r.line for r in read_back_lines(many_partitions, out).orderBy("line_no").collect()]
    assert lines == sorted(lines) and len(lines) == 20_000
    assert read_back_lines(many_partitions, out).agg(F.countDistinct("line_no"), F.min("line_no"), F.max("line_no")).first()[:] == (20_000, 1, 20_000)


def test_line_terminators_belong_to_tokens(spark):
    """Made-up lines that end in characters which a plain end anchor would skip."""
    tokens = spark.createDataFrame([("7\u0085",), ("7\u2028",), ("7",)], "t string")
    assert [r[0] for r in tokens.select(is_ascii_digits("t")).collect()] == [False, False, True]
    rated = parse.parse_ratings(lines_df(spark, ["1,2,4.0\r", "1,2,4.0\u0085", "1,2,4.0"])).orderBy("line_id").collect()
    assert [r.valid for r in rated] == [False, False, True]
    seen = parse.parse_interactions(lines_df(spark, ["u\t5\r", "u\t5"])).collect()
    assert [r.line_id for r in seen] == [2]
    stored = spark.createDataFrame([("a.txt", bytearray("x\n\u0085".encode()))], "path string, content binary")
    assert [r.line for r in files.lines_of_files(stored).orderBy("line_no").collect()] == ["x", "\u0085"]


def test_epoch_beyond_timestamps(spark):
    got = parse.timed_interactions(lines_df(spark, ["u\t5\t3\t99999999999999999", "u\t6\t3\t0", f"u\t7\t3\t{-(2**63)}"])).orderBy("line_id").collect()
    assert got[0].rated_at is None and got[1].rated_at is not None and got[2].rated_at is None


def test_job_runs_again_after_a_stop_between_its_outputs(spark, scratch):
    lines = lines_df(spark, ["1,2,4.0", "bad", "1,3,5.0"])
    out, aside = os.path.join(scratch, "out"), os.path.join(scratch, "bad")
    jobs.best_item_per_user_job(lines, os.path.join(scratch, "other"), aside)  # leaves its quarantine
    assert [r.item_id for r in jobs.best_item_per_user_job(lines, out, aside).collect()] == [3]
    assert spark.read.parquet(aside).count() == 1
    with pytest.raises(OutputExistsError):
        jobs.best_item_per_user_job(lines, out, os.path.join(scratch, "new"))
    assert not os.path.exists(os.path.join(scratch, "new"))


def test_only_local_sessions_may_lack_a_shared_folder():
    assert is_single_machine("local[8]") and is_single_machine("local")
    assert not is_single_machine("local-cluster[2,1,1024]") and not is_single_machine("yarn")
