"""Column parsers and scores on small hand-made rows, including odd values."""

import datetime as dt

import pyspark.sql.functions as F
from hypothesis import given, settings
from hypothesis import strategies as st

from jobtrace.functions import columns as C
from jobtrace.sources.exports import split_fields


def _one(spark, expr, value, dtype="string"):
    df = spark.createDataFrame([(value,)], f"v {dtype}")
    return df.select(expr(F.col("v")).alias("r")).first()["r"]


def test_parse_timestamp(spark):
    assert _one(spark, C.parse_timestamp, "2025-01-06T05:35:09") == dt.datetime(2025, 1, 6, 5, 35, 9)
    for bad in ["Unknown", "None", "", "2025", "2025-01-06 05:35:09", "2025-02-30T00:00:00", " 2025-01-06T05:35:09", None]:
        assert _one(spark, C.parse_timestamp, bad) is None, bad


def test_parse_node_list(spark):
    def ranges(text):
        r = _one(spark, C.parse_node_list, text)
        return None if r is None else [(x["lo"], x["hi"]) for x in r]

    assert ranges("nid[000000-000003]") == [(0, 3)]
    assert ranges("nid[000010-000013|000016]") == [(10, 13), (16, 16)]
    assert ranges("sn012") == [(12, 12)]
    assert ranges("GPU7") == [(7, 7)]
    for bad in ["None assigned", "nid0010[00-03]", "nid[5-3]", "[1-2]", "nid", None, "nid[1-2|]"]:
        assert ranges(bad) is None, bad


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 60), st.integers(0, 8)), min_size=1, max_size=6))
def test_merge_node_ranges_matches_set_model(spark, pairs):
    ranges = [(lo, lo + span) for lo, span in pairs]
    df = spark.createDataFrame([(ranges,)], "v array<struct<lo:int,hi:int>>")
    row = df.select(C.merge_node_ranges("v").alias("m"), C.node_id_count(C.merge_node_ranges("v")).alias("n")).first()
    merged = [(r["lo"], r["hi"]) for r in row["m"]]
    ids = set()
    for lo, hi in ranges:
        ids.update(range(lo, hi + 1))
    assert {i for lo, hi in merged for i in range(lo, hi + 1)} == ids
    assert row["n"] == len(ids)
    assert all(merged[i][1] + 1 < merged[i + 1][0] for i in range(len(merged) - 1))


def test_time_limit(spark):
    cases = {"02:00:00": 7200, "1-00:00:00": 86400, "0-00:00:00": 0, "100:00:00": 360000,
             "UNLIMITED": None, "Partition_Limit": None, "30:00": None, None: 0}
    for text, want in cases.items():
        assert _one(spark, C.parse_time_limit, text) == want, text


def test_state_purpose_exit_launcher_parent(spark):
    assert _one(spark, C.canonical_state, "CANCELLED by 42") == "CANCELLED"
    assert _one(spark, C.canonical_state, "CANCELLED by 42x") == "CANCELLEDx"
    assert _one(spark, C.canonical_state, " CANCELLED by 42") == " CANCELLED by 42"
    purposes = {"debug": "job", "debug2": "DAT", "Debug": "DAT", "GPUMaint": "GPUMaint", "": "job", None: "job",
                " wlmtest": "DAT", "reservation": "reservation", "team_a": "DAT"}
    for text, want in purposes.items():
        assert _one(spark, C.classify_purpose, text) == want, text
    exits = {"COMPLETED": "COMPLETED", "CANCELLED": "CANCELLED", "NODE_FAIL": "NODE_FAIL",
             "OUT_OF_MEMORY": "OUT_OF_MEMORY", "PREEMPTED": None, "PENDING": None, None: None}
    for text, want in exits.items():
        assert _one(spark, C.exit_class, text) == want, text
    assert _one(spark, C.launcher, "  srun x") == "srun"
    assert _one(spark, C.launcher, "   ") is None
    parents = {"sbatch --dependency=afterok:1:2 a": 1, "-d afterany:7 x": 7, "afterok:x afterany:5": 5, "afternotok:1": None,
               "after:5": None, "afterok:99999999999999999999": None, None: None}
    for text, want in parents.items():
        assert _one(spark, C.dependency_parent, text) == want, text


def test_job_id_parts(spark):
    df = spark.createDataFrame([("123",), ("120_3",), ("123+1",), ("12 3",), ("[1]",)], "v string")
    rows = df.select(*C.job_id_parts("v")).collect()
    assert [tuple(r) for r in rows] == [(123, None, None), (120, 3, None), (123, None, 1),
                                        (None, None, None), (None, None, None)]


def test_truncated_score_order(spark):
    df = spark.createDataFrame([(29, 100), (0, 0), (5, None)], "a long, b long")
    got = [r[0] for r in df.select(C.truncated_score(F.col("a"), F.col("b"))).collect()]
    assert got == [28, None, None]


def test_plain_number_text(spark):
    df = spark.createDataFrame([(50.0,), (1.5,), (None,)], "v double")
    assert [r[0] for r in df.select(C.plain_number_text(F.col("v"))).collect()] == ["50", "1.5", None]


def test_lines_are_split_once(spark):
    texts = ["", ",", ",,", "a", "a,", "a,,b,", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(split_fields(F.col("t")).alias("p")).collect()
    assert [r.p for r in rows] == [[], [""], ["", ""], ["a"], ["a"], ["a", "", "b"], None]
    assert str(split_fields(F.col("t"))).count("split(") == 1


def test_node_lists_are_parsed_once(spark):
    assert str(C.parse_node_list("t")).count("regexp_extract_all(") == 1
