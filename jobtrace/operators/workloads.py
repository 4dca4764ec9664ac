"""What is normal for the commands that users run again and again.

A command's profile holds a quantile sketch of its run times and one of its
power. Sketches merge, so later jobs extend a profile without the earlier ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Size of a sketch; the ranks of its quantiles are off by well under one in a hundred.
SKETCH_K = 2000
KEYS = ("cluster", "pattern", "metric")
PROFILE_SCHEMA = "cluster string, pattern string, metric string, n bigint, sketch binary"


def command_pattern(submit_line: Column | str) -> Column:
    """The command with every number as ``#`` and every white space as one space."""
    return F.trim(F.regexp_replace(F.regexp_replace(submit_line, "[0-9]+", "#"), r"\s+", " "))


def measured(jobs: DataFrame) -> DataFrame:
    """``(cluster, line_no, pattern, metric, value)`` of jobs with a ``pattern``; a
    job without measured power has no ``watts_per_node`` above 0."""
    metrics = [F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in ("run_s", "watts_per_node")]
    return jobs.filter("pattern is not null").select("cluster", "line_no", "pattern", F.inline(F.array(*metrics))).filter("value is not null and (metric = 'run_s' or value > 0)")


def profiles(values: DataFrame) -> DataFrame:
    """One profile (:data:`PROFILE_SCHEMA`) per cluster, pattern and metric."""
    return values.groupBy(*KEYS).agg(F.count("*").alias("n"), F.kll_sketch_agg_double("value", SKETCH_K).alias("sketch"))


def merge_profiles(parts: DataFrame) -> DataFrame:
    """One profile from those of separate sets of jobs."""
    return parts.groupBy(*KEYS).agg(F.sum("n").alias("n"), F.kll_merge_agg_double("sketch", SKETCH_K).alias("sketch"))


def unusual_jobs(values: DataFrame, known: DataFrame, min_jobs: int = 20) -> DataFrame:
    """``(cluster, line_no, metric, pattern, value, low, high)`` of values that lie
    more than three times the middle half's width outside it, for profiles of
    at least ``min_jobs`` values."""
    quartile = lambda rank: F.kll_sketch_get_quantile_double("sketch", F.lit(rank))
    limits = known.filter(F.col("n") >= min_jobs).select(*KEYS, quartile(0.25).alias("_q1"), quartile(0.75).alias("_q3"))
    width = 3 * (F.col("_q3") - F.col("_q1"))
    limits = limits.select(*KEYS, (F.col("_q1") - width).alias("low"), (F.col("_q3") + width).alias("high"))
    return values.join(limits, list(KEYS)).filter("value < low or value > high").select("cluster", "line_no", "metric", "pattern", "value", "low", "high")
