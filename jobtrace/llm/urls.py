"""Judging URLs by how they are spelled.

Rules for hosts and paths decide first. The URLs they decide also teach two
character models, one of accepted and one of rejected URLs: smoothed Markov
models that use up to two preceding characters, as far back as the context was
seen. Every other URL is accepted if its log-likelihood ratio per character is
above a cut that is calibrated on the decided URLs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobtrace.session import materialize

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: What the models tell apart; digits count as 0, all other characters as a space.
ALPHABET = " 0-._~/?=&%#:+,;@" + LOWER
SIDES = ("allow", "block")


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty without a ``://``."""
    part = lambda k: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", k), F.lit(""))
    return F.translate(part(1), UPPER, LOWER), part(2)


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest of ``rules`` (like ``example.com/news/``) whose host is this
    one or a parent domain and whose path begins this one; null if none fits."""
    fits = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        domain, slash, start = rule.partition("/")
        fits.append(F.when(((host == domain) | host.endswith("." + domain)) & path.startswith(slash + start), F.lit(rule)))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def _grams(url: Column) -> Column:
    """All runs of three characters of what follows ``://``, begun by two spaces."""
    plain = F.translate(F.regexp_replace(url, r"(?s)^.*?://", ""), UPPER + "123456789", LOWER + "0" * 9)
    known = F.concat(F.lit("  "), F.regexp_replace(plain, r"[^0a-z\-._~/?=&%#:+,;@]", " "))
    return F.transform(F.sequence(F.lit(1), F.length(known) - 2), lambda i: F.substring(known, i, F.lit(3)))


def spelling_ratios(decided: DataFrame) -> DataFrame:
    """``(gram, ratio)`` for every run of three characters there can be: how much
    likelier its last character is among accepted URLs, as a log ratio."""
    n = len(ALPHABET)
    counts = decided.filter(F.length("url") > 0).select("verdict", F.explode(_grams(F.col("url"))).alias("gram"))
    counts = counts.groupBy("gram").agg(*(F.count(F.when(F.col("verdict") == side, 1)).alias(side) for side in SIDES))
    symbol = lambda power: F.substring(F.lit(ALPHABET), (F.floor(F.col("id") / n**power) % n + 1).cast("int"), F.lit(1))
    grams = decided.sparkSession.range(0, n**3, 1, 8).select(symbol(2).alias("a"), symbol(1).alias("b"), symbol(0).alias("c"))
    grams = grams.withColumn("gram", F.concat("a", "b", "c")).join(F.broadcast(counts), "gram", "left").fillna(0, list(SIDES))
    pair, before, one = Window.partitionBy("b", "c"), Window.partitionBy("a", "b"), Window.partitionBy("b")
    for side in SIDES:
        grams = grams.withColumn(f"{side}_pair", F.sum(side).over(pair))
    for side in SIDES:
        followers = F.sum((F.col(f"{side}_pair") > 0).cast("int")).over(one) / n  # each pair stands once for each character before it
        seen = F.sum(side).over(one)
        shorter = F.when(seen > 0, (F.col(f"{side}_pair") + followers / n) / (seen + followers)).otherwise(1 / n)
        grams = grams.withColumn(f"{side}_shorter", shorter)
    for side in SIDES:
        followers, seen = F.sum((F.col(side) > 0).cast("int")).over(before), F.sum(side).over(before)
        longer = F.when(seen > 0, (F.col(side) + followers * F.col(f"{side}_shorter")) / (seen + followers))
        grams = grams.withColumn(f"{side}_p", F.coalesce(longer, F.col(f"{side}_shorter")))
    return grams.select("gram", F.log(F.col("allow_p") / F.col("block_p")).alias("ratio"))


def judge_urls(pages: DataFrame, rules: dict[str, str], url: str = "url") -> DataFrame:
    """``pages`` with ``host``, ``path``, the deciding ``rule``, the ``score``
    (log-likelihood ratio per character) and the ``verdict``, allow or block.

    ``rules`` maps each rule to its verdict. A null or empty URL, and every URL
    while the rules decide none of either kind, has nothing against it and is
    allowed. Columns of ``pages`` with these names are replaced.
    """
    made = ("host", "path", "rule", "score", "verdict")
    rows = pages.drop(*(c for c in made if c != url)).withColumn("_row", F.monotonically_increasing_id())
    host, path = split_url(F.col(url))
    rows = rows.withColumns({"host": host, "path": path})
    rows = rows.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    by_rule = F.coalesce(*(F.when(F.col("rule") == rule, F.lit(verdict)) for rule, verdict in rules.items()), F.lit(None).cast("string"))
    ratios = materialize(spelling_ratios(rows.select(F.col(url).alias("url"), by_rule.alias("verdict")).filter("verdict is not null")))
    # The characters of a URL stay in its task, which sums them up; one row per URL moves.
    grams = rows.withColumn("gram", F.explode_outer(_grams(F.col(url)))).join(F.broadcast(ratios), "gram", "left")
    kept = [c for c in rows.columns if c != "_row"]
    scored = materialize(grams.groupBy("_row").agg(F.first(F.struct(*kept)).alias("page"), F.avg("ratio").alias("score")).select("page.*", "score"))
    side = lambda f, verdict: f(F.when(by_rule == verdict, F.col("score")))
    allow, block, allow_sd, block_sd = scored.agg(*(side(f, v) for f in (F.avg, F.stddev_pop) for v in SIDES)).first()
    # As many standard deviations below the accepted URLs as above the rejected ones.
    cut = None
    if allow is not None and block is not None:
        cut = (allow * block_sd + block * allow_sd) / (allow_sd + block_sd) if allow_sd + block_sd else (allow + block) / 2
    verdict = F.coalesce(by_rule, F.when(F.col("score") < F.lit(cut), "block"), F.lit("allow"))
    return scored.withColumn("verdict", verdict)
