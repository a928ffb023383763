"""URL filtering by rules and by the reputation of hosts.

Some pages have a known outcome, good or bad. A host's share of bad pages is estimated from
its own outcomes and, where these are few, from those of its registered domain, which lean
in turn on those of the domain's public suffix, and these on all. Each level is a
beta-binomial model: the level above gives the mean of the prior, and how much the groups
of the level differ beyond chance gives its weight. A host is blocked when even the lower
bound of its bad share is too high, so that few outcomes alone never block one.
"""

from __future__ import annotations

import string
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tally.session import shared_dir

# Largest bad share that a host's lower bound may reach.
MAX_BAD = 0.3
# Standard deviations between a host's mean and its lower bound.
DEVIATIONS = 1.645
# Suffixes of more than one label under which names are registered.
SUFFIXES = "ac.uk co.in co.jp co.kr co.nz co.uk co.za com.ar com.au com.br com.cn com.mx com.tr gov.uk net.au org.au org.uk".split()
_LEVELS = ("suffix", "domain", "host")
_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def url_host(url: str | Column) -> Column:
    """What stands between ``://`` and the path, with A-Z lower-cased; empty without ``://``."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), _URL, 1), string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: str | Column) -> Column:
    """The path up to the query or fragment; empty without ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), _URL, 2)


def matching_rule(host: Column, path: Column, rules: Iterable[str]) -> Column:
    """The longest rule (``host/path``) that fits the host or a parent of it and starts the path; else null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        name, _, start = rule.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(f"/{start}")
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def host_reputation(hosts: DataFrame, outcomes: DataFrame, suffixes: Iterable[str] = SUFFIXES) -> DataFrame:
    """The estimated bad share of each distinct host of ``hosts``: host, outcomes, bad_share, lower_bound.

    ``outcomes`` has host and bad (boolean), one row per page with a known outcome; rows
    with a null are left out. A host without outcomes gets its domain's estimate, and so on
    upwards; without any outcomes the share is one half and the bound 0.
    """
    shared_dir(hosts.sparkSession)
    known = outcomes.where("host is not null and bad is not null").groupBy("host")
    counts = _named(known.agg(F.count(F.lit(1)).cast("double").alias("n"), F.sum(F.col("bad").cast("double")).alias("k")), suffixes).checkpoint()
    every = counts.agg(F.sum("n").alias("n"), F.sum("k").alias("k")).first()
    mean = (every["k"] + 1) / (every["n"] + 2) if every["n"] else 0.5
    out = _named(hosts.where("host is not null").select("host").distinct(), suffixes).withColumns({"mean": F.lit(mean), "weight": F.lit(0.0), "n": F.lit(0.0)})
    parents = counts.withColumn("mean", F.lit(mean))
    for level in _LEVELS:
        groups = parents.groupBy(level).agg(F.sum("n").alias("n"), F.sum("k").alias("k"), F.first("mean").alias("above")).checkpoint()
        weight = _prior_weight(groups)
        told = groups.select(level, F.col("n").alias("_n"), ((F.col("k") + weight * F.col("above")) / (F.col("n") + weight)).alias("_mean"))
        parents = parents.join(told, level).withColumn("mean", F.col("_mean")).drop("_mean", "_n")
        out = out.join(told, level, "left").withColumns(
            {"mean": F.coalesce("_mean", "mean"), "weight": F.coalesce("_n", F.lit(0.0)) + weight, "n": F.coalesce("_n", F.lit(0.0))}
        ).drop("_mean", "_n")
    spread = F.sqrt(F.col("mean") * (1 - F.col("mean")) / (F.col("weight") + 1))
    return out.select("host", F.col("n").cast("long").alias("outcomes"), F.col("mean").alias("bad_share"), F.greatest(F.col("mean") - DEVIATIONS * spread, F.lit(0.0)).alias("lower_bound"))


def judge_urls(
    pages: DataFrame, outcomes: DataFrame, block: Iterable[str] = (), allow: Iterable[str] = (), url_col: str = "url", suffixes: Iterable[str] = SUFFIXES
) -> DataFrame:
    """``pages`` with host, path, rule, bad_share, lower_bound and verdict (``allow`` or ``block``).

    The longest rule that fits decides; where none does, the host's reputation. A null url,
    or one without ``://``, has an empty host, which is judged like any other. Columns with
    these names are replaced, rows may repeat, and an empty table stays empty.
    """
    added = ("host", "path", "rule", "bad_share", "lower_bound", "verdict")
    own = [c for c in pages.columns if c not in added]
    block = list(block)
    split = pages.select(*own, url_host(url_col).alias("host"), url_path(url_col).alias("path"))
    known = host_reputation(split.select("host"), outcomes, suffixes).drop("outcomes")
    rule = matching_rule(F.col("host"), F.col("path"), [*block, *allow])
    by_host = F.when(F.col("lower_bound") > MAX_BAD, "block").otherwise("allow")
    by_rule = F.when(F.col("rule").isin(block), "block").otherwise("allow")
    return split.join(known, "host", "left").withColumn("rule", rule).withColumn("verdict", F.when(F.col("rule").isNull(), by_host).otherwise(by_rule)).select(*own, *added)


def _named(hosts: DataFrame, suffixes: Iterable[str]) -> DataFrame:
    """Adds each host's public suffix (the longest listed, else its last label) and registered domain."""
    suffix = F.substring_index("host", ".", -1)
    for listed in sorted(suffixes, key=lambda s: (s.count("."), s)):
        suffix = F.when((F.col("host") == listed) | F.col("host").endswith(f".{listed}"), F.lit(listed)).otherwise(suffix)
    labels, below = F.split("host", "[.]"), F.size(F.split("suffix", "[.]")) + 1
    domain = F.array_join(F.slice(labels, F.greatest(-below, -F.size(labels)), below), ".")
    return hosts.withColumn("suffix", suffix).withColumn("domain", domain)


def _prior_weight(groups: DataFrame) -> float:
    """How many outcomes the level above counts for, from the variance between groups beyond chance."""
    off = F.col("k") / F.col("n") - F.col("above")
    chance = F.col("above") * (1 - F.col("above"))
    s = groups.agg(F.count(F.lit(1)).alias("g"), F.sum("n").alias("n"), F.sum(F.col("n") * off * off).alias("between"), F.avg(chance).alias("chance")).first()
    if not s["n"] or s["n"] <= s["g"] or not s["chance"]:
        return 10.0
    alike = (s["between"] / s["chance"] - s["g"]) / (s["n"] - s["g"])
    return min(max(1 / alike - 1, 1.0), 1_000.0) if alike > 0 else 1_000.0
