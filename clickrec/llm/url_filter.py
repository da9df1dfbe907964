"""Which crawled pages to keep, by explicit URL rules and by the reputation of their hosts.

A host's rate of bad pages is estimated from labelled ones. Hosts with few labels are drawn towards their
registered domain, domains towards their suffix, and suffixes towards all pages, each as strongly as the
groups of that level resemble each other. A host is blocked when its rate is surely too high.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickrec.llm.hot_keys import join_hot


@dataclass(frozen=True)
class Rule:
    """A verdict for a host with its subdomains, and for the paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"


# Suffixes of two labels under which domains are registered.
LONG_SUFFIXES = ("co.uk", "org.uk", "ac.uk", "com.au", "co.jp", "com.br", "co.nz", "com.cn")
# A host is blocked if its rate of bad pages lies above WORST with about 95% certainty.
WORST = 0.5
DEVIATIONS = 1.645


def _part(url: Column, group: int) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))


def _suffixes(host: Column) -> Column:
    """The host and its parent domains."""
    parts = F.split(host, r"\.")
    return F.transform(F.sequence(F.lit(1), F.size(parts)), lambda i: F.array_join(F.slice(parts, i, F.size(parts)), "."))


def _rates(counts: DataFrame, parents: DataFrame | None, level: str, above: str | None) -> DataFrame:
    """Beta posterior (level, mean, spread) of each group's rate of bad pages.

    ``counts`` has the level's and the parent level's name, labelled and bad pages. The prior's mean is the
    parent's rate. Its weight in pages comes from how much the groups differ beyond chance (one-way analysis
    of variance): 1 / correlation - 1.
    """
    groups = counts.groupBy(level, *([above] if above else [])).agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    rate = F.col("bad") / F.col("n")
    k, n, squares, bad, within = groups.where("n > 0").agg(
        F.count("*"), F.sum("n"), F.sum(F.col("n").cast("double") ** 2), F.sum("bad"), F.sum(F.col("n") * rate * (1 - rate))).first()
    n, bad, weight = n or 0, bad or 0, 1e6
    if k > 1 and n > k:
        overall = bad / n
        between = (overall * (1 - overall) * n - within) / (k - 1)
        inside, size = within / (n - k), (n - squares / n) / (k - 1)
        spread = between + (size - 1) * inside
        weight = min(1e6, max(1.0, spread / (between - inside) - 1)) if between > inside else 1e6
    if parents is None:
        prior, joined = F.lit((bad + 1) / (n + 2)), groups
    else:
        prior, joined = F.col("prior"), groups.join(parents.select(above, F.col("mean").alias("prior")), above)
    a, b = prior * weight + F.col("bad"), (1 - prior) * weight + F.col("n") - F.col("bad")
    return joined.select(level, (a / (a + b)).alias("mean"), F.sqrt(a * b / ((a + b) ** 2 * (a + b + 1))).alias("spread"))


def host_reputation(hosts: DataFrame) -> DataFrame:
    """(host, bad_rate, bound) from (host, n, bad): labelled pages and bad ones, zero for hosts without.

    bound is the rate that the host's true one exceeds with about 95% certainty.
    """
    labels = F.split("host", r"\.")
    last = lambda k: F.array_join(F.slice(labels, F.greatest(F.lit(1), F.size(labels) - k + 1), k), ".")
    long = last(2).isin(*LONG_SUFFIXES)
    counts = hosts.withColumns({"domain": F.when(long, last(3)).otherwise(last(2)), "suffix": F.when(long, last(2)).otherwise(last(1))})
    suffixes = _rates(counts, None, "suffix", None)
    domains = _rates(counts, suffixes, "domain", "suffix")
    found = _rates(counts, domains, "host", "domain")
    return found.select("host", F.col("mean").alias("bad_rate"),
                        F.greatest(F.lit(0.0), F.col("mean") - DEVIATIONS * F.col("spread")).alias("bound"))


def judge_pages(pages: DataFrame, outcomes: DataFrame, rules: list[Rule]) -> DataFrame:
    """(page_id, host, path, rule, verdict, bad_rate, bound) for every row of ``pages``.

    The longest rule that fits a page's host and path decides; without one, the host's reputation does.
    ``outcomes`` (page_id, bad) tells for some pages whether they turned out bad; a page named more than once
    is bad if any row says so. A null url, or one without ``://``, has an empty host and path and is judged
    by the empty host's pages. Other columns of ``pages`` are not read.
    """
    spark = pages.sparkSession
    host = F.translate(_part(F.col("url"), 1), string.ascii_uppercase, string.ascii_lowercase)
    parsed = pages.select("page_id", host.alias("host"), _part(F.col("url"), 2).alias("path"))
    known = outcomes.where("page_id is not null and bad is not null").groupBy("page_id").agg(F.max(F.col("bad").cast("int")).alias("bad"))
    counts = parsed.join(known, "page_id", "left").groupBy("host").agg(
        F.count("bad").alias("n"), F.coalesce(F.sum("bad"), F.lit(0)).alias("bad"))
    listed = spark.createDataFrame([(r.host, r.path, r.host + r.path, r.verdict) for r in rules],
                                   "suffix string, prefix string, rule string, ruling string")
    fitting = (counts.select("host", F.explode(_suffixes(F.col("host"))).alias("suffix")).join(listed, "suffix")
               .groupBy("host").agg(F.collect_list(F.struct("prefix", "rule", "ruling")).alias("rules")))
    hosts = host_reputation(counts).join(fitting, "host", "left")
    fits = F.filter("rules", lambda r: F.startswith(F.col("path"), r["prefix"]))
    longest = F.array_max(F.transform(fits, lambda r: F.struct(F.length(r["rule"]).alias("size"), r["rule"].alias("rule"),
                                                               r["ruling"].alias("ruling"))))
    judged = join_hot(parsed, hosts, "host").withColumn("decisive", longest)
    by_host = F.when(F.col("bound") > WORST, "block").otherwise("allow")
    return judged.select("page_id", "host", "path", "decisive.rule",
                         F.coalesce("decisive.ruling", by_host).alias("verdict"), "bad_rate", "bound")
