"""URL filters: rules by host and path, and the reputation of hosts that no rule settles."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..plans.common import materialize
from .sizes import join_small

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, in lower case; empty without ``://``."""
    found = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(found, UPPER, LOWER), F.lit(""))


def path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def document(path: Column) -> Column:
    """The document number at the end of a path, before a file extension or slash; null without one."""
    found = F.regexp_extract(path, r"/([0-9]{1,18})(?:\.[A-Za-z]+)?/?$", 1)
    return F.nullif(found, F.lit("")).cast("long")


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> tuple[Column, Column]:
    """(rule, verdict) of the longest rule ``host/path`` that fits, or nulls.

    A rule fits its host and all subdomains where the path starts with the rule's path.
    """
    tests = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        name, slash, rest = rule.partition("/")
        tests.append((rule, ((host == name) | host.endswith("." + name)) & path.startswith(slash + rest)))
    pick = lambda value: reduce(lambda out, t: out.when(t[1], value(t[0])), tests[1:], F.when(tests[0][1], value(tests[0][0])))
    return pick(F.lit), pick(lambda rule: F.lit(rules[rule]))


# Below a country, these labels are open to all like the country itself.
SUFFIX = r"((^|(?<=\.))(ac|co|com|edu|gov|net|org)\.[a-z]{2}|[^.]*)$"


def _shrunk(groups: DataFrame, prior: str) -> float:
    """Strength, in pages, of the beta prior whose mean is in column ``prior``, by moments.

    Outcomes of a group vary beyond chance by as much as the groups' true shares differ from their priors.
    """
    chance = F.col(prior) * (1 - F.col(prior))
    excess, scale = groups.agg(F.sum((F.col("bad") - F.col("n") * F.col(prior)) ** 2 - F.col("n") * chance),
                               F.sum(F.col("n") * (F.col("n") - 1) * chance)).first()
    spread = min(max((excess or 0) / scale if scale else 0.5, 0.01), 0.99)
    return 1 / spread - 1


def reputation(outcomes: DataFrame, z: float = 1.64) -> DataFrame:
    """(host, bad_rate, bad_rate_low) from one row per page: host and ``bad``, true, false or null (not labelled).

    The share of bad pages is shrunk from all pages to the suffix, to the registered domain (the suffix and
    one label more) and to the host, each the beta prior of the next.  ``bad_rate_low`` lies ``z``
    posterior deviations below the mean.
    """
    hosts = materialize(outcomes.groupBy("host").agg(
        F.count("bad").alias("n"), F.coalesce(F.sum(F.col("bad").cast("long")), F.lit(0)).alias("bad")))
    name = F.regexp_replace("host", ":[0-9]*$", "")
    suffix = F.regexp_extract(name, SUFFIX, 0)
    labels = F.size(F.split(suffix, r"\.")) + 1
    hosts = hosts.select("*", F.when(labels == 3, F.substring_index(name, ".", -3)).otherwise(F.substring_index(name, ".", -2)).alias("domain"),
                         suffix.alias("suffix"))
    n, bad = hosts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.sum("bad"), F.lit(0))).first()
    prior = (bad + 1) / (n + 2)
    known = None
    for level, above in (("suffix", None), ("domain", "suffix"), ("host", "domain")):
        keys = [level] + [above] * (above is not None)
        groups = hosts.groupBy(*keys).agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
        groups = materialize(groups.withColumn("prior", F.lit(prior)) if known is None else groups.join(known, above))
        strength = _shrunk(groups, "prior")
        good = F.col("bad") + strength * F.col("prior")
        known = groups.select(level, F.col("n"), (good / (F.col("n") + strength)).alias("prior"))
        if level != "host":
            known = known.select(level, "prior")
    return known.select("host", F.col("prior").alias("bad_rate"), (F.col("prior") - z * F.sqrt(
        F.col("prior") * (1 - F.col("prior")) / (F.col("n") + strength + 1))).alias("bad_rate_low"))


def judge(pages: DataFrame, rules: dict[str, str], labels: DataFrame | None = None, most_bad: float = 0.5) -> DataFrame:
    """(page_id, host, path, rule, verdict, bad_rate) of each page's url.

    ``labels`` has one row a document, doc_id and ``bad``; they are the outcomes of the pages whose path
    ends in that number, and count once a host.  Where no rule fits, a page is blocked if the lower bound
    of its host's bad share exceeds ``most_bad``.  A null url has an empty host and path, and is judged like any other.
    """
    split = pages.select("page_id", host(F.col("url")).alias("host"), path(F.col("url")).alias("path"))
    rule, said = matching_rule(F.col("host"), F.col("path"), rules)
    judged = split.select("*", rule.alias("rule"), said.alias("said"))
    outcomes = split.select("host", F.lit(None).cast("boolean").alias("bad")).distinct()
    if labels is not None:
        shown = split.select("host", document(F.col("path")).alias("doc_id")).distinct()
        outcomes = outcomes.unionByName(shown.join(labels, "doc_id").select("host", "bad"))
    known = reputation(outcomes)
    return join_small(judged, known, "host").select(
        "page_id", "host", "path", "rule",
        F.coalesce("said", F.when(F.col("bad_rate_low") > most_bad, "block").otherwise("allow")).alias("verdict"), "bad_rate")
