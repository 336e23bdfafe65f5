"""URL filtering by fixed rules and by the reputation of a page's host.

A host's reputation is the share of good pages among its labelled ones, shrunk by an
empirical-Bayes chain of beta-binomial priors: a host leans on its registered domain, the
domain on its suffix and the suffix on all pages, the more so the fewer labels it has and the
more alike the groups of its level are.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.staging import stored

#: A host is blocked if its share of good pages is below this even at the upper bound.
GOOD_SHARE = 0.5
#: Standard deviations from the posterior mean to its bound (95 % on one side).
BOUND = 1.645


#: Suffixes of two labels under which sites are registered, by country. Callers that judge hosts
#: of other registries pass the rules of the whole public suffix list instead.
SUFFIXES = tuple(
    f"{second}.{country}"
    for country, seconds in {
        "ar": "com edu gob net org", "au": "asn com edu gov id net org", "br": "com edu gov net org", "cn": "ac com edu gov net org",
        "co": "com edu gov net org", "hk": "com edu gov net org", "id": "ac co go or sch web", "il": "ac co gov net org",
        "in": "ac co edu gov net org", "jp": "ac ad co ed go gr lg ne or", "ke": "ac co go or", "kr": "ac co go ne or re",
        "mx": "com edu gob net org", "my": "com edu gov net org", "ng": "com edu gov net org", "nz": "ac co govt net org school",
        "pe": "com edu gob net org", "ph": "com edu gov net org", "pk": "com edu gov net org", "sg": "com edu gov net org",
        "th": "ac co go in or", "tr": "com edu gov net org", "tw": "com edu gov net org", "ua": "com edu gov net org",
        "uk": "ac co gov ltd me net nhs org plc police", "vn": "com edu gov net org", "za": "ac co gov net org",
    }.items()
    for second in seconds.split()
)


class Rule(NamedTuple):
    """Allow or block a host, its subdomains and the paths that start with ``path``."""

    verdict: str
    host: str
    path: str


RULES = (
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    whole = F.coalesce(url, F.lit(""))
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(F.regexp_extract(whole, pattern, 1), letters, letters.lower()), F.regexp_extract(whole, pattern, 2)


def matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """``rule`` and ``verdict`` of the longest rule that fits (of equals, the longer host), or nulls."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: (len(r.host + r.path), len(r.host))):
        fits = ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def registered_domain(host: Column, suffixes: Sequence[str] = SUFFIXES) -> tuple[Column, Column]:
    """Registered domain of a host, and the public suffix that it has one label more than.

    ``suffixes`` are rules as the public suffix list writes them: ``co.uk``, ``*.ck`` for any
    label before ``ck``, ``!www.ck`` for an exception from that. The longest that fits counts;
    without one the suffix is the last label. User names, ports and closing dots do not count.
    An IP address is its own domain, and all addresses share the suffix ``address``.
    """
    host = F.regexp_replace(host, r"^.*@|\.*(:[0-9]*)?$", "")
    address = host.rlike(r"^[0-9]+(\.[0-9]+){3}$|^\[")
    suffix = F.substring_index(host, ".", -1)
    for n in sorted({rule.count(".") + 1 for rule in suffixes} - {1}):
        own = [rule for rule in suffixes if rule.count(".") + 1 == n]
        end, parent = F.substring_index(host, ".", -n), F.substring_index(host, ".", 1 - n)
        fits = end.isin([rule for rule in own if rule[0] not in "*!"])
        if any(rule[0] == "*" for rule in own):
            other = ~end.isin([rule[1:] for rule in own if rule[0] == "!"])
            fits = fits | (parent.isin([rule[2:] for rule in own if rule[0] == "*"]) & other)
        suffix = F.when(fits, end).otherwise(suffix)
    labels = F.size(F.split(suffix, r"\.")) + 1
    domain = F.call_function("substring_index", host, F.lit("."), -labels)
    return F.when(address, host).otherwise(domain), F.when(address, "address").otherwise(suffix)


def _strength(groups: DataFrame) -> float:
    """How many labels the prior of a level is worth, from how far its groups' shares spread.

    Compares the groups' squared deviations from their ``prior`` with those of equal groups.
    """
    spread = F.pow(F.col("good") - F.col("labels") * F.col("prior"), 2) / (
        F.col("labels") * F.col("prior") * (1 - F.col("prior"))
    )
    row = groups.where("labels > 0").agg(F.sum(spread - 1), F.sum(F.col("labels") - 1)).first()
    alike = (row[0] or 0.0) / row[1] if row[1] else 0.0
    return 1 / min(max(alike, 1e-3), 0.5) - 1


def _together(groups: DataFrame, parent: str, *above: str) -> DataFrame:
    """Labels of each ``parent``, where a group counts for less the more labels it has.

    Labels of one group repeat each other as far as groups differ, so a large one does not
    speak for all others.
    """
    means = groups.groupBy(parent).agg(((F.sum("good") + 1) / (F.sum("labels") + 2)).alias("prior"))
    alike = 1 / (_strength(groups.join(means, parent)) + 1)
    part = 1 / (1 + F.greatest(F.col("labels") - 1, F.lit(0)) * alike)
    return groups.groupBy(parent, *above).agg(F.sum(F.col("labels") * part).alias("labels"), F.sum(F.col("good") * part).alias("good"))


def host_reputations(outcomes: DataFrame, suffixes: Sequence[str] = SUFFIXES) -> DataFrame:
    """Posterior ``share`` of good pages and its upper ``bound`` for every host.

    ``outcomes`` holds ``host`` and ``good`` (true, false or null for a page without a
    label). Hosts without labels get what their domain, suffix or all pages suggest; see
    ``registered_domain`` for ``suffixes``.
    """
    hosts = outcomes.groupBy("host").agg(
        F.count("good").alias("labels"), F.coalesce(F.sum(F.col("good").cast("long")), F.lit(0)).alias("good")
    )
    domain, suffix = registered_domain(F.col("host"), suffixes)
    hosts = stored(hosts.withColumn("domain", domain).withColumn("suffix", suffix), "hosts")
    domains = stored(_together(hosts, "domain", "suffix"), "domains")
    levels = {"host": hosts, "domain": domains, "suffix": stored(_together(domains, "suffix"), "suffixes")}
    total = hosts.agg(F.sum("good"), F.sum("labels")).first()
    above = ((total[0] or 0) + 1) / ((total[1] or 0) + 2)
    parents = None
    for level, parent in (("suffix", None), ("domain", "suffix"), ("host", "domain")):
        groups = levels[level]
        groups = groups.withColumn("prior", F.lit(above)) if parents is None else groups.join(parents, parent)
        strength = _strength(groups)
        share = (F.col("good") + strength * F.col("prior")) / (F.col("labels") + strength)
        groups = groups.withColumn("share", share).withColumn("weight", F.col("labels") + strength + 1)
        parents = stored(groups.select(level, F.col("share").alias("prior"), "weight"), "reputations")
        if level != "host":
            parents = parents.drop("weight")
    deviation = F.sqrt(F.col("prior") * (1 - F.col("prior")) / F.col("weight"))
    return parents.select("host", F.col("prior").alias("share"), (F.col("prior") + BOUND * deviation).alias("bound"))


def judge_pages(
    pages: DataFrame, labels: DataFrame, rules: Sequence[Rule] = RULES, suffixes: Sequence[str] = SUFFIXES
) -> DataFrame:
    """Verdict on the URL of every row of ``pages``: that of the longest rule, else of its host.

    ``labels`` holds ``page_id`` and ``good``; a page with several labels is good if all are.
    Returns ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` (allow or block) and the
    host's ``good_share`` and its upper bound. URLs that are null or lack ``://`` have an empty
    host, which is judged like any other. ``registered_domain`` explains ``suffixes``.
    """
    host, path = url_parts(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))
    marks = labels.where("page_id is not null").groupBy("page_id").agg(F.min("good").alias("good"))
    known = host_reputations(parts.join(marks, "page_id", "left").select("host", "good"), suffixes)
    found = matching_rule(F.col("host"), F.col("path"), rules)
    method = F.when(F.col("bound") < GOOD_SHARE, "block").otherwise("allow")
    return parts.withColumn("found", found).join(known, "host").select(
        "page_id", "host", "path", "found.rule", F.coalesce("found.verdict", method).alias("verdict"),
        F.col("share").alias("good_share"), F.col("bound").alias("good_share_bound"),
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdicts on all of ``pages``.

    A page shows the document whose number ends its path, and is good if that document's
    label says good and not toxic.
    """
    folder = folder.rstrip("/")
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url")
    good = (F.col("quality") == 1) & (F.col("toxic") == 0)
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", good.alias("good"))
    shown = F.regexp_extract(url_parts(F.col("url"))[1], r"/([0-9]{1,18})(\.[a-z]+)?/?$", 1)
    shown = pages.select("page_id", shown.try_cast("long").alias("doc_id"))
    return judge_pages(pages, shown.join(labels, "doc_id").select("page_id", "good"))
