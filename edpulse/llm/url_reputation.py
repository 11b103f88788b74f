"""URL filtering by explicit rules and by the reputation of hosts.

A host's share of bad pages is estimated by empirical Bayes: outcomes are counted per
host, registered domain and public suffix, and each level's beta-binomial prior is centred
on the level above it.  Hosts with few labelled pages therefore lean on their domain, and
domains on their suffix.  A host is blocked only if even the lower bound of its posterior is
too high.  Everything is DataFrame code; pages are counted in each task before the shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edpulse.llm.frames import checkpointed

# Public suffixes of more than one label, under which domains are registered.
LONG_SUFFIXES = ("ac.uk", "co.jp", "co.nz", "co.uk", "co.za", "com.au", "com.br", "com.mx", "gov.uk", "org.uk")


@dataclass(frozen=True)
class UrlRule:
    """Allow or block a host, its subdomains and the paths that start with the rule's path."""

    host_path: str
    allow: bool


RULES = (
    UrlRule("net/", allow=False),
    UrlRule("example.net/en/", allow=True),
    UrlRule("example.com/de/", allow=False),
    UrlRule("org/fr/", allow=True),
)


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?``, ``#`` or the end, A-Z in lower case; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: tuple[UrlRule, ...] = RULES) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``allow``; null if none does."""
    chosen = F.lit(None).cast("struct<rule:string,allow:boolean>")
    for rule in sorted(rules, key=lambda r: len(r.host_path)):
        rule_host, _, rest = rule.host_path.partition("/")
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith("/" + rest)
        chosen = F.when(fits, F.struct(F.lit(rule.host_path).alias("rule"), F.lit(rule.allow).alias("allow"))).otherwise(chosen)
    return chosen


def public_suffix(host: Column, long_suffixes: tuple[str, ...] = LONG_SUFFIXES) -> Column:
    """The part of a host under which domains are registered: its last label, or a listed longer suffix."""
    two = F.substring_index(host, ".", -2)
    return F.when(two.isin(*long_suffixes), two).otherwise(F.substring_index(host, ".", -1))


def registered_domain(host: Column, long_suffixes: tuple[str, ...] = LONG_SUFFIXES) -> Column:
    """The public suffix and the label before it."""
    two = F.substring_index(host, ".", -2)
    return F.when(two.isin(*long_suffixes), F.substring_index(host, ".", -3)).otherwise(two)


def _strength(groups: DataFrame) -> float:
    """Prior strength by the method of moments, in pseudo-pages.

    ``groups`` has ``n`` pages, ``bad`` of them, and the prior mean ``m``.  Spread beyond a
    binomial's measures how much groups differ: much spread gives a weak prior.
    """
    noise = F.col("m") * (1 - F.col("m"))
    row = groups.agg(
        F.sum(F.pow(F.col("bad") - F.col("n") * F.col("m"), 2) - F.col("n") * noise).alias("extra"),
        F.sum(F.col("n") * (F.col("n") - 1) * noise).alias("scale")).first()
    correlation = min(max((row["extra"] or 0.0) / (row["scale"] or 1.0), 1e-3), 0.999)
    return 1 / correlation - 1


def host_reputation(outcomes: DataFrame, host_col: str = "host", bad_col: str = "bad", deviations: float = 1.64) -> DataFrame:
    """Posterior share of bad pages for each host: ``host, n, bad, mean, low, high``.

    ``outcomes`` has one row per page; rows without a label (null) give a host no evidence,
    but the host is still rated from its domain and suffix.  ``low`` and ``high`` lie
    ``deviations`` posterior standard deviations from the mean.  Null hosts count as the
    empty host; an empty table gives an empty result.
    """
    host = F.coalesce(F.col(host_col), F.lit(""))
    bad = F.col(bad_col).cast("int")
    hosts = checkpointed(
        outcomes.groupBy(host.alias("host")).agg(F.count(bad).alias("n"), F.coalesce(F.sum(bad), F.lit(0)).alias("bad"))
        .withColumns({"domain": registered_domain(F.col("host")), "suffix": public_suffix(F.col("host"))}))
    total = hosts.agg(F.sum("n").alias("n"), F.sum("bad").alias("bad")).first()
    overall = ((total["bad"] or 0) + 0.5) / ((total["n"] or 0) + 1)

    def shrunk(groups: DataFrame, *keep: str) -> DataFrame:
        strength = _strength(groups)
        return groups.select(*keep, ((F.col("bad") + strength * F.col("m")) / (F.col("n") + strength)).alias("prior"))

    counts = (F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    suffixes = shrunk(hosts.groupBy("suffix").agg(*counts).withColumn("m", F.lit(overall)), "suffix")
    domains = checkpointed(shrunk(
        hosts.groupBy("domain", "suffix").agg(*counts).join(suffixes, "suffix").withColumnRenamed("prior", "m"), "domain"))
    rated = checkpointed(hosts.join(domains, "domain").withColumnRenamed("prior", "m"))
    strength = _strength(rated)
    a = F.col("bad") + strength * F.col("m")
    weight = F.col("n") + strength
    mean = a / weight
    spread = deviations * F.sqrt(mean * (1 - mean) / (weight + 1))
    return rated.select("host", "n", "bad", mean.alias("mean"),
                        F.greatest(mean - spread, F.lit(0.0)).alias("low"), F.least(mean + spread, F.lit(1.0)).alias("high"))


def judge_urls(pages: DataFrame, outcomes: DataFrame, id_col: str = "page_id", url_col: str = "url",
               rules: tuple[UrlRule, ...] = RULES, limit: float = 0.5, deviations: float = 1.64) -> DataFrame:
    """A verdict for every page: the longest fitting rule's, else the reputation's.

    ``outcomes`` holds labelled pages (``host``, ``bad``).  Without a rule, a page is blocked
    if the lower posterior bound of its host's bad share exceeds ``limit``; hosts without
    outcomes are allowed.  Null urls have an empty host and path.  Repeated rows are all
    returned; other columns of ``pages`` are not.
    """
    reputation = checkpointed(host_reputation(outcomes, deviations=deviations)
                              .select("host", "low", F.col("mean").alias("bad_share")))
    judged = (pages.select(F.col(id_col), url_host(F.col(url_col)).alias("host"), url_path(F.col(url_col)).alias("path"))
              .join(reputation, "host", "left"))
    rule = matching_rule(F.col("host"), F.col("path"), rules)
    allow = F.coalesce(rule["allow"], F.col("low") <= limit, F.lit(True))
    return judged.select(id_col, "host", "path", rule["rule"].alias("rule"),
                         F.when(allow, "allow").otherwise("block").alias("verdict"), "bad_share")


def page_outcomes(pages: DataFrame, url_col: str = "url", html_col: str = "html", max_symbols: float = 0.2) -> DataFrame:
    """Label pages by their own content: bad if the visible text has over ``max_symbols`` marks a word.

    Pages without visible words have no label (null).
    """
    seen = F.regexp_replace(F.col(html_col), r"(?is)<(script|style|nav)\b.*?</\1>|<!--.*?-->|<[^>]*>", " ")
    seen = F.regexp_replace(seen, "&amp;", "&")
    return (pages.select(url_host(F.col(url_col)).alias("host"), seen.alias("seen"))
            .select("host", F.size(F.array_remove(F.split("seen", r"\s+"), "")).alias("words"),
                    F.length(F.regexp_replace("seen", r"[^#*$%&|]", "")).alias("marks"))
            .select("host", F.when(F.col("words") > 0, F.col("marks") > max_symbols * F.col("words")).alias("bad")))
