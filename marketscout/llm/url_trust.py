"""URL filter: listed rules first, then trust and distrust that spread over links between hosts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketscout.llm.text import ascii_lower, checkpointed

#: A rule: host with path prefix, such as ``example.com/en/``, and ``allow`` or ``block``.
Rule = tuple[str, str]

_LINK = r"""(?i)\b(?:href|src)\s*=\s*["']?((?:[a-z][a-z0-9+.-]*:)?//[^"'\s>]+)"""


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case."""
    return ascii_lower(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))


def url_path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: list[Rule]) -> tuple[Column, Column]:
    """The longest rule that fits, and its verdict; null without one.

    A rule fits its host and all subdomains if the path starts with the rule's.
    """
    name, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for rule, outcome in sorted(rules, key=lambda r: (len(r[0]), r[0])):
        domain, slash, rest = rule.partition("/")
        fits = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(slash + rest)
        name, verdict = F.when(fits, rule).otherwise(name), F.when(fits, outcome).otherwise(verdict)
    return name, verdict


def host_links(pages: DataFrame) -> DataFrame:
    """``a``, ``b`` and the number ``n`` of links from host to other host in the column ``html``."""
    found = pages.select(
        F.col("host").alias("a"), F.explode(F.regexp_extract_all("html", F.lit(_LINK), F.lit(1))).alias("link")
    )
    # A link without a scheme takes the page's; only its host matters here.
    target = url_host(F.regexp_replace("link", "^//", "http://"))
    links = found.select("a", target.alias("b")).where("a != '' and b != '' and a != b")
    return links.groupBy("a", "b").agg(F.count(F.lit(1)).alias("n"))


def spread_trust(
    seeds: DataFrame, links: DataFrame, damping: float = 0.85, tolerance: float = 1e-4
) -> DataFrame:
    """Personalised PageRank: ``trust`` runs along links, ``distrust`` against them.

    ``seeds`` has ``host``, ``trusted`` and ``blocked`` weights.  Repeats until
    no score changes by more than ``tolerance`` times the largest seed, which
    damping guarantees.  ``own_distrust`` is the part of ``distrust`` that the
    host's own seed gives.
    """
    out = links.groupBy("a").agg(F.sum("n").alias("total"))
    into = links.groupBy("b").agg(F.sum("n").alias("total"))
    share = (F.col("n") / F.col("total")).alias("share")
    flows = checkpointed(
        links.join(out, "a").select(F.col("a").alias("host"), F.col("b").alias("to"), F.lit(1).alias("forward"), share)
        .unionByName(links.join(into, "b").select(
            F.col("b").alias("host"), F.col("a").alias("to"), F.lit(0).alias("forward"), share
        ))
    )
    hosts = seeds.unionByName(flows.select(
        "host", F.lit(0.0).alias("trusted"), F.lit(0.0).alias("blocked")
    )).groupBy("host").agg(F.max("trusted").alias("trusted"), F.max("blocked").alias("blocked"))
    scores = checkpointed(hosts.select(
        "*", (F.col("trusted") * (1 - damping)).alias("trust"), (F.col("blocked") * (1 - damping)).alias("distrust")
    ))
    change = damping
    while change > tolerance and not flows.isEmpty():
        arrived = flows.join(scores, "host").groupBy(F.col("to").alias("host")).agg(
            F.sum(F.col("share") * F.col("forward") * F.col("trust")).alias("trust_in"),
            F.sum(F.col("share") * (1 - F.col("forward")) * F.col("distrust")).alias("distrust_in"),
        )
        scores = checkpointed(scores.join(arrived, "host", "left").select(
            "host", "trusted", "blocked",
            *(
                (F.col(seed) * (1 - damping) + F.coalesce(f"{score}_in", F.lit(0.0)) * damping).alias(score)
                for seed, score in (("trusted", "trust"), ("blocked", "distrust"))
            ),
        ))
        change *= damping
    return scores.select("host", "trust", "distrust", (F.col("blocked") * (1 - damping)).alias("own_distrust"))


def judge_urls(pages: DataFrame, rules: list[Rule], id_column: str = "page_id", margin: float = 1.0) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` for each row of ``url`` and ``html``.

    Pages without a rule go by their host.  Hosts seed trust and distrust
    with the shares of their pages that rules allow and block; links pass it on.
    A host is blocked if its distrust exceeds ``margin`` times its trust, so
    hosts that nothing speaks against are allowed.  Blocked pages speak against
    the other pages of their own host only if they are most of it.  Null urls and those without ``://``
    have empty host and path and are allowed.
    """
    judged = pages.select(
        F.col(id_column).alias("page_id"), url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"), "html"
    )
    rule, outcome = matching_rule(F.col("host"), F.col("path"), rules)
    judged = judged.withColumn("rule", rule).withColumn("ruled", outcome)
    part = {v: F.avg(F.when(F.col("ruled") == v, 1.0).otherwise(0.0)) for v in ("allow", "block")}
    seeds = judged.where("host != ''").groupBy("host").agg(part["allow"].alias("trusted"), part["block"].alias("blocked"))
    seeds = checkpointed(seeds)
    scores = spread_trust(seeds, checkpointed(host_links(judged)))
    few = seeds.where("blocked <= 0.5").select("host", F.lit(True).alias("few"))
    against = F.col("distrust") - F.when(F.col("few"), F.col("own_distrust")).otherwise(0.0)
    blocked = scores.join(few, "host", "left").where(against > margin * F.col("trust")).select("host", F.lit("block").alias("spread"))
    return judged.drop("html").join(blocked, "host", "left").select(
        "page_id", "host", "path", "rule", F.coalesce("ruled", "spread", F.lit("allow")).alias("verdict")
    )
