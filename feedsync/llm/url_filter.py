"""URL verdicts: explicit rules first, then trust and distrust spread over the links between hosts."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedsync.session import cut

# Share of a host's score that comes over links; the rest comes from the seeds.
DAMPING = 0.85

# Passes of the propagation. What is left to spread after them is under DAMPING ** ROUNDS.
ROUNDS = 16

# A host is blocked when distrust makes up more than this share of its trust and distrust together.
BLOCK_SHARE = 0.6


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty without `://` or for null."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host = F.translate(F.regexp_extract(url, pattern, 1), string.ascii_uppercase, string.ascii_lowercase)
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(url, pattern, 2), F.lit(""))


def matching_rule(host: Column, path: Column, rules: list[str]) -> Column:
    """The longest rule (like `example.org/en/`) that fits a host or its subdomains and starts its path; else null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda rule: (len(rule), rule)):
        domain, slash, start = rule.partition("/")
        fits = ((host == domain) | F.endswith(host, F.lit("." + domain))) & F.startswith(path, F.lit(slash + start))
        found = F.when(fits, rule).otherwise(found)
    return found


def host_links(pages: DataFrame) -> DataFrame:
    """`source`, `target` and `weight` of the links between different hosts; `pages` has host and html.

    A page counts once for every host it links to. Each host is also linked
    with the domain it belongs to, both ways, so that what is known of one
    subdomain reaches the others.
    """
    target, _ = url_parts(F.regexp_replace("link", "^//", "http://"))
    linked = (pages.select("host", F.explode(F.array_distinct(F.regexp_extract_all("html", F.lit(r"""(?i)\shref\s*=\s*["']?((?:https?:)?//[^"'\s>]+)"""), F.lit(1)))).alias("link"))
              .select(F.col("host").alias("source"), target.alias("target"))
              .where("source <> '' and target <> '' and source <> target").groupBy("source", "target").agg(F.count("*").cast("double").alias("weight")))
    host = pages.select("host").union(linked.select("target")).distinct()
    # Two labels make the smallest domain: a top-level domain says nothing about its hosts.
    labels = F.split("host", r"\.")
    above = host.where(F.size(labels) > 2).select(F.explode(F.sequence(F.lit(1), F.size(labels) - 2)).alias("cut"), labels.alias("labels"))
    lower, upper = (F.array_join(F.slice("labels", skip, F.size("labels")), ".") for skip in (F.col("cut"), F.col("cut") + 1))
    family = above.select(lower.alias("source"), upper.alias("target")).distinct().withColumn("weight", F.lit(1.0))
    both = family.union(family.select("target", "source", "weight"))
    return linked.union(both).groupBy("source", "target").agg(F.sum("weight").alias("weight"))


def propagate(links: DataFrame, seeds: DataFrame) -> DataFrame:
    """Personalised PageRank: `host` and `score`, spread from the `seeds` (host, score) along `links`.

    Scores stay on the scale of the seeds, so that two results can be compared.
    What reaches a host without links of its own ends there. No seeds give no
    rows.
    """
    out = links.groupBy("source").agg(F.sum("weight").alias("total"))
    shares = cut(links.join(out, "source").select("source", "target", (DAMPING * F.col("weight") / F.col("total")).alias("share")))
    start = cut(seeds.select("host", ((1 - DAMPING) * F.col("score")).alias("score")))
    scores = start
    for step in range(1, ROUNDS + 1):
        spread = scores.join(shares, F.col("host") == F.col("source")).select(F.col("target").alias("host"), (F.col("score") * F.col("share")).alias("score"))
        scores = start.union(spread).groupBy("host").agg(F.sum("score").alias("score"))
        if step % 4 == 0:
            scores = cut(scores)
    return scores


def judge_urls(pages: DataFrame, allow: list[str], block: list[str], key: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """`key`, `host`, `path`, `rule` and `verdict` (allow or block) for every row of `pages`.

    The longest fitting rule decides. Pages that allow and block rules decide
    are the seeds: trust spreads from the hosts of allowed pages along links,
    distrust from the hosts of blocked pages against them, since a host answers
    for what it links to. A page without a rule is blocked where distrust of
    its host outweighs trust, and allowed where nothing is known. A null URL
    and one without `://` have an empty host and path and no rule. Other
    columns are ignored.
    """
    host, path = url_parts(F.col(url))
    pages = pages.select(F.col(key).alias("key"), host.alias("host"), path.alias("path"), F.col(html).alias("html"))
    pages = pages.withColumn("rule", matching_rule(F.col("host"), F.col("path"), allow + block))
    links = cut(host_links(pages))
    judged = cut(pages.where("host <> ''").groupBy("host").agg(
        F.count_if(F.col("rule").isin(allow)).alias("allowed"), F.count_if(F.col("rule").isin(block)).alias("blocked")))
    trust = propagate(links, judged.where("allowed > 0").select("host", F.col("allowed").alias("score")))
    against = links.select(F.col("target").alias("source"), F.col("source").alias("target"), "weight")
    distrust = propagate(against, judged.where("blocked > 0").select("host", F.col("blocked").alias("score")))
    hosts = (trust.withColumnRenamed("score", "trust").join(distrust.withColumnRenamed("score", "distrust"), "host", "full").na.fill(0.0)
             .select("host", (F.col("distrust") > BLOCK_SHARE * (F.col("trust") + F.col("distrust"))).alias("bad")))
    by_rule = F.when(F.col("rule").isin(allow), "allow").when(F.col("rule").isin(block), "block")
    return (pages.drop("html").join(hosts, "host", "left")
            .select(F.col("key").alias(key), "host", "path", "rule",
                    F.coalesce(by_rule, F.when(F.col("bad"), "block"), F.lit("allow")).alias("verdict")))
