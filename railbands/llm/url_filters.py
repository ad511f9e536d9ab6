"""URL verdicts from host and path rules, and from the link graph where no rule fits.

Hosts whose pages the rules allow are trusted seeds, hosts whose pages they block are distrusted seeds.  Trust
spreads along links by personalised PageRank.  Distrust spreads against them: it is the chance that a reader who
keeps following links from a host comes to a blocked page.  So it depends on where a host's own links lead, not
on how many others link to the same bad host.  A host is blocked when its distrust reaches a threshold and exceeds
its trust.
"""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railbands.llm.batches import stored
from railbands.session import ensure_checkpoint_dir
from railbands.sources.tables import read_table

# (verdict, host, beginning of the path); a rule holds for its host and all subdomains, the longest one wins.
RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)
DAMPING = 0.85
DISTRUST = 0.5  # a host whose pages are all blocked by rules has a distrust of 1 from that alone
STEPS_BETWEEN_CHECKS = 4
MOST_STEPS = 40
SETTLED = 1e-3

ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
ABSOLUTE_LINK = r"(?i)<a\s[^>]*?href\s*=\s*[\"']?(?:https?:)?//([^/?#\s\"'>]+)"


def lower_ascii(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of an address; both are empty for NULL and for text without ``://``."""
    text = F.coalesce(url, F.lit(""))
    return lower_ascii(F.regexp_extract(text, ADDRESS, 1)), F.regexp_extract(text, ADDRESS, 2)


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]] = RULES) -> tuple[Column, Column]:
    """The longest rule that fits, written as host and path, and its verdict; both NULL if none fits."""
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for action, domain, start in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == domain) | F.endswith(host, F.lit("." + domain))) & F.startswith(path, F.lit(start))
        rule, verdict = F.when(fits, domain + start).otherwise(rule), F.when(fits, action).otherwise(verdict)
    return rule, verdict


def host_links(pages: DataFrame) -> DataFrame:
    """``(source, target, weight)``: how many links lead from one host to another, from ``pages(host, html)``."""
    links = pages.select("host", F.explode(F.regexp_extract_all("html", F.lit(ABSOLUTE_LINK), 1)).alias("target"))
    return (links.select(F.col("host").alias("source"), lower_ascii(F.col("target")).alias("target"))
            .where("source <> target").groupBy("source", "target").agg(F.count("*").alias("weight")))


def spread_scores(seeds: DataFrame, links: DataFrame, damping: float = DAMPING) -> DataFrame:
    """``(host, trust, distrust)`` from ``seeds(host, trust, distrust)`` and ``links(source, target, weight)``.

    Trust is the seed's own plus the damped trust of the hosts that link to it, each shared out over its links.
    Distrust is the seed's own and, for the rest up to 1, the damped mean over the host's links of the distrust
    they lead to.  Steps are repeated until no score moves; the graph and the scores stay tables throughout.
    """
    ensure_checkpoint_dir(seeds.sparkSession)
    total = links.groupBy("source").agg(F.sum("weight").alias("total"))
    known = seeds.select(F.col("host").alias("source"), F.col("distrust").alias("blocked"))
    shares = links.join(total, "source").join(known, "source", "left").select(
        "source", "target", (damping * F.col("weight") / F.col("total")).alias("share"), F.coalesce("blocked", F.lit(0.0)).alias("blocked"))
    ways = (shares.select(F.lit("trust").alias("kind"), F.col("source").alias("host"), "target", "share")
            .unionByName(shares.select(F.lit("distrust").alias("kind"), F.col("target").alias("host"), F.col("source").alias("target"),
                                       (F.col("share") * (1 - F.col("blocked"))).alias("share"))).checkpoint())
    own = (seeds.select(F.lit("trust").alias("kind"), "host", F.col("trust").alias("score"))
           .unionByName(seeds.select(F.lit("distrust").alias("kind"), "host", F.col("distrust").alias("score")))
           .where("score > 0").checkpoint())
    scores, mass = own, None
    for step in range(1, MOST_STEPS + 1):
        moved = ways.join(scores, ["kind", "host"]).select("kind", F.col("target").alias("host"), (F.col("share") * F.col("score")).alias("score"))
        scores = moved.unionByName(own).groupBy("kind", "host").agg(F.sum("score").alias("score"))
        if step % STEPS_BETWEEN_CHECKS == 0:
            scores = scores.checkpoint()
            now = scores.agg(F.sum("score")).first()[0] or 0.0
            # From the seeds alone, every score only grows, so a settled sum means settled scores.
            if mass is not None and now - mass <= SETTLED * now or now == 0:
                break
            mass = now
    pick = lambda kind: F.sum(F.when(F.col("kind") == kind, F.col("score")).otherwise(0.0)).alias(kind)
    return scores.groupBy("host").agg(pick("trust"), pick("distrust"))


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str, str]] = RULES, id_col: str = "page_id", url_col: str = "url",
               html_col: str = "html", distrust: float = DISTRUST) -> DataFrame:
    """``(page_id, host, path, rule, verdict)`` for every page.

    The longest fitting rule decides; without one the link graph does, and hosts that it does not reach are
    allowed.  NULL addresses have an empty host and path; a NULL html has no links; repeated rows are judged
    alike and stay; NULL ids stay; other columns are ignored; an empty table gives no rows.
    """
    host, path = host_and_path(F.col(url_col).cast("string"))
    placed = pages.select(F.col(id_col).cast("bigint").alias("page_id"), host.alias("host"), path.alias("path"),
                          F.col(html_col).cast("string").alias("html"))
    rule, verdict = matching_rule(F.col("host"), F.col("path"), rules)
    judged = placed.drop("html").withColumns({"rule": rule, "verdict": verdict})
    share = lambda name: F.avg(F.coalesce(F.col("verdict") == name, F.lit(False)).cast("double"))
    seeds = judged.where("host <> ''").groupBy("host").agg(share("allow").alias("trust"), share("block").alias("distrust"))
    scores = spread_scores(seeds, host_links(placed.select("host", "html").where("host <> ''")))
    bad = scores.where((F.col("distrust") >= distrust) & (F.col("distrust") > F.col("trust"))).select("host", F.lit("block").alias("by_links"))
    # Stored, so that Spark can split a host that very many pages share.
    bad = stored(bad, "blocked-hosts")
    return judged.join(bad, "host", "left").select(
        "page_id", "host", "path", "rule", F.coalesce("verdict", "by_links", F.lit("allow")).alias("verdict"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict on the address of every page, and the rule behind it where one fits."""
    return judge_urls(read_table(spark, data_dir, "pages"))
