"""URL verdicts from host rules and from the reputation of hosts.

A rule is a host and the start of a path; it fits the host and all its subdomains, and the longest rule that fits
decides. Other URLs are judged by their host's record. Labelled outcomes of pages are counted for each host,
registered domain (last two labels) and suffix (last label). The share of bad pages of a host is shrunk towards
that of its domain, this towards its suffix, and this towards the whole, by beta-binomial priors. The weight of
each prior is estimated from the spread of the shares around it. A host is blocked when even the lower bound of
its share of bad pages is above a limit.

Everything is DataFrame operations. Defined results: a null URL, or one without ``://``, has an empty host and path and fits
no rule. A host without outcomes has the expectation of its domain. Without any outcome, nothing is blocked. Repeated
pages are judged each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barometer.llm.columns import table

#: Rules in order of writing: verdict, and host and path in one text.
RULES = (
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
)
LEVELS = ("suffix", "domain", "host")


def with_host(pages: DataFrame, url: str = "url") -> DataFrame:
    """``pages`` with columns host (A-Z lower-cased) and path of ``url``."""
    part = lambda group: F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)([^?#]*)", group), F.lit(""))
    return pages.withColumns({"host": F.translate(part(1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"),
                              "path": part(2)})


def matching_rule(rules: tuple[tuple[str, str], ...] = RULES) -> Column:
    """The longest rule that fits columns host and path, as a struct of rule and verdict; else null. Meant for a few rules."""
    chosen = F.lit(None)
    for verdict, rule in sorted(rules, key=lambda entry: len(entry[1])):
        host, slash, start = rule.partition("/")
        fits = ((F.col("host") == host) | F.endswith("host", F.lit(f".{host}"))) & F.startswith("path", F.lit(slash + start))
        chosen = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(chosen)
    return chosen


def _share(bad: str, pages: str, expected: str, weight: float) -> Column:
    return (F.col(bad) + F.col(expected) * weight) / (F.col(pages) + weight)


def _prior_weight(groups: DataFrame, expected: str) -> float:
    """How many pages the expectation is worth, by the spread of the groups' shares around it (method of moments)."""
    share, mean = F.col("bad") / F.col("pages"), F.col(expected)
    row = groups.filter("pages > 0").agg(
        F.sum(F.col("pages") * (share - mean) ** 2).alias("spread"), F.sum(F.col("pages") * mean * (1 - mean)).alias("most"),
        F.count("*").alias("groups"), F.sum("pages").alias("pages")).first()
    if not row["most"] or row["pages"] <= row["groups"]:
        return 10.0
    chance = row["groups"] / row["pages"]
    kinship = (row["spread"] / row["most"] - chance) / (1 - chance)
    return min(1e4, max(1.0, 1 / kinship - 1)) if kinship > 0 else 1e4


def reputation(outcomes: DataFrame, deviations: float = 1.645) -> DataFrame:
    """For each ``host`` its expected share of bad pages and the lower bound of that share.

    ``outcomes`` has a row for each page: host, and bad as 1, 0 or null if unknown.
    """
    label = lambda count: F.substring_index("host", ".", -count)
    hosts = (outcomes.groupBy("host").agg(F.sum("bad").alias("bad"), F.count("bad").alias("pages"))
             .select("host", label(2).alias("domain"), label(1).alias("suffix"), F.coalesce("bad", F.lit(0)).alias("bad"), "pages"))
    total = hosts.agg(F.sum("bad").alias("bad"), F.sum("pages").alias("pages")).first()
    prior = (total["bad"] or 0) / total["pages"] if total["pages"] else 0.0
    above = None
    for place, level in enumerate(LEVELS):
        groups = hosts.groupBy(*LEVELS[: place + 1]).agg(F.sum("bad").alias("bad"), F.sum("pages").alias("pages"))
        groups = groups.withColumn("expected", F.lit(prior)) if above is None else groups.join(above, list(LEVELS[:place]))
        weight = _prior_weight(groups, "expected")
        share = _share("bad", "pages", "expected", weight)
        above = groups.select(*LEVELS[: place + 1], share.alias("expected"), (F.col("pages") + weight).alias("seen"))
        above = above if level == "host" else above.drop("seen")
    spread = F.sqrt(F.col("expected") * (1 - F.col("expected")) / (F.col("seen") + 1))
    return above.select("host", F.col("expected").alias("bad_share"), F.greatest(F.lit(0.0), F.col("expected") - deviations * spread).alias("bad_bound"))


def judged(pages: DataFrame, reputations: DataFrame, most: float = 0.5) -> DataFrame:
    """``pages`` (with host and path) plus rule, verdict, bad_share and bad_bound."""
    known = pages.withColumn("match", matching_rule()).join(reputations, "host", "left")
    return known.withColumns({
        "rule": F.col("match.rule"),
        "verdict": F.coalesce("match.verdict", F.when(F.col("bad_bound") > most, "block").otherwise("allow")),
    }).drop("match")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on every page's URL.

    A page's outcome is the label of the document whose number its path holds: bad if of low quality or toxic.
    """
    pages = with_host(table(spark, folder, "pages").select("page_id", "url"))
    labels = table(spark, folder, "labels").groupBy("doc_id").agg(
        F.max(((F.col("quality") == 0) | (F.col("toxic") == 1)).cast("int")).alias("bad"))
    number = F.regexp_extract("path", r"/([0-9]{1,18})(?:[/.]|\z)", 1)
    outcomes = pages.withColumn("number", number).selectExpr("host", "try_cast(nullif(number, '') as bigint) as doc_id")
    reputations = reputation(outcomes.join(labels, "doc_id", "left"))
    return judged(pages, reputations).select("page_id", "host", "path", "rule", "verdict", "bad_share", "bad_bound")
