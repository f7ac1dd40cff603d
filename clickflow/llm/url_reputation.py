"""URL filter: fixed rules first, then the reputation of the host.

Pages already fetched are labelled good or bad by a plain check of their
content.  A host's share of good pages is shrunk towards that of its
registered domain, the domain's towards its public suffix, and the suffix's
towards the whole crawl, through beta-binomial priors whose strengths are
estimated from the data.  A page without a rule is allowed if the lower bound
of its host's posterior is high enough.

Nulls and odd rows: a null URL, or one without ``://``, has an empty host and
path and shares the reputation of that empty host; pages without content are
bad outcomes; repeated rows count each; an empty table gives no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.llm.tables import stored
from clickflow.sources.tables import read_table

RULES = (
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
)
#: Suffixes of two labels under which names are registered.
TWO_LABEL_SUFFIXES = ("co.uk", "org.uk", "ac.uk", "com.au", "co.jp", "com.br", "co.nz", "co.za")
LEVELS = ("suffix", "domain", "host")
LEAST_GOOD = 0.5
BOUND_DEVIATIONS = 1.645


def with_host_and_path(pages: DataFrame) -> DataFrame:
    """Add the lower-cased host and the path of ``url``."""
    at = F.instr("url", "://")
    rest = F.when(at > 0, F.expr("substring(url, instr(url, '://') + 3)")).otherwise(F.lit(""))
    rest = F.coalesce(rest, F.lit(""))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    return pages.withColumns(
        {
            "host": F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"),
            "path": F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1),
        }
    )


def rule_for(rules: tuple[tuple[str, str], ...]) -> Column:
    """The longest rule that fits the page, as (verdict, rule), or null."""
    fits = []
    for verdict, rule in sorted(rules, key=lambda r: -len(r[1])):
        host, slash, path = rule.partition("/")
        on_host = (F.col("host") == host) | F.endswith("host", F.lit(f".{host}"))
        fits.append(
            F.when(
                on_host & F.startswith("path", F.lit(slash + path)),
                F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule")),
            )
        )
    return F.coalesce(*fits)


def good_content(html: Column) -> Column:
    """Whether a fetched page is readable: it has paragraphs of text, and
    fewer than one in a hundred characters is part of a run of symbols."""
    junk = F.octet_length(F.regexp_replace(html, r"[^%*&$#]+|(?<![%*&$#])[%*&$#]{1,2}(?![%*&$#])", ""))
    return F.coalesce(
        F.regexp_like(html, F.lit(r"(?i)<p[\s>]")) & (junk * 100 < F.octet_length(html)), F.lit(False)
    )


def _strength(groups: DataFrame, mean: str) -> float:
    """Prior strength of a level by moments: how much less the groups' shares
    spread around their parents' than single pages would."""
    share = F.col("good") / F.col("n")
    r = groups.agg(
        F.count("*").alias("g"), F.sum("n").alias("n"), F.sum(F.col("n") * F.col("n")).alias("nn"),
        F.sum(F.col("n") * F.pow(share - F.col(mean), 2)).alias("between"),
        (F.sum(F.col("n") * F.col(mean) * (1 - F.col(mean))) / F.sum("n")).alias("pq"),
    ).first()
    if not r["g"] or not r["pq"]:
        return 1.0
    freedom = r["n"] - r["nn"] / r["n"] - (r["g"] - 1)
    alike = (r["between"] / r["pq"] - (r["g"] - 1)) / freedom if freedom > 0 else 0.5
    alike = min(max(alike, 1e-4), 0.5)
    return 1 / alike - 1


def host_reputation(outcomes: DataFrame) -> DataFrame:
    """Posterior of each host from ``outcomes (host, good)``: good pages, all
    pages, posterior mean and lower bound."""
    labels = F.split("host", r"\.")
    tail = F.array_join(F.slice(labels, F.greatest(F.size(labels) - 1, F.lit(1)), F.lit(2)), ".")
    parts = F.when(tail.isin(*TWO_LABEL_SUFFIXES), 2).otherwise(1)

    def last(n: Column) -> Column:
        return F.array_join(F.slice(labels, F.greatest(F.size(labels) - n + 1, F.lit(1)), n), ".")

    hosts = outcomes.groupBy("host").agg(
        F.sum(F.col("good").cast("double")).alias("good"), F.count("*").cast("double").alias("n")
    )
    hosts = stored(
        hosts.withColumns({"suffix": last(parts), "domain": last(parts + 1)}), "host_outcomes"
    )
    total = hosts.agg(F.sum("good") / F.sum("n")).first()[0]
    above = None
    for depth, level in enumerate(LEVELS):
        names = list(LEVELS[: depth + 1])
        groups = hosts.groupBy(*names).agg(F.sum("good").alias("good"), F.sum("n").alias("n"))
        if above is None:
            groups = groups.withColumn("parent", F.lit(total))
        else:
            groups = groups.join(above, names[:-1])
        strength = F.lit(_strength(groups, "parent"))
        weight = F.col("n") + strength
        mean = (F.col("good") + strength * F.col("parent")) / weight
        groups = groups.withColumns({"mean": mean, "weight": weight})
        above = groups.select(*names, F.col("mean").alias("parent"))
    spread = F.sqrt(F.col("mean") * (1 - F.col("mean")) / (F.col("weight") + 1))
    return stored(
        groups.select(
            F.col("host").alias("of_host"), F.col("n").cast("long").alias("host_pages"),
            F.col("mean").alias("reputation"),
            (F.col("mean") - BOUND_DEVIATIONS * spread).alias("reputation_bound"),
        ),
        "host_reputation",
    )


def judge(pages: DataFrame, outcomes: DataFrame, rules: tuple[tuple[str, str], ...] = RULES) -> DataFrame:
    """Add host, path, rule, verdict and the host's reputation to ``pages``;
    a host without outcomes is blocked unless a rule allows it.  Columns of
    ``pages`` under the names of added ones are replaced."""
    added = ("host", "path", "fit", "rule", "verdict", "of_host", "host_pages", "reputation", "reputation_bound")
    reputation = host_reputation(outcomes)
    judged = with_host_and_path(pages.drop(*added)).withColumn("fit", rule_for(rules))
    judged = judged.join(reputation, judged["host"] == reputation["of_host"], "left").drop("of_host")
    earned = F.when(F.col("reputation_bound") >= LEAST_GOOD, F.lit("allow")).otherwise(F.lit("block"))
    return judged.withColumns(
        {"rule": F.col("fit")["rule"], "verdict": F.coalesce(F.col("fit")["verdict"], earned)}
    ).drop("fit")


def judge_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict on every page of the crawl, by rule or by host reputation."""
    pages = read_table(spark, tables_dir, "pages")
    outcomes = with_host_and_path(pages).select("host", good_content(F.col("html")).alias("good"))
    return judge(pages.select("page_id", "url"), outcomes).select(
        "page_id", "host", "path", "rule", "verdict", "host_pages", "reputation", "reputation_bound"
    )
