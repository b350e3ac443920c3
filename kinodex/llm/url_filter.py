"""Judge URLs by given host rules and by rules mined from labelled URLs.

FP-growth finds combinations of URL tokens (host parts and path parts) that go
with a verdict. Combinations with enough support and confidence become rules. An
inverted index files each rule under one of its tokens, so a URL is only held
against rules that share a token with it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinodex.session import staged

HOST_RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)
VERDICTS = ("allow", "block")


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty for null or a text without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    host, path = (F.coalesce(F.regexp_extract(url, pattern, group), F.lit("")) for group in (1, 2))
    return F.translate(host, upper, upper.lower()), path


def url_tokens(host: Column, path: Column) -> Column:
    """Distinct host parts and path parts, numbers as ``#``, in order."""
    parts = lambda text, by, mark: F.transform(F.filter(F.split(text, by), lambda x: x != ""), lambda x: F.concat(F.lit(mark), x))
    return F.array_sort(F.array_distinct(F.concat(parts(host, r"\.", "host:"), parts(F.regexp_replace(path, r"[0-9]+", "#"), "/", "path:"))))


def fitting_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> Column:
    """The longest rule ``(length, rule, verdict)`` for this host or a parent domain, and the start of this path; else null."""
    fits = [
        F.when(
            ((host == domain) | host.endswith(f".{domain}")) & path.startswith(start),
            F.struct(F.lit(len(domain + start)).alias("length"), F.lit(domain + start).alias("rule"), F.lit(verdict).alias("verdict")),
        )
        for verdict, domain, start in rules
    ]
    return F.array_max(F.array(*fits)) if fits else F.lit(None).cast("struct<length:int,rule:string,verdict:string>")


def inseparable_tokens(labelled: DataFrame, support: float) -> DataFrame:
    """``(token, tokens)``: for each set of tokens that occur in the same URLs only, one of them and the whole set.

    Tokens rarer than ``support`` are in no rule and left out, so there are at most as many
    rows as a URL has tokens, divided by the support. Tokens count as occurring in the same
    URLs if these are as many and add up to the same hash.
    """
    seen = labelled.select(F.explode("tokens").alias("token"), F.xxhash64("tokens", "verdict").cast("decimal(20,0)").alias("url"))
    counted = seen.groupBy("token").agg(F.count("*").alias("n"), F.sum("url").alias("urls"))
    frequent = counted.where(F.col("n") >= support * labelled.count())
    return frequent.groupBy("n", "urls").agg(F.array_sort(F.collect_list("token")).alias("tokens")).select(F.get("tokens", F.lit(0)).alias("token"), "tokens")


def mine_rules(labelled: DataFrame, support: float = 0.01, confidence: float = 0.9) -> DataFrame:
    """``(groups, verdict, confidence, support)`` from ``labelled (tokens, verdict)``.

    A rule fits URLs with at least one token of each of its ``groups``. It stands for
    all combinations of such tokens: they occur in the same labelled URLs. At least
    ``support`` of the labelled URLs hold them and the rule's verdict, and at least
    ``confidence`` of those that hold them have that verdict. Each group is mined as
    one item, so long paths that always come whole don't multiply the combinations.
    Without labelled URLs there are no rules.
    """
    groups = staged(inseparable_tokens(labelled, support), "tokens")
    items = groups.agg(F.collect_list("token").alias("items"))
    baskets = labelled.join(F.broadcast(items)).select(
        F.concat(F.array_intersect("tokens", "items"), F.array(F.concat(F.lit("verdict:"), "verdict"))).alias("items")
    )
    rules = FPGrowth(itemsCol="items", minSupport=support, minConfidence=confidence).fit(baskets).associationRules
    verdict = F.get("consequent", F.lit(0))
    found = staged(
        rules.where(verdict.startswith("verdict:")).select(
            F.array_sort("antecedent").alias("items"), F.substring_index(verdict, ":", -1).alias("verdict"), "confidence", "support"
        ),
        "mined",
    )
    whole = found.select("*", F.explode("items").alias("token")).join(groups, "token")
    return whole.groupBy("items", "verdict", "confidence", "support").agg(F.collect_list("tokens").alias("groups")).drop("items")


def mined_verdicts(token_sets: DataFrame, rules: DataFrame) -> DataFrame:
    """``(tokens, mined)`` for the distinct ``tokens`` that some rule fits, by the surest rule.

    Ties go to more support, then more tokens, then the tokens and verdict in order.
    """
    index = rules.select(F.explode(F.get("groups", F.lit(0))).alias("token"), "groups", "verdict", "confidence", "support")
    held = F.array_sort(F.array_intersect("tokens", F.flatten("groups")))
    return (
        token_sets.select("tokens", F.explode("tokens").alias("token"))
        .join(index, "token")
        .where(F.forall("groups", lambda group: F.arrays_overlap(group, "tokens")))
        .groupBy("tokens")
        .agg(F.max(F.struct("confidence", "support", F.size(held).alias("count"), held.alias("held"), "verdict")).alias("best"))
        .select("tokens", F.col("best.verdict").alias("mined"))
    )


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str, str]] = HOST_RULES, labelled: DataFrame | None = None) -> DataFrame:
    """``(page_id, host, path, rule, verdict, tokens)`` for every row of ``pages (page_id, url)``.

    A given rule decides if one fits. Other URLs get the verdict of the mined rules,
    and ``allow`` if none fits. Rules are mined from ``labelled (url, verdict)``;
    without it, the URLs that given rules decide serve as labels. A null URL, or one
    without ``://``, has no host, path or tokens and is allowed. Repeated rows are
    judged alike.
    """
    host, path = url_parts(F.col("url"))
    parsed = staged(
        pages.select("page_id", host.alias("host"), path.alias("path"))
        .withColumns({"fit": fitting_rule(F.col("host"), F.col("path"), rules), "tokens": url_tokens(F.col("host"), F.col("path"))})
        .select("page_id", "host", "path", F.col("fit.rule").alias("rule"), F.col("fit.verdict").alias("given"), "tokens"),
        "urls",
    )
    if labelled is None:
        known = parsed.where("given is not null").select("tokens", F.col("given").alias("verdict"))
    else:
        known = labelled.where(F.col("verdict").isin(*VERDICTS)).select(url_tokens(*url_parts(F.col("url"))).alias("tokens"), "verdict")
    mined = staged(mine_rules(known), "rules")
    verdicts = staged(mined_verdicts(parsed.where("given is null").select("tokens").distinct(), mined), "verdicts")
    return parsed.join(verdicts, "tokens", "left").select(
        "page_id", "host", "path", "rule", F.coalesce("given", "mined", F.lit("allow")).alias("verdict"), "tokens"
    )


def judged_pages(spark, source_dir: str) -> DataFrame:
    """A verdict for the URL of every page."""
    return judge_urls(spark.read.parquet(f"{source_dir}/pages.parquet").select("page_id", "url"))
