"""Judge page addresses by rules and, beyond them, by the purity of their path templates."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from citygrid.session import materialize

# A rule covers a host and its subdomains, and paths that start with its own.
RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}
# A segment stays literal when it has this many pages and this share of its branch's.
MIN_PAGES = 10
MIN_SHARE = 0.02
# Judged pages that a prior counts for.
PRIOR_PAGES = 5.0
# Two branches differ when their blocked shares are this many standard errors apart.
DIFFERENT = 1.96
BLOCKED_SHARE = 0.5


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of an address; both empty without ``://`` or for null."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, pattern, k), F.lit("")) for k in (1, 2))
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def matching_rule(host: Column, path: Column, rules: dict[str, str] = RULES) -> Column:
    """The longest rule that fits, or null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        domain, slash, start = rule.partition("/")
        fits = ((host == domain) | F.endswith(host, F.lit("." + domain))) & F.startswith(path, F.lit(slash + start))
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def _frequent(paths: DataFrame, branch: list[str], flag: str) -> DataFrame:
    """The segments that hold enough pages of their branch, marked by a true column ``flag``."""
    counts = paths.groupBy(*branch, "segment").agg(F.sum("pages").alias("n"))
    totals = counts.groupBy(*branch).agg(F.sum("n").alias("total"))
    enough = (F.col("n") >= MIN_PAGES) & (F.col("n") >= MIN_SHARE * F.col("total"))
    return counts.join(totals, branch).filter(enough).select(*branch, "segment", F.lit(True).alias(flag))


def grow_templates(paths: DataFrame) -> DataFrame:
    """Add ``template`` to ``host, path, pages``: the path with variable segments as ``*``.

    The tree of each host grows from the root, one level of all hosts at a time. Among the values
    that follow a branch, those with enough pages stay literal, on this host or over all hosts with
    the same branch, and all others share one wildcard branch. It grows to the last level that
    ``MIN_PAGES`` pages reach, since no deeper value can stay literal; later rounds read only the
    paths that go on.
    """
    growing = materialize(paths.withColumn("segments", F.split("path", "/")).withColumn("template", F.lit("")))
    lengths = growing.groupBy(F.size("segments").alias("length")).agg(F.sum("pages").alias("pages")).collect()
    done, level = [], 1
    while sum(r["pages"] for r in lengths if r["length"] > level) >= MIN_PAGES:
        done.append(growing.filter(F.size("segments") <= level))
        growing = growing.filter(F.size("segments") > level).withColumn("segment", F.get("segments", F.lit(level)))
        literal = F.col("own") | F.col("shared") | (F.col("segment") == "")
        growing = materialize(
            growing.join(_frequent(growing, ["host", "template"], "own"), ["host", "template", "segment"], "left")
            .join(_frequent(growing, ["template"], "shared"), ["template", "segment"], "left")
            .withColumn("template", F.concat("template", F.lit("/"), F.when(literal, F.col("segment")).otherwise("*")))
            .drop("segment", "own", "shared"))
        level += 1
    rest = F.transform(F.slice("segments", level + 1, F.size("segments")),
                       lambda segment: F.when(segment == "", "/").otherwise("/*"))
    grown = growing.withColumn("template", F.concat("template", F.array_join(rest, "")))
    for part in done:
        grown = grown.unionByName(part)
    return grown.drop("segments")


def judge_templates(templates: DataFrame) -> DataFrame:
    """``host, template, evidence, blocked_share, rejected`` from ``host, template, allowed, blocked``.

    ``evidence`` counts the labelled pages of the template on all hosts; without any it is never
    rejected. The share of blocked pages on a host is smoothed towards the template's share on all
    hosts, and that towards the share of all templates. A host's labelled templates that differ in
    their last literal segment only are siblings: in order of their shares, those that do not
    differ significantly from the one before are merged and judged together.
    """
    labelled = F.col("allowed") + F.col("blocked")
    overall = templates.agg((F.sum("blocked") / F.nullif(F.sum(labelled), F.lit(0))).alias("p")).first()["p"] or 0.0
    everywhere = templates.groupBy("template").agg(
        F.sum(labelled).alias("evidence"),
        ((F.sum("blocked") + PRIOR_PAGES * overall) / (F.sum(labelled) + PRIOR_PAGES)).alias("prior"))
    shaped = (templates.join(everywhere, "template").withColumn("n", labelled + PRIOR_PAGES)
              .withColumn("bad", F.col("blocked") + PRIOR_PAGES * F.col("prior")).withColumn("share", F.col("bad") / F.col("n"))
              .withColumn("shape", F.when(labelled > 0, F.regexp_replace("template", r"/[^/*]+((?:/\**)*)$", "/?$1"))
                          .otherwise(F.concat(F.lit("alone"), "template"))))
    siblings = Window.partitionBy("host", "shape").orderBy("share", "template")
    before, weight = F.lag("share").over(siblings), F.lag("n").over(siblings)
    mean = (F.col("share") * F.col("n") + before * weight) / (F.col("n") + weight)
    error = F.sqrt(mean * (1 - mean) * (1 / F.col("n") + 1 / weight))
    merged = (shaped.withColumn("new", F.coalesce((F.col("share") - before > DIFFERENT * error).cast("int"), F.lit(0)))
              .withColumn("branch", F.sum("new").over(siblings)))
    branch = Window.partitionBy("host", "shape", "branch")
    return (merged.withColumn("blocked_share", F.sum("bad").over(branch) / F.sum("n").over(branch))
            .select("host", "template", "evidence", "blocked_share",
                    ((F.col("blocked_share") >= BLOCKED_SHARE) & (F.col("evidence") > 0)).alias("rejected")))


def judge_urls(pages: DataFrame, rules: dict[str, str] = RULES) -> DataFrame:
    """``page_id, host, path, rule, verdict, template, evidence, blocked_share`` for every page.

    Where a rule fits, it decides. The pages that rules decide are the labelled sample: a page
    without a rule is blocked when the template of its path is rejected (see
    :func:`judge_templates`). Null or malformed addresses have an empty host and path, and are
    judged like those of any other host.
    """
    host, path = host_and_path(F.col("url").cast("string"))
    parsed = (pages.select(F.col("page_id").cast("long"), host.alias("host"), path.alias("path"))
              .withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules)))
    verdict = F.lit(None).cast("string")
    for rule, decision in rules.items():
        verdict = F.when(F.col("rule") == rule, decision).otherwise(verdict)
    parsed = parsed.withColumn("verdict", verdict)
    paths = grow_templates(parsed.groupBy("host", "path").agg(
        F.count("*").alias("pages"), F.count_if(F.col("verdict") == "allow").alias("allowed"),
        F.count_if(F.col("verdict") == "block").alias("blocked")))
    templates = paths.groupBy("host", "template").agg(F.sum("allowed").alias("allowed"), F.sum("blocked").alias("blocked"))
    judged = paths.select("host", "path", "template").join(judge_templates(templates), ["host", "template"])
    return (parsed.join(judged, ["host", "path"])
            .select("page_id", "host", "path", "rule",
                    F.coalesce("verdict", F.when(F.col("rejected"), "block").otherwise("allow")).alias("verdict"),
                    "template", "evidence", "blocked_share"))


def run_judge_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Which page addresses should a crawl keep?"""
    return judge_urls(spark.read.parquet(f"{folder}/pages.parquet"))
