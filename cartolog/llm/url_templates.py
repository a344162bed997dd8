"""Judge page addresses by host rules and by a tree of path templates.

A rule ``<host>/<path>`` decides for its host, all subdomains and all paths
that start with its path; the longest fitting rule wins.  Addresses without a
rule are judged by templates, learned from the addresses that have one:

1. Segments with digits become wildcards.  The tree of each host is built from
   the top, one branching of paths at a time, until every branch holds one path
   only; segments that few pages of their branch have become wildcards too.
2. Every branch counts how many of the pages below it the rules block and allow.
   The share of blocked ones is smoothed towards that of the same template on
   all hosts.
3. A branch whose share does not differ from its parent's by more than chance is
   merged with it.  One without labels has the share of the same template
   elsewhere, or is merged where that has none either.
4. A page's template is its deepest branch that is not merged.  It is rejected
   when its share reaches the threshold.

Defined results: a null address, or one without ``://``, has an empty host and
path.  Where nothing is labelled, everything is allowed.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartolog.operators.joins import skew_split_join
from cartolog.session import stored

#: A segment with a smaller share of its parent's pages is a wildcard.
LEAST_SHARE = 0.01
#: Labelled pages that the smoothing adds at the rate of the same template elsewhere.
WEIGHT = 5.0
THRESHOLD = 0.5

_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host_of(url: Column) -> Column:
    """Between the first ``://`` and the path, A-Z lower-cased; empty if there is none."""
    return F.translate(F.coalesce(F.regexp_extract(url, _URL, 1), F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """From the host to the query, fragment or end."""
    return F.coalesce(F.regexp_extract(url, _URL, 2), F.lit(""))


def rule_for(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest fitting rule and its verdict, null where none fits."""
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for text, decision in sorted(rules, key=lambda r: len(r[0])):
        domain, _, start = text.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith("/" + start)
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, decision).otherwise(verdict)
    return rule, verdict


def _share(blocked: Column, labelled: Column, prior: Column) -> Column:
    return (blocked + WEIGHT * prior) / (labelled + WEIGHT)


_COUNTS = ("n", "labelled", "blocked")


def _equal_start(a: Column, b: Column) -> Column:
    """How many leading elements two arrays share."""
    differs = F.transform(F.arrays_zip(a.alias("a"), b.alias("b")), lambda p: ~p["a"].eqNullSafe(p["b"]))
    first = F.array_position(differs, True)
    return F.when(first == 0, F.size(differs)).otherwise(first - 1).cast("int")


def _judge_branches(branches: DataFrame) -> DataFrame:
    """Add each branch's own share and, unless it is merged with its parent, its template and share as the ones to use.

    ``branches`` has its host, template and counts, and the parent's
    ``above_labelled``, ``above_share``, ``used_template`` and ``used_share``.
    """
    shapes = branches.groupBy("template").agg(F.sum("labelled").alias("all_labelled"), F.sum("blocked").alias("all_blocked"))
    joined = skew_split_join(branches, shapes, "template")
    share = _share(F.col("blocked"), F.col("labelled"), _share(F.col("all_blocked"), F.col("all_labelled"), F.lit(0.0)))
    known = F.greatest("labelled", F.lit(1))
    chance = 2 * F.sqrt(F.col("above_share") * (1 - F.col("above_share")) / known)
    alike = F.when(F.col("labelled") > 0, F.abs(F.col("blocked") / known - F.col("above_share")) <= chance).otherwise(F.col("all_labelled") == 0)
    merged = F.coalesce(F.col("above_labelled") > 0, F.lit(False)) & alike
    own = {"share": share, "used_template": F.when(merged, F.col("used_template")).otherwise(F.col("template")), "used_share": F.when(merged, F.col("used_share")).otherwise(share)}
    return joined.withColumns(own).drop("all_labelled", "all_blocked", "above_labelled", "above_share")


def judge_templates(pages: DataFrame) -> DataFrame:
    """(leaf, template, rejected) for each distinct path in ``pages`` (host, parts, verdict)."""
    paths = stored(
        pages.groupBy("host", "parts").agg(F.count(F.lit(1)).alias("n"), F.count("verdict").alias("labelled"), F.count_if(F.col("verdict") == "block").alias("blocked"))
        .withColumn("leaf", _leaf(F.col("host"), F.col("parts"))), "paths"
    )
    sums = [F.sum(c).alias(c) for c in _COUNTS]
    shape = [F.count(F.lit(1)).alias("paths"), F.min("rest").alias("least"), F.max("rest").alias("most")]
    nothing = [F.lit(None).cast("double").alias(c) for c in ("above_labelled", "above_share", "used_share")]
    active = paths.select("leaf", "host", *_COUNTS, F.col("parts").alias("rest"), F.col("host").alias("branch"))
    roots = active.groupBy("branch", "host").agg(*sums, *shape).select("*", F.lit("").alias("template"), F.lit("").alias("used_template"), *nothing)
    branches, found = stored(_judge_branches(roots), "branches"), []
    while True:
        # Each path learns about its branch, and skips what all paths of the branch have in common.
        details = branches.select("branch", "paths", "template", "used_template", "used_share", F.col("n").alias("above_n"), F.col("labelled").alias("above_labelled"),
                                  F.col("share").alias("above_share"), _equal_start(F.col("least"), F.col("most")).alias("shared"))
        placed = stored(skew_split_join(active, details, "branch").withColumns({
            "template": F.concat("template", _joined(F.slice("rest", F.lit(1), F.col("shared")))), "rest": F.slice("rest", F.col("shared") + 1, F.size("rest")),
        }), "placed")
        ends = (F.col("paths") == 1) | (F.size("rest") == 0)
        found.append(placed.where(ends).select("leaf", F.col("used_template").alias("template"), (F.col("used_share") >= THRESHOLD).alias("rejected")))
        onward = placed.where(~ends).withColumn("segment", _branch("branch", "template", F.get("rest", F.lit(0))))
        if onward.isEmpty():
            return reduce(DataFrame.unionByName, found)
        common = onward.groupBy("segment").agg(F.sum("n").alias("own"), F.first("above_n").alias("all")).select("segment", (F.col("own") >= LEAST_SHARE * F.col("all")).alias("common"))
        part = F.when(F.col("common"), F.get("rest", F.lit(0))).otherwise("*")
        active = stored(skew_split_join(onward, common, "segment").withColumns({
            "branch": _branch("branch", "template", part), "template": F.concat("template", F.lit("/"), part), "rest": F.slice("rest", F.lit(2), F.size("rest")),
        }).drop("segment", "common", "shared", "paths", "above_n"), "active")
        above = ("template", "used_template", "used_share", "above_labelled", "above_share")
        children = active.groupBy("branch", "host").agg(*sums, *shape, *(F.first(c).alias(c) for c in above))
        branches, active = stored(_judge_branches(children), "branches"), active.drop(*above)


def _joined(parts: Column) -> Column:
    return F.array_join(F.transform(parts, lambda p: F.concat(F.lit("/"), p)), "")


def _branch(above: str, template: str, part: Column) -> Column:
    """A short name for a branch: a digest of its place in the tree."""
    return F.sha2(F.concat_ws("/", above, template, part).cast("binary"), 256)


def _leaf(host: Column, parts: Column) -> Column:
    return F.concat(host, F.lit("/"), F.concat_ws("/", parts))


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]], id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """One row per page: (id, host, path, rule, verdict, template)."""
    url = F.col(url_col)
    split = pages.select(F.col(id_col), host_of(url).alias("host"), path_of(url).alias("path"))
    rule, verdict = rule_for(F.col("host"), F.col("path"), rules)
    general = F.transform(F.filter(F.split("path", "/"), lambda s: s != ""), lambda s: F.when(s.rlike("[0-9]"), "*").otherwise(s))
    judged = split.withColumns({"rule": rule, "verdict": verdict, "parts": general})
    templates = stored(judge_templates(judged), "judged")
    joined = skew_split_join(judged.withColumn("leaf", _leaf(F.col("host"), F.col("parts"))), templates, "leaf", "left")
    return joined.select(id_col, "host", "path", "rule", F.coalesce("verdict", F.when(F.col("rejected"), "block").otherwise("allow")).alias("verdict"), "template")
