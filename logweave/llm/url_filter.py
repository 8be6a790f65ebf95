"""URL filtering by rules and by a tree of path templates.

Addresses of one host mostly follow a few templates, such as ``/news/*``.  Path
segments that vary from page to page become wildcards, sibling branches whose pages are judged
alike are merged, and a template is rejected when most of its labelled pages
are bad, by a share that is smoothed for small numbers.  Pages that a rule decides serve as the labels; their verdicts carry
over to addresses of the same template that no rule covers.  What is known of
other hosts doesn't count, and a template without labels is allowed.

Everything is a DataFrame expression.  Counts are combined per host and
template before any join, so one host may hold most of the pages.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
ALLOW, BLOCK = "allow", "block"

CHANCE = 1.96  # standard errors that a difference between shares may have by chance
# A template is rejected when this share of its labelled pages is bad, counting two
# further good and two further bad pages that smooth small numbers: four pages suffice
# if all are bad.
IMPURE, SMOOTHING = 0.75, 2


@dataclass(frozen=True)
class Rule:
    """A verdict on a host, its subdomains, and the paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __str__(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith("." + self.host)) & path.startswith(self.path)


def url_host(url: Column) -> Column:
    """The host in lower case; empty for a null url and one without ``://``."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, CAPITALS, SMALL), F.lit(""))


def url_path(url: Column) -> Column:
    """The path without query and fragment; empty where there is no host part."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def path_shape(path: Column) -> Column:
    """A path's segments, a page name with a digit as ``*``.  The page of a named
    folder itself, as in ``/news/``, has an empty name."""
    segments = F.filter(F.split(path, "/"), lambda s: s != "")
    name = F.get(segments, F.size(segments) - 1)
    folder = F.slice(segments, 1, F.greatest(F.size(segments) - 1, F.lit(0)))
    return (
        F.when(name.rlike("[0-9]"), F.concat(folder, F.array(F.lit("*"))))
        .when(path.endswith("/") & name.isNotNull(), F.concat(segments, F.array(F.lit(""))))
        .otherwise(segments)
    )


def judge_templates(shapes: DataFrame) -> DataFrame:
    """``host, shape, template, bad_share, rejected`` for rows of ``host, shape,
    pages, labelled, bad``, each pair of host and shape occurring once."""
    # Segments vary where most pages have one of their own.  Only numbered folders
    # can vary: a rule on a named one tells nothing of its neighbours.
    last_at = F.size("shape") - 1
    placed = shapes.withColumn("name", F.get("shape", last_at)).withColumn("folder", F.slice("shape", 1, F.greatest(last_at, F.lit(0))))
    general = F.transform("folder", lambda segment: F.when(segment.rlike("[0-9]"), "*").otherwise(segment))
    folders = placed.groupBy("host", "folder").agg(F.sum("pages").alias("pages")).withColumn("general", general)
    numbered = folders.groupBy("host", "general").agg((2 * F.count("*") > F.sum("pages")).alias("varied"))
    places = folders.join(numbered, ["host", "general"]).select("host", "folder", F.when(F.col("varied"), F.col("general")).otherwise(F.col("folder")).alias("place"))
    placed = placed.join(places, ["host", "folder"])

    names = placed.where(F.col("name").isNotNull()).groupBy("host", "place", "name").agg(F.sum("pages").alias("pages"))
    own_names = F.sum(F.when(F.col("name").startswith("*"), F.col("pages")).otherwise(1))
    varied = names.groupBy("host", "place").agg((2 * own_names > F.sum("pages")).alias("varied"))
    name = F.when(F.col("name").isNull(), F.array().cast("array<string>")).otherwise(F.array(F.when(F.col("varied"), "*").otherwise(F.col("name"))))
    tree = placed.join(varied, ["host", "place"], "left").select("host", "shape", "labelled", "bad", F.concat("place", name).alias("template"))

    # A branch is compared with its siblings: the templates that differ from it
    # in the last segment that is no wildcard.
    last = F.array_max(F.transform("template", lambda segment, i: F.when(~segment.startswith("*"), i).otherwise(-1)))
    parent = F.transform("template", lambda segment, i: F.when(i == last, "*").otherwise(segment))
    leaves = tree.groupBy("host", "template").agg(F.sum("labelled").alias("labelled"), F.sum("bad").alias("bad")).withColumn("parent", parent)
    parents = leaves.groupBy("host", "parent").agg(F.sum("labelled").alias("all_labelled"), F.sum("bad").alias("all_bad"))
    own, others = F.col("labelled"), F.col("all_labelled") - F.col("labelled")
    # Without labels on either side a distance is null, and the branches stay apart.
    share = F.try_divide("all_bad", "all_labelled")
    distance = F.abs(F.try_divide(F.col("bad"), own) - F.try_divide(F.col("all_bad") - F.col("bad"), others))
    error = F.sqrt(share * (1 - share) * (F.try_divide(F.lit(1), own) + F.try_divide(F.lit(1), others)))
    similar = F.coalesce(distance <= CHANCE * error, F.lit(False))
    merged = leaves.join(parents, ["host", "parent"]).withColumn("similar", similar).drop("all_labelled", "all_bad")
    merged = merged.withColumn("merged", F.when(F.col("similar"), F.col("parent")).otherwise(F.col("template")))
    # A template that is named like a merged one but isn't part of it stays apart.
    purity = merged.groupBy("host", "merged", "similar").agg(F.sum("labelled").alias("all_labelled"), F.sum("bad").alias("all_bad"))

    # Merged branches add to the evidence against a template whose own labels
    # are mostly bad; they never outvote its own.
    smoothed = (F.col("all_bad") + SMOOTHING) / (F.col("all_labelled") + 2 * SMOOTHING)
    judged = merged.join(purity, ["host", "merged", "similar"]).select(
        "host", "template", "merged", F.try_divide("all_bad", "all_labelled").alias("bad_share"),
        ((2 * F.col("bad") > F.col("labelled")) & (smoothed >= IMPURE)).alias("rejected"),
    )
    return tree.select("host", "shape", "template").join(judged, ["host", "template"]).select("host", "shape", F.col("merged").alias("template"), "bad_share", "rejected")


def judge_urls(pages: DataFrame, rules: list[Rule], id_column: str = "page_id", url: str = "url") -> DataFrame:
    """One row per page: its id, ``host``, ``path``, the longest ``rule`` that
    fits it or null, ``verdict``, ``template`` and the template's ``bad_share``,
    which is null without labelled pages.

    ``rules`` is a short list kept by hand.  A page without a rule is blocked
    when the smoothed share of bad pages among its template's labelled ones is
    three quarters or more.  Null and malformed urls
    have an empty host and path; they form a template of their own, without
    labels.  Repeated rows are judged each; other columns are ignored.
    """
    located = pages.select(F.col(id_column), url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path"))
    longest_first = sorted(rules, key=lambda rule: (-len(str(rule)), str(rule)))
    fitting = [(rule, rule.fits(F.col("host"), F.col("path"))) for rule in longest_first]
    pick = lambda value: F.coalesce(*(F.when(fits, F.lit(value(rule))) for rule, fits in fitting), F.lit(None).cast("string"))
    located = located.select("*", pick(str).alias("rule"), pick(lambda rule: rule.verdict).alias("ruled"), path_shape(F.col("path")).alias("shape"))

    shapes = located.groupBy("host", "shape").agg(
        F.count("*").alias("pages"), F.count("ruled").alias("labelled"), F.count_if(F.col("ruled") == BLOCK).alias("bad")
    )
    learned = F.when(F.col("rejected"), BLOCK).otherwise(ALLOW)
    return located.join(judge_templates(shapes), ["host", "shape"], "left").select(
        id_column, "host", "path", "rule", F.coalesce("ruled", learned).alias("verdict"), F.array_join("template", "/").alias("template"), "bad_share"
    )
