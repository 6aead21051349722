"""URL filtering by host-suffix and path-prefix rules.

Each URL is expanded into the expressions that a rule could have (a suffix of
its host followed by a prefix of its path).  Expressions and rules meet by
equality on a short hash prefix; the full digests then confirm the match, and
the longest matching rule decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from closebook.llm.texts import ascii_lower
from closebook.sources.scratch import materialize

# Hexadecimal digits of the digest that the join compares.
SHORT = 8

HOST_AND_PATH = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host_of(url: str) -> Column:
    """After the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    return ascii_lower(F.coalesce(F.regexp_extract(url, HOST_AND_PATH, 1), F.lit("")))


def path_of(url: str) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, HOST_AND_PATH, 2), F.lit(""))


def url_verdicts(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """Verdict of each page's URL: page_id, host, path, rule, verdict.

    ``rules`` has host, path (beginning and ending with ``/``) and verdict.  A
    rule fits its host and all subdomains if the URL's path starts with the
    rule's.  The longest fitting rule wins; of equally long ones that with the
    longer host, and of two verdicts on one rule ``block``.  ``rule`` is NULL
    and ``default`` decides where none fits, as for a NULL url, one without
    ``://`` and one with an empty path.  One row per input row; other columns
    are ignored.
    """
    rule = F.concat("host", "path")
    listed = rules.select(rule.alias("rule"), F.length("host").alias("host_length"),
                          (F.size(F.split("host", r"\."))).alias("labels"),
                          (F.length("path") - F.length(F.replace("path", F.lit("/")))).alias("depth"), "verdict")
    if not rules.filter("path not like '/%' or path not like '%/'").isEmpty():
        raise ValueError("the path of a rule must begin and end with /")
    deepest = listed.agg(F.max("labels"), F.max("depth")).first()

    judged = pages.select("page_id", host_of("url").alias("host"), path_of("url").alias("path"))
    urls = judged.select("host", "path").distinct()
    hosts = _up_to(F.size(F.split("host", r"\.")), deepest[0], lambda k: F.call_function(
        "substring_index", F.col("host"), F.lit("."), -k))
    slashes = F.length("path") - F.length(F.replace("path", F.lit("/")))
    paths = _up_to(slashes, deepest[1], lambda k: F.concat(
        F.call_function("substring_index", F.col("path"), F.lit("/"), k), F.lit("/")))
    expressions = (urls.select("host", "path", F.explode(paths).alias("prefix"), hosts.alias("hosts"))
                   .select("host", "path", "prefix", F.explode("hosts").alias("suffix"))
                   .select("host", "path", F.sha2(F.concat("suffix", "prefix"), 256).alias("digest")))

    known = listed.select("rule", "host_length", "verdict", F.sha2("rule", 256).alias("rule_digest"))
    fitting = expressions.withColumn("short", F.left("digest", F.lit(SHORT))).join(
        known.withColumn("short", F.left("rule_digest", F.lit(SHORT))), "short").filter("digest = rule_digest")
    rank = F.struct(F.length("rule"), "host_length", F.col("verdict") == "block")
    best = materialize(fitting.groupBy("host", "path").agg(F.max_by(F.struct("rule", "verdict"), rank).alias("best")))
    return judged.join(best.hint("merge"), ["host", "path"], "left").select(
        "page_id", "host", "path", F.col("best.rule").alias("rule"),
        F.coalesce("best.verdict", F.lit(default)).alias("verdict"))


def _up_to(number: Column, most: int | None, make) -> Column:
    """``make(k)`` for k from 1 to ``number``, but no further than any rule goes."""
    steps = F.least(number, F.lit(most or 0))
    return F.when(steps > 0, F.transform(F.sequence(F.lit(1), F.greatest(steps, F.lit(1))), make))
