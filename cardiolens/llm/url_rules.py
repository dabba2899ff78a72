"""Allow and block rules for web addresses.

An address is expanded into expressions: every suffix of its host joined with
every directory prefix of its path. Expressions meet the rules through the
first digits of their digests; full digests, the rest of the rule's path and
the precedence of rules then decide.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardiolens.sources.tables import read_table

#: verdict, host, path
DEFAULT_RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)
DEFAULT_VERDICT = "allow"
PREFIX_DIGITS = 8


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def url_host(url: Column) -> Column:
    """What follows the first `://` up to `/`, `?`, `#` or the end, with A-Z lower-cased; empty without `://`."""
    return F.coalesce(_lower_ascii(F.regexp_extract(_after_scheme(url), r"\A[^/?#]*", 0)), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to `?`, `#` or the end; empty without `://`."""
    return F.coalesce(F.regexp_extract(_after_scheme(url), r"\A[^/?#]*([^?#]*)", 1), F.lit(""))


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url)))


def _directory(path: Column) -> Column:
    """The path up to its last slash."""
    return F.regexp_extract(path, r"(?s)\A.*/", 0)


def _expressions(host: Column, path: Column, labels: int, slashes: int) -> Column:
    """Host suffixes of up to `labels` labels, each with no path and with the path up to its first, second ... slash."""
    parts, steps = F.split(host, r"\."), F.split(path, "/")
    suffixes = F.transform(F.sequence(F.lit(1), F.least(F.size(parts), F.lit(labels))),
                           lambda n: F.array_join(F.slice(parts, -n, n), "."))
    deepest = F.least(F.size(steps) - 1, F.lit(slashes))
    prefixes = F.transform(F.sequence(F.lit(0), deepest),
                           lambda n: F.when(n == 0, "").otherwise(F.concat(F.array_join(F.slice(steps, 1, n), "/"), F.lit("/"))))
    return F.flatten(F.transform(suffixes, lambda suffix: F.transform(prefixes, lambda prefix: F.concat(suffix, prefix))))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = DEFAULT_VERDICT, id_col: str = "page_id",
               url_col: str = "url") -> DataFrame:
    """The verdict on every page's address.

    `rules` has `verdict`, `host` (lower case) and `path` (empty or starting with
    a slash). A rule fits its host and all subdomains when the address's path
    starts with its path. The longest fitting rule wins; of equally long ones the
    longer host, then `block`, then the first in text order. Returns the id,
    `host`, `path`, `rule` (host and path, null when none fits) and `verdict`
    (`default` when none fits, as for a null or malformed address). Rows are
    judged one by one; repeated rows stay.
    """
    known = rules.where("host is not null and path is not null and verdict is not null").select(
        F.col("host").alias("rule_host"), F.col("path").alias("rule_path"), F.col("verdict").alias("rule_verdict"))
    # No expression deeper than the deepest rule can match one.
    deepest = known.agg(F.max(F.size(F.split("rule_host", r"\."))).alias("labels"),
                        F.max(F.size(F.split("rule_path", "/")) - 1).alias("slashes")).first()
    digest = F.sha2(F.concat("rule_host", _directory(F.col("rule_path"))), 256)
    known = known.select("*", digest.alias("rule_digest"), F.left(digest, F.lit(PREFIX_DIGITS)).alias("prefix"))

    located = pages.select(F.col(id_col).alias("id"), url_host(F.col(url_col)).alias("host"), url_path(F.col(url_col)).alias("path"))
    addresses = located.select("host", "path").distinct()
    expanded = addresses.select("host", "path", F.explode(
        _expressions(F.col("host"), F.col("path"), deepest["labels"] or 1, deepest["slashes"] or 0)).alias("expression"))
    expanded = expanded.withColumn("digest", F.sha2("expression", 256))
    matched = (expanded.withColumn("prefix", F.left("digest", F.lit(PREFIX_DIGITS))).join(known, "prefix")
               .where((F.col("digest") == F.col("rule_digest")) & F.col("path").startswith(F.col("rule_path"))))
    rule = F.concat("rule_host", "rule_path")
    best = matched.groupBy("host", "path").agg(F.min(F.struct(
        -F.length(rule), -F.length("rule_host"), F.col("rule_verdict") != "block", rule.alias("rule"),
        F.col("rule_verdict").alias("verdict"))).alias("best"))
    return located.join(best, ["host", "path"], "left").select(
        F.col("id").alias(id_col), "host", "path", F.col("best.rule").alias("rule"),
        F.coalesce("best.verdict", F.lit(default)).alias("verdict"))


def pages_by_url_rules(spark: SparkSession, folder: str) -> DataFrame:
    """The default rules over the whole pages table."""
    values = ", ".join(f"('{verdict}', '{host}', '{path}')" for verdict, host, path in DEFAULT_RULES)
    return judge_urls(read_table(spark, folder, "pages"), spark.sql(f"SELECT * FROM VALUES {values} AS rules(verdict, host, path)"))
