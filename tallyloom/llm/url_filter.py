"""Allow or block URLs using host and path rules, scaling to any number of URLs and rules.

With its labels reversed, a host is a prefix of all its subdomains, so ``match_prefix_rules`` can
treat both the host and the path of a rule as intervals. The first sweep finds the rule hosts that
match a URL, and the second finds the longest matching path rule for each. Stack depth therefore
depends only on how deeply rules are nested, not on the number of rules per host.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    explode_outer,
    length,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    reverse,
    split,
    struct,
    translate,
)

from tallyloom.functions.arrays import last
from tallyloom.llm.prefix_sweep import match_prefix_rules
from tallyloom.session import materialize

ALLOW, BLOCK = "allow", "block"
HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Assign a verdict to each of ``pages`` (page_id, url) using ``rules`` (host, path, verdict).

    Returns (page_id, host, path, rule, verdict). The host runs from the URL's first ``://`` to the
    next ``/``, ``?`` or ``#`` and is ASCII-lowercased. The path runs from there to ``?`` or ``#``.
    A rule matches URLs on its host or any subdomain whose path starts with the rule's path. The
    longest match (host plus path) wins; ties go to the longer host, then to 'block'. If no rule
    matches, ``rule`` is null and the verdict is ``default``.

    A URL that is null or lacks ``://`` has an empty host and path. All rows are returned, including
    those with null or duplicate ids. Rules with a null host or verdict are ignored, and a null rule
    path is treated as empty.
    """
    host, path = (
        coalesce(regexp_extract("url", HOST_AND_PATH_PATTERN, group), lit(""))
        for group in (1, 2)
    )
    # Row ids, stable once materialized, let even identical rows be distributed across tasks.
    row_id = monotonically_increasing_id().alias("number")
    urls = pages.select(
        row_id, "page_id", _ascii_lower(host).alias("host"), path.alias("path")
    )
    urls = urls.select(
        _reverse_host(col("host")).alias("key"), struct("*").alias("row")
    )
    rules = materialize(_normalize_rules(rules))

    host_rules = rules.select(
        col("host_key").alias("key"), col("host_key").alias("rule")
    ).distinct()
    host_matches = match_prefix_rules(materialize(urls), host_rules).select(
        "row", explode_outer("stack").alias("host_key")
    )
    # Pages with no matching host get a key that matches no rule.
    probes = host_matches.select(
        _host_path_key(coalesce("host_key", lit("")), col("row.path")).alias("key"),
        "row",
    )
    path_rules = rules.select(
        _host_path_key(col("host_key"), col("path")).alias("key"), "rule"
    )
    return (
        match_prefix_rules(materialize(probes), path_rules)
        .select("row.*", last("stack").alias("fitting"))
        .groupBy("number", "page_id", "host", "path")
        .agg(F.max("fitting").alias("best"))
        .select(
            "page_id",
            "host",
            "path",
            col("best.text").alias("rule"),
            coalesce("best.verdict", lit(default)).alias("verdict"),
        )
    )


def _normalize_rules(rules: DataFrame) -> DataFrame:
    """Return distinct rules as (host_key, path, rule); a greater ``rule`` takes precedence."""
    rule_text = concat("host", "path")
    rule = struct(
        length(rule_text).alias("length"),
        length("host").alias("host_length"),
        "verdict",
        rule_text.alias("text"),
    )
    return (
        rules.dropna(subset=["host", "verdict"])
        .groupBy(
            _ascii_lower(col("host")).alias("host"),
            coalesce("path", lit("")).alias("path"),
        )
        .agg(F.max("verdict").alias("verdict"))
        .select(
            _reverse_host(col("host")).alias("host_key"), "path", rule.alias("rule")
        )
    )


def _ascii_lower(text: Column) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)


def _reverse_host(host: Column) -> Column:
    """Reverse a host's labels, e.g. ``www.example.net`` becomes ``net.example.www.``."""
    return concat(array_join(reverse(split(host, r"\.")), "."), lit("."))


def _host_path_key(host_key: Column, path: Column) -> Column:
    return concat(host_key, lit("#"), path)
