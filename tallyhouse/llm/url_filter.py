"""Allow and block lists of any size for URLs, in built-in functions only.

With its labels reversed, a host starts with every domain that it belongs to: www.example.com
becomes ``com.example.www.``. One prefix join finds these domains among the rules. A second finds,
under each of them, the longest rule path with which the URL's path starts.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.prefix_join import join_all_prefixes, join_longest_prefix
from tallyhouse.operators.joins import lookup
from tallyhouse.workspace import materialize

ALLOW, BLOCK = "allow", "block"
RULE_SCHEMA = "verdict string, host string, path string"

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    *,
    default: str = ALLOW,
    url_column: str = "url",
    ranges: int | None = None,
) -> DataFrame:
    """Add the ``host`` and ``path`` of each URL, the ``rule`` that decides it and the ``verdict``.

    ``rules`` has a ``verdict``, a ``host`` and a ``path``. A rule fits its host and all subdomains,
    if the URL's path starts with its own. The longest rule wins, then the one with the longer host,
    then block. Without one, ``rule`` is null and the verdict is ``default``. An empty host fits any
    URL and a null path any path. Rules with a null host or an unknown verdict are ignored.

    The host lies between the first '://' and the next '/', '?' or '#', with A to Z in lower case.
    The path follows, up to '?' or '#'. Both are empty if the URL is null or has no '://'. Every row
    stays, repeated ones too, and columns that have the four names already are replaced.

    ``ranges`` is the number of sweeps side by side. By default it follows from the row count.
    """
    url = F.coalesce(F.col(url_column), F.lit(""))
    host, path = (
        F.regexp_extract(url, _HOST_AND_PATH_PATTERN, group) for group in (1, 2)
    )
    parsed = pages.withColumns({"host": _lowercase_host(host), "path": path}).drop(
        "rule", "verdict"
    )
    addresses = materialize(parsed.select("host", "path").distinct())
    decided = materialize(_match_rules(addresses, _normalize_rules(rules), ranges))
    judged = lookup(parsed, decided, ["host", "path"])
    return judged.withColumn("verdict", F.coalesce("verdict", F.lit(default)))


def _normalize_rules(rules: DataFrame) -> DataFrame:
    known = rules.where(F.col("host").isNotNull() & F.col("verdict").isin(ALLOW, BLOCK))
    host = _lowercase_host(F.col("host"))
    path = F.coalesce("path", F.lit(""))
    merged = known.groupBy(host.alias("host"), path.alias("path"))
    return materialize(merged.agg(F.max("verdict").alias("verdict")))


def _match_rules(
    addresses: DataFrame, rules: DataFrame, ranges: int | None
) -> DataFrame:
    """Give the winning ``rule`` and its ``verdict`` for each address that has one."""
    host = F.col("host")
    prefix = F.when(host == "", "").otherwise(_reverse_host(host))
    domains = rules.select(prefix.alias("prefix"), host.alias("entry")).distinct()
    most_labels = rules.agg(F.max(F.size(_split_host_labels(host)))).first()[0] or 0
    by_host = addresses.withColumn("key", _reverse_host(host))
    under_domains = materialize(
        join_all_prefixes(by_host, domains, most_labels + 1, ranges)
    )

    # Neither a URL's host nor its path has a question mark, so that keeps the two apart.
    by_path = under_domains.selectExpr(
        "host", "path", "concat(entry, '?', path) AS key"
    )
    ranked = rules.withColumn("rule", F.concat("host", "path")).selectExpr(
        "concat(host, '?', path) AS prefix",
        "struct(length(rule) AS size, length(host) AS host_size, rule, verdict) AS entry",
    )
    fitting = join_longest_prefix(by_path, ranked, ranges)
    winners = fitting.groupBy("host", "path").agg(F.max("entry").alias("winner"))
    return winners.select("host", "path", "winner.rule", "winner.verdict")


def _lowercase_host(host: Column) -> Column:
    return F.translate(host, ascii_uppercase, ascii_lowercase)


def _split_host_labels(host: Column) -> Column:
    return F.split(host, r"\.")


def _reverse_host(host: Column) -> Column:
    return F.concat(F.array_join(F.reverse(_split_host_labels(host)), "."), F.lit("."))
