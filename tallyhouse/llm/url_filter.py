"""URL filtering against allowlists and blocklists of any size, using only Spark built-ins.

Each URL is expanded into lookup expressions that could match a rule: a host suffix followed by a
path prefix. These are equi-joined to the rules on a short digest prefix, and matches are then
verified against the full digest.

Host suffixes are looked up first, in the same way. Path prefixes are then generated only at the
lengths used by that host's rules, so rules for other hosts add no work per URL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    btrim,
    coalesce,
    col,
    collect_set,
    concat,
    count_if,
    element_at,
    explode,
    expr,
    least,
    left,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    sequence,
    sha2,
    split,
    struct,
    substring_index,
    translate,
    unhex,
    url_decode,
    when,
)

from tallyhouse.functions.columns import unique_column_name
from tallyhouse.operators.skew import lookup_join
from tallyhouse.sources.workspace import materialize

RULE_SCHEMA = "verdict string, host string, path string"
VERDICTS = ("allow", "block")

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    url_column: str = "url",
    default: str = "allow",
    prefix_bytes: int = 4,
    canonical: bool = False,
) -> DataFrame:
    """Add each URL's ``host``, ``path``, best matching ``rule`` and ``verdict``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#`` and is ASCII-lowercased;
    the path follows up to ``?`` or ``#``. Both are empty for a null or a URL without ``://``.

    With ``canonical``, URLs and rules are canonicalised first so that equivalent forms cannot
    bypass a rule. User info, port and leading/trailing dots are stripped from the host. The path is
    percent-decoded once and its empty, ``.`` and ``..`` segments are resolved; an empty path
    becomes ``/``.

    A rule (see ``RULE_SCHEMA``) matches its host and all subdomains when its path is a prefix of
    the URL's. The longest rule takes precedence; ties go to the longer host, then to ``block``.
    If none matches, ``rule`` is null and the verdict is ``default``. A rule without a path matches
    all paths, one without a host matches nothing, and a verdict not in ``VERDICTS`` raises.

    Each input row is returned exactly once, even with duplicates in either table, and either table
    may be empty. Existing columns with the four output names are overwritten.
    """
    index = _build_rule_index(rules, prefix_bytes, canonical)
    is_invalid = coalesce(~col("verdict").isin(*VERDICTS), lit(True))
    invalid_count, max_labels = index.agg(count_if(is_invalid), F.max("labels")).first()
    if invalid_count or default not in VERDICTS:
        raise ValueError(f"a verdict must be one of {VERDICTS}")
    join_key = unique_column_name("_place", pages)
    match_column = unique_column_name("_hit", pages)
    parsed = pages.withColumn(join_key, _parse_host_and_path(url_column, canonical))

    distinct_urls = parsed.select(col(join_key).alias("place")).distinct()
    expressions = _build_lookup_expressions(
        distinct_urls, index, max_labels or 1, prefix_bytes
    )
    digests_match = col("digest") == col("rule_digest")
    matches = lookup_join(expressions, index, ["prefix"], condition=digests_match)
    precedence = struct(length("rule"), "labels", "verdict", "rule")
    best_matches = (
        matches.groupBy("place").agg(F.max(precedence)).toDF(join_key, match_column)
    )

    result = lookup_join(parsed, best_matches, [join_key], "left").withColumns(
        {
            "host": col(join_key)["host"],
            "path": col(join_key)["path"],
            "rule": col(match_column)["rule"],
            "verdict": coalesce(col(match_column)["verdict"], lit(default)),
        }
    )
    return result.drop(join_key, match_column)


def _build_rule_index(
    rules: DataFrame, prefix_bytes: int, canonical: bool
) -> DataFrame:
    """Add digests to the rules and materialise them so Spark can decide whether to broadcast."""
    host = _ascii_lower(col("host"))
    path = coalesce("path", lit(""))
    path = regexp_replace(path, "^(?=[^/])", "/")
    if canonical:
        host = _canonical_host(host)
        path = _canonical_path(path)
    normalised = rules.where(host != "").select(
        "verdict", host.alias("host"), path.alias("path")
    )
    rule = concat("host", "path")
    index = normalised.distinct().select(
        "verdict",
        rule.alias("rule"),
        _count_host_labels(col("host")).alias("labels"),
        length("path").alias("path_length"),
        _digest("host").substr(1, prefix_bytes).alias("host_prefix"),
        _digest(rule).substr(1, prefix_bytes).alias("prefix"),
        _digest(rule).alias("rule_digest"),
    )
    return materialize(index, "url-rules")


def _parse_host_and_path(url_column: str, canonical: bool) -> Column:
    def extract_group(group: int) -> Column:
        return regexp_extract(
            coalesce(url_column, lit("")), "://([^/?#]*)([^?#]*)", group
        )

    host = _ascii_lower(extract_group(1))
    path = extract_group(2)
    if canonical:
        host = _canonical_host(host)
        path = _canonical_path(path)
    return struct(host.alias("host"), path.alias("path"))


def _canonical_host(host: Column) -> Column:
    without_user = substring_index(host, "@", -1)
    return btrim(regexp_replace(without_user, r":[0-9]*\z", ""), lit("."))


def _canonical_path(path: Column) -> Column:
    # url_decode expects form encoding: it rejects a bare percent sign and decodes "+" as a space.
    escaped = regexp_replace(path, "%(?![0-9A-Fa-f]{2})", "%25")
    decoded = url_decode(replace(escaped, lit("+"), lit("%2B")))

    def resolve_segment(acc: Column, segment: Column) -> Column:
        last_segment = substring_index(acc, "/", -1)
        return (
            when(segment == "..", left(acc, length(acc) - length(last_segment) - 1))
            .when(segment.isin("", "."), acc)
            .otherwise(concat(acc, lit("/"), segment))
        )

    segments = split(decoded, "/")
    trailing_slash = when(element_at(segments, -1).isin("", ".", ".."), "/").otherwise(
        ""
    )
    return concat(aggregate(segments, lit(""), resolve_segment), trailing_slash)


def _build_lookup_expressions(
    urls: DataFrame, index: DataFrame, max_labels: int, prefix_bytes: int
) -> DataFrame:
    """Return the ``digest`` and its ``prefix`` for each lookup expression of a URL (``place``).

    A host's number of distinct path lengths is bounded by the length of its longest rule, however
    many rules it has. Hosts whose digest prefixes collide share their lengths, which only adds
    non-matching expressions.
    """
    path_lengths = index.groupBy("host_prefix").agg(
        collect_set("path_length").alias("lengths")
    )
    label_counts = sequence(
        lit(1), least(_count_host_labels(col("place.host")), lit(max_labels))
    )
    suffixes = (
        urls.withColumn("labels", explode(label_counts))
        .selectExpr("place", "substring_index(place.host, '.', -labels) AS suffix")
        .withColumn("host_prefix", _digest("suffix").substr(1, prefix_bytes))
    )
    return (
        lookup_join(suffixes, materialize(path_lengths, "url-hosts"), ["host_prefix"])
        .withColumn("cut", explode("lengths"))
        .where("cut <= length(place.path)")
        .select(
            "place", _digest(expr("suffix || left(place.path, cut)")).alias("digest")
        )
        .withColumn("prefix", col("digest").substr(1, prefix_bytes))
    )


def _digest(expression: Column | str) -> Column:
    return unhex(sha2(expression, 256))


def _count_host_labels(host: Column) -> Column:
    return length(host) - length(replace(host, lit("."))) + 1


def _ascii_lower(text: Column) -> Column:
    return translate(text, _UPPER, _UPPER.lower())
