"""URL allowlist and blocklist filtering as a sort-merge range join, using only Spark expressions.

Reversing its labels turns `blog.example.net` into `net.example.blog.`, so a host and its subdomains
form one interval of sorted keys, as do paths with a common prefix. These intervals are nested or
disjoint, so a sweep over rules and URLs in key order can track the active rules as a stack.

The first sweep finds the rule hosts that match each URL, and the second finds the longest matching
rule path for each host. Neither side is broadcast or grouped by host: there may be as many rules as
URLs, and either side may be heavily skewed toward one host.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    coalesce,
    col,
    concat,
    explode,
    left,
    lit,
    regexp_extract,
    reverse,
    split,
    struct,
    transform,
    translate,
    try_element_at,
    when,
)

from cohortwise.llm.frames import join_lookup, with_running_sums, checkpoint
from cohortwise.llm.text import to_valid_text
from cohortwise.operators.skew import join_summary

RULES_SCHEMA = "host string, path string, verdict string"
ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
# UTF-8 never uses this byte, so a prefix followed by it sorts after every key with that prefix.
_UPPER_BOUND_SENTINEL = b"\xff"


def classify_urls(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW, url_col: str = "url"
) -> DataFrame:
    """Add the URL's `host` and `path`, the best matching `rule` and the `verdict` to every row.

    A rule (host, path, verdict) matches its host and all subdomains if its path is a prefix of the
    URL's path. The longest rule takes precedence, then the longer host, then block over allow. If
    no rule matches, `rule` is null and the verdict is `default`.

    The host keeps any port or userinfo and has A-Z lowercased. A null URL, or one without `://`,
    has an empty host and path. Duplicate rows are preserved. A rule with a null path matches all
    paths; one with a missing host or an unknown verdict is ignored.
    """
    url = to_valid_text(url_col)
    host = _lower_ascii(regexp_extract(url, _HOST_AND_PATH_PATTERN, 1))
    parsed = pages.withColumns(
        {"host": host, "path": regexp_extract(url, _HOST_AND_PATH_PATTERN, 2)}
    )
    best_matches = _match_rules(
        parsed.select("host", "path").distinct(), _normalize_rules(rules)
    )
    return join_lookup(
        parsed,
        struct("host", "path"),
        best_matches,
        lambda match: {
            "rule": match["rule"],
            "verdict": coalesce(match["verdict"], lit(default)),
        },
    )


def drop_blocked(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW, url_col: str = "url"
) -> DataFrame:
    """Return the rows that `classify_urls` allows, preserving the input columns."""
    packed = pages.select(col(url_col).alias("url"), struct("*").alias("page"))
    return (
        classify_urls(packed, rules, default)
        .where(col("verdict") == ALLOW)
        .select("page.*")
    )


def _normalize_rules(rules: DataFrame) -> DataFrame:
    """Return valid rules as (host_key, key, rule, verdict), deduplicated by host and path."""
    host = _lower_ascii(to_valid_text("host"))
    path = to_valid_text("path")
    valid_rules = rules.where((host != "") & col("verdict").isin(ALLOW, BLOCK))
    grouped = valid_rules.groupBy(
        _host_key(host).alias("host_key"),
        _path_key(_host_key(host), path).alias("key"),
        concat(host, path).alias("rule"),
    )
    return checkpoint(grouped.agg(F.max("verdict").alias("verdict")))


def _match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the best match as (key, rule, verdict) for each (host, path) that matches a rule."""
    hosts = _match_prefixes(
        urls.withColumn("key", _host_key(col("host"))), rules.select("host_key")
    )
    candidates = hosts.select("host", "path", explode("stack").alias("key"))
    candidates = candidates.withColumn("key", _path_key(col("key"), col("path")))
    longest_matches = _match_prefixes(candidates, rules.select("key")).select(
        "host", "path", try_element_at("stack", lit(-1)).alias("key")
    )
    precedence = struct(F.length("rule"), F.length("host_key"), "rule", "verdict")
    return (
        join_summary(longest_matches, rules, ["key"])
        .groupBy(struct("host", "path").alias("key"))
        .agg(F.max(precedence).alias("best"))
        .select("key", "best.rule", "best.verdict")
    )


def _match_prefixes(probes: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Add a `stack` column with the prefixes that match each probe's `key`, shortest first.

    An interval's start adds its prefix length to the slot for its nesting depth, and its end
    subtracts it. Each slot is therefore a running sum that carries across sorted partitions. Only
    the lengths are needed, since the prefixes can be recovered from the probe's key.
    """
    prefix, step = col("prefix"), col("step")
    sort_keys = ["point", step.desc()]
    start = prefix.cast("binary")
    end = concat(start, lit(_UPPER_BOUND_SENTINEL))
    bounds = (
        prefixes.toDF("prefix")
        .distinct()
        .withColumn("step", explode(lit([1, -1])))
        .withColumn("point", when(step > 0, start).otherwise(end))
    )
    depths = with_running_sums(bounds, sort_keys, {"depth": step})
    slot = when(step > 0, col("depth")).otherwise(col("depth") + 1).alias("slot")
    bounds = checkpoint(
        depths.select("point", "step", slot, (step * F.length(prefix)).alias("change"))
    )
    max_depth = bounds.agg(F.max("slot")).first()[0] or 1

    slots = {
        f"slot_{depth}": when(col("slot") == depth, col("change")).otherwise(0)
        for depth in range(1, max_depth + 1)
    }
    probe_events = probes.withColumns(
        {"point": col("key").cast("binary"), "step": lit(0)}
    ).drop("key")
    # Also sort by the remaining columns to spread a hot key's probes across partitions.
    payload_cols = probes.drop("key").columns
    events = probe_events.unionByName(bounds, allowMissingColumns=True)
    running_sums = with_running_sums(events, [*sort_keys, *payload_cols], slots)
    key = col("point").cast("string")
    stack = transform(array_remove(array(*slots), 0), lambda length: left(key, length))
    return running_sums.where(step == 0).select(*payload_cols, stack.alias("stack"))


def _host_key(host: Column) -> Column:
    return concat(array_join(reverse(split(host, r"\.")), "."), lit("."))


def _path_key(host_key: Column, path: Column) -> Column:
    """Concatenate the host key and path with `#`, which cannot occur in a URL's host or path."""
    return concat(host_key, lit("#"), path)


def _lower_ascii(text: Column) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)
