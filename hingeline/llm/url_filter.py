"""URL allowlists and blocklists, applied with a Bloom filter cascade instead of a join.

Each URL is expanded into the keys of all rules that could match it, such as
`block example.org/de/`. The candidate keys of the whole corpus form the cascade's universe, so
membership tests are exact. Pages are never shuffled, so host skew adds no cost.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    array_max,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    from_json,
    instr,
    left,
    length,
    lit,
    pmod,
    regexp_extract,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    to_json,
    transform,
    translate,
    xxhash64,
)

from hingeline.llm.bloom import build_cascade, compute_filter_size, filter_listed_keys
from hingeline.llm.frames import materialize

ALLOW, BLOCK = "allow", "block"
HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Maximum size of the first-level filter sent to every task. Holds about ten million rules.
FILTER_BYTES = 32 * 1024 * 1024


def evaluate_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW, id_column: str = "page_id"
) -> DataFrame:
    """Return the id, `host`, `path`, best matching `rule` and `verdict` for each page's `url`.

    A valid rule has a `host`, a `path` that starts with `/` (or is null to match any path), and
    a `verdict` of `allow` or `block`; invalid rules are ignored. A rule matches its host and all
    subdomains if its path is a prefix of the URL's. The longest rule takes precedence, then the
    longer host, then `block`. If no rule matches, the verdict is `default`. A null URL, or one
    without `://`, has an empty host and path. Hosts keep their port, and only their ASCII
    letters are lowercased.

    Rule sets whose filter exceeds `FILTER_BYTES` are applied in multiple passes, with the same
    result.
    """
    valid_rules = materialize(_normalize_rules(rules))
    url = coalesce(col("url"), lit(""))
    parsed = pages.select(
        col(id_column).alias("id"),
        _ascii_lower(regexp_extract(url, HOST_AND_PATH_PATTERN, 1)).alias("host"),
        regexp_extract(url, HOST_AND_PATH_PATTERN, 2).alias("path"),
        array().cast("array<string>").alias("fitting"),
    )
    keys = _candidate_keys(valid_rules)
    rule_keys = valid_rules.select(
        _key(*map(col, ("verdict", "host", "path"))).alias("key")
    )
    universe = parsed.select(explode(keys).alias("key"))
    n_universe = universe.select(approx_count_distinct("key")).first()[0]
    n_passes = math.ceil(
        8 * compute_filter_size(rule_keys.count(), n_universe)[1] / FILTER_BYTES
    )

    def with_matching_rules(df: DataFrame, pass_index: int) -> DataFrame:
        def in_pass(key: Column | str) -> Column:
            return pmod(xxhash64(key), n_passes) == pass_index

        mask = in_pass("key")
        cascade = build_cascade(
            rule_keys.where(mask), universe.where(mask), n_universe // n_passes
        )
        matched_keys = filter_listed_keys(
            pages.sparkSession, cascade, F.filter(keys, in_pass)
        )
        return df.withColumn("fitting", concat("fitting", matched_keys))

    result = with_matching_rules(parsed, 0)
    for pass_index in range(1, n_passes):
        result = with_matching_rules(materialize(result), pass_index)
    return result.withColumn(
        "best", array_max(transform("fitting", _rule_precedence))
    ).select(
        col("id").alias(id_column),
        "host",
        "path",
        col("best.rule").alias("rule"),
        coalesce("best.verdict", lit(default)).alias("verdict"),
    )


def _normalize_rules(rules: DataFrame) -> DataFrame:
    path = coalesce(col("path"), lit(""))
    is_valid = (
        (col("host") != "") & ~col("host").contains("/") & path.rlike(r"\A(/|\z)")
    )
    valid_rules = rules.where(is_valid & col("verdict").isin(ALLOW, BLOCK))
    return valid_rules.select(
        _ascii_lower("host").alias("host"), path.alias("path"), "verdict"
    ).distinct()


def _candidate_keys(rules: DataFrame) -> Column:
    """Build a URL's candidate keys, one for each rule shape that its path is long enough for.

    A shape is a (verdict, host label count, path length) tuple. The number of shapes is bounded
    by URL length, regardless of the number of rules.
    """
    n_labels = size(split("host", r"\."))
    shape = struct("verdict", n_labels.alias("labels"), length("path").alias("chars"))
    shapes_json = rules.select(to_json(sort_array(collect_set(shape)))).first()[0]
    shapes = from_json(
        lit(shapes_json), "array<struct<verdict string, labels int, chars int>>"
    )

    def is_within_path_length(shape: Column) -> Column:
        return shape["chars"] <= length("path")

    def build_key(shape: Column) -> Column:
        domain = call_function(
            "substring_index", col("host"), lit("."), -shape["labels"]
        )
        return _key(shape["verdict"], domain, left("path", shape["chars"]))

    return transform(F.filter(shapes, is_within_path_length), build_key)


def _key(verdict: Column, host: Column, path: Column) -> Column:
    return concat(verdict, lit(" "), host, path)


def _rule_precedence(key: Column) -> Column:
    """Parse a key into a struct that compares greatest for the highest-precedence rule."""
    rule = substr(key, instr(key, " ") + 1)
    return struct(
        length(rule).alias("length"),
        length(substring_index(rule, "/", 1)).alias("host_length"),
        substring_index(key, " ", 1).alias("verdict"),
        rule.alias("rule"),
    )


def _ascii_lower(host: Column | str) -> Column:
    return translate(host, ASCII_UPPERCASE, ASCII_UPPERCASE.lower())
