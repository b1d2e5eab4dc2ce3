"""Match notices and license files to templates, then propagate licenses down the directory tree.

Passages and templates are sparse TF-IDF vectors of unigrams and bigrams, and cosine similarity is
computed by joining on terms. IDF is computed over the licenses, so distinguishing terms get more
weight and a file's match does not depend on the rest of the corpus. Only built-in Spark functions
are used.
"""

import json
import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_remove,
    array_union,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    explode,
    from_json,
    isnotnull,
    isnull,
    length,
    lit,
    log,
    lower,
    max_by,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    split,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from hingeline.llm.frames import (
    lookup_join,
    salted_join,
    get_shuffle_partitions,
    materialize,
)
from hingeline.llm.license_templates import ALL_RIGHTS_RESERVED, common_templates
from hingeline.llm.text import indices, let, text_or_empty
from hingeline.runtime import collect_if_small

UNKNOWN_LICENSE = "NOASSERTION"
LICENSE_FILE_PATTERN = r"(?i)(\A|/)((un)?licen[sc]e|copying)([-.][^/]*)?\z"
SOURCE_FILE_PATTERN = r"(?i)\.(c|cc|cpp|cs|go|h|java|js|php|py|rb|rs|scala|sh|ts)\z"
# A line with no letters or digits ends a paragraph, even inside a comment block.
PARAGRAPH_END_PATTERN = r"\n[^\p{L}\p{N}\n]*\n"
SENTENCE_END_PATTERN = r"\n|(?<=[.!?]) "
# A word, or a number such as 2.0.
TOKEN_PATTERN = r"\p{L}+|[0-9]+(?:\.[0-9]+)?"
COSINE_DIGITS = 6


def scan_licenses(
    files: DataFrame, templates: DataFrame | None = None, min_cosine: float = 0.7
) -> DataFrame:
    """Detect the `license` of each file, given its `doc_id`, `repository`, `path` and `text`.

    Every sentence and paragraph in a file is compared with the templates (`license`, `text`), as is
    the full text of a license file. Among passages scoring at least `min_cosine`, the one with the
    largest term overlap determines `own_license` and `cosine`. Any license grant takes precedence
    over "all rights reserved", and ties go to the identifier that sorts last.

    A file without its own license inherits from the license file in the nearest enclosing folder,
    recorded in `inherited_from`. An unmatched license file yields `NOASSERTION`, which overrides
    license files higher in the tree. `origin` is `license_file`, `notice`, `inherited` or `none`.
    A null repository is treated like any other value, and a null path as the repository root.
    """
    if templates is None:
        templates = _load_builtin_templates(files.sparkSession)
    template_terms = materialize(_extract_template_terms(templates))
    prefilter = _build_prefilter(template_terms, min_cosine)
    path = coalesce(col("path"), lit(""))
    is_license_file = path.rlike(LICENSE_FILE_PATTERN) & ~path.rlike(
        SOURCE_FILE_PATTERN
    )
    folder_parts = array_remove(split(regexp_extract(path, r"(?s)\A(.*)/", 1), "/"), "")
    content_hash = xxhash64(text_or_empty(), is_license_file).alias("content")
    parsed_files = materialize(
        files.select(
            struct("doc_id", content_hash).alias("file"),
            "doc_id",
            "repository",
            "path",
            array_join(array_remove(folder_parts, "."), "/").alias("folder"),
            is_license_file.alias("is_license_file"),
            _extract_passages(is_license_file, prefilter).alias("passages"),
        )
    )
    own_license = coalesce("own_license", when(col("is_license_file"), UNKNOWN_LICENSE))
    scanned = materialize(
        parsed_files.drop("passages")
        .join(
            _find_best_matches(parsed_files, template_terms, min_cosine), "file", "left"
        )
        .withColumn("own_license", own_license)
    )
    origin = (
        when(col("is_license_file"), "license_file")
        .when(isnotnull("own_license"), "notice")
        .when(isnotnull("nearest"), "inherited")
        .otherwise("none")
    )
    return salted_join(
        scanned, _resolve_folder_licenses(scanned), ["repository", "folder"], "file"
    ).select(
        "doc_id",
        "repository",
        "path",
        coalesce("own_license", "nearest.own_license").alias("license"),
        origin.alias("origin"),
        "own_license",
        "cosine",
        when(isnull("own_license"), col("nearest.path")).alias("inherited_from"),
    )


def _load_builtin_templates(spark: SparkSession) -> DataFrame:
    pairs = from_json(lit(json.dumps(common_templates())), "array<array<string>>")
    rows = spark.range(1, numPartitions=1).select(explode(pairs).alias("pair"))
    return rows.select(col("pair")[0].alias("license"), col("pair")[1].alias("text"))


def _extract_template_terms(templates: DataFrame) -> DataFrame:
    """Return the `tf` of each `term` for each distinct (`license`, `template`)."""
    normalized = (
        templates.select("license", lower("text").alias("text")).dropna().distinct()
    )
    with_ids = normalized.withColumn("template", xxhash64("text"))
    return _term_frequencies(with_ids, "license", "template")


def _build_prefilter(
    template_terms: DataFrame, min_cosine: float
) -> Callable[[Column], Column]:
    """Build a predicate that only rejects passages unable to reach `min_cosine` with any template.

    The squared cosine is at most the fraction of a passage's squared weight that comes from terms
    in the template vocabulary. Out-of-vocabulary terms have the highest IDF, so in those units each
    distinct one adds at least 1, while n uses of a known term add at most (1 + ln n)^2 <= 4n / e.
    If the vocabulary is too large to send to every task, all passages are scored.
    """
    term_rows = collect_if_small(template_terms.select("term").distinct())
    if term_rows is None:
        return lambda passage: lit(True)
    vocabulary = [row["term"] for row in term_rows]
    # Loosen the bound, since cosines are rounded before they are compared with the threshold.
    min_fraction = max(0.0, min_cosine - 10**-COSINE_DIGITS) ** 2

    def has_enough_known_terms(terms: Column) -> Column:
        def meets_bound(oov_terms: Column) -> Column:
            known_weight = 4 / math.e * (size(terms) - size(oov_terms))
            return known_weight >= min_fraction * (
                known_weight + size(array_distinct(oov_terms))
            )

        return let(F.filter(terms, lambda term: ~term.isin(vocabulary)), meets_bound)

    return lambda passage: let(_hash_terms(passage), has_enough_known_terms)


def _extract_passages(
    is_license_file: Column, prefilter: Callable[[Column], Column]
) -> Column:
    """Return distinct lowercase passages that pass `prefilter`, plus a license file's full text."""

    def split_passages(text: Column) -> Column:
        parts = array_union(
            split(text, SENTENCE_END_PATTERN), split(text, PARAGRAPH_END_PATTERN)
        )
        full_text = when(is_license_file, array(text)).otherwise(array())
        return array_union(F.filter(parts, prefilter), full_text)

    return let(lower(text_or_empty()), split_passages)


def _hash_terms(text: Column) -> Column:
    """Return the hashed unigrams and bigrams of a lowercase text."""

    def append_bigrams(hashes: Column) -> Column:
        starts = indices(size(hashes) - 1)
        bigrams = transform(starts, lambda i: xxhash64(hashes[i], hashes[i + 1]))
        return concat(hashes, bigrams)

    tokens = regexp_extract_all(text, lit(TOKEN_PATTERN), 0)
    return let(transform(tokens, lambda token: xxhash64(token)), append_bigrams)


def _term_frequencies(texts: DataFrame, *keys: str) -> DataFrame:
    """Return the sublinear term frequency `tf` of each `term` in each `text`."""
    terms = texts.select(*keys, explode(_hash_terms(col("text"))).alias("term"))
    return terms.groupBy(*keys, "term").agg((1 + log(count("*"))).alias("tf"))


def _find_best_matches(
    files: DataFrame, template_terms: DataFrame, min_cosine: float
) -> DataFrame:
    """Return `own_license` and `cosine` for each `file` that has a matching passage."""
    n_licenses = template_terms.select(count_distinct("license")).first()[0]
    doc_freqs = materialize(
        template_terms.groupBy("term").agg(count_distinct("license").alias("df"))
    )
    weight = col("tf") * (1 + log((1 + n_licenses) / (1 + zeroifnull("df"))))

    def l2_norm(*keys: str) -> Column:
        return sqrt(F.sum(weight**2).over(Window.partitionBy(*keys)))

    inverted_index = materialize(
        template_terms.join(doc_freqs, "term").select(
            "term",
            "license",
            "template",
            weight.alias("template_weight"),
            l2_norm("license", "template").alias("template_norm"),
        )
    )
    passages = files.select("file", posexplode("passages").alias("passage", "text"))
    # Shuffle by file once for all the aggregations below. Set the partition count explicitly,
    # because the row count grows after the shuffle.
    by_file = passages.repartition(get_shuffle_partitions(passages), "file")
    terms = _term_frequencies(by_file, "file", "passage")
    vectors = lookup_join(terms, doc_freqs, ["term"], "file").select(
        "file",
        "passage",
        "term",
        weight.alias("weight"),
        l2_norm("file", "passage").alias("norm"),
    )
    dot_product = F.sum(col("weight") * col("template_weight"))
    cosine = dot_product / F.max("norm") / F.max("template_norm")
    scores = (
        lookup_join(vectors, inverted_index, ["term"], "file", "inner")
        .groupBy("file", "passage", "license", "template")
        .agg(
            F.round(cosine, COSINE_DIGITS).alias("cosine"),
            F.round(dot_product, 6).alias("overlap"),
        )
    )
    passage_matches = (
        scores.where(col("cosine") >= min_cosine)
        .groupBy("file", "passage")
        .agg(F.max(struct("cosine", "overlap", "license")).alias("match"))
        .select("file", "match.*")
    )
    precedence = struct(
        col("license") != ALL_RIGHTS_RESERVED, "overlap", "license", "cosine"
    )
    best_matches = passage_matches.groupBy("file").agg(F.max(precedence).alias("best"))
    return best_matches.select(
        "file", col("best.license").alias("own_license"), "best.cosine"
    )


def _resolve_folder_licenses(scanned: DataFrame) -> DataFrame:
    """Find the `nearest` license file at or above each `folder`, breaking ties by best match."""
    license_files = (
        scanned.where("is_license_file")
        .groupBy("repository", col("folder").alias("ancestor"))
        .agg(F.max(struct("cosine", "own_license", "path")).alias("declared"))
    )

    def get_prefixes(parts: Column) -> Column:
        depths = sequence(lit(0), size(parts))
        return transform(
            depths, lambda depth: array_join(F.slice(parts, 1, depth), "/")
        )

    folders = scanned.select("repository", "folder").distinct()
    ancestors = folders.withColumn(
        "ancestor", explode(let(split("folder", "/"), get_prefixes))
    )
    return (
        salted_join(
            ancestors, license_files, ["repository", "ancestor"], "folder", "inner"
        )
        .groupBy("repository", "folder")
        .agg(max_by("declared", length("ancestor")).alias("nearest"))
    )
