"""Quality rules: remove the lines that a host repeats, and reject what is left too thin.

Only built-in functions run here. One pass over the texts makes a narrow profile of each
document, and all counting is done on the hashes in these profiles.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count_distinct,
    flatten,
    get,
    isnotnull,
    least,
    lit,
    lower,
    posexplode,
    regexp_replace,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from hingeline.llm.frames import lookup_join, salted_join, materialize
from hingeline.llm.text import (
    DOCUMENT_KEY,
    array_sum,
    indices,
    let,
    count_matches,
    text_hash,
    text_or_empty,
    join_documents,
    words,
)

SYMBOL_PATTERN = r"[#*$%&|<>]"


@dataclass(frozen=True)
class QualityRules:
    """The limits of the rules.

    A document fails the base rules with fewer than `min_words`, or when more than
    `max_repeat_percent` of its words lie in windows of `window_words` that it holds twice.
    A line is boilerplate when it is in more than `max_line_documents` of a host's documents,
    however many the host has. A document is depleted when removing boilerplate leaves it fewer
    than `min_words`, or less than `min_share_left` of its words.
    """

    min_words: int = 20
    window_words: int = 8
    max_repeat_percent: int = 30
    max_line_documents: int = 4
    min_share_left: float = 0.3


def evaluate_quality_rules(
    documents: DataFrame, host: str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Each document's measures, its `removed_lines` (numbered from 0) and whether it is `kept`.

    Lines are compared in lower case, with all numbers alike and white space ignored. Equal texts
    count as one document of their host, so copies are left for de-duplication to thin out and do
    not erase each other. Documents without a host share one; those without words fail. The
    result's `host` is a hash of the document's.
    """
    profiles = materialize(
        _compute_document_metrics(documents, host, rules.window_words)
    )
    lines = profiles.select(
        *DOCUMENT_KEY, "host", posexplode("line_hashes").alias("number", "line")
    ).where(isnotnull("line"))
    boilerplate = _find_boilerplate_lines(lines, rules.max_line_documents)
    key = struct(*DOCUMENT_KEY, "host").alias("key")
    removals = (
        salted_join(lines, boilerplate, ["host", "line"], "doc_id", "semi")
        .groupBy(key)
        .agg(sort_array(collect_set("number")).alias("removed_lines"))
    )

    n_words = col("n_words")
    n_left = col("n_words_left")
    n_removed = array_sum(
        col("removed_lines"), lambda number: col("line_words")[number]
    )
    repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    too_thin = (n_left < rules.min_words) | (n_left < rules.min_share_left * n_words)
    return (
        profiles.withColumn("key", key)
        .join(removals, "key", "left")
        .withColumn("removed_lines", coalesce("removed_lines", array()))
        .withColumn("n_words_left", n_words - n_removed)
        .withColumn("base_failed", (n_words < rules.min_words) | repetitive)
        .withColumn("depleted", (n_left < n_words) & too_thin)
        .withColumn("kept", ~col("base_failed") & ~col("depleted"))
        .drop("key", "line_hashes", "line_words")
    )


def clean_documents(
    documents: DataFrame, host: str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """The documents that `judge_documents` keeps, without their boilerplate lines.

    All other lines and columns stay as they are. A document that several hosts carry is judged
    and cleaned for each of them apart.
    """
    kept = evaluate_quality_rules(documents, host, rules).where("kept")
    verdicts = kept.select(*DOCUMENT_KEY, "host", "removed_lines").distinct()

    def remaining(lines: Column) -> Column:
        numbers = array_except(indices(size(lines)), "removed_lines")
        return array_join(transform(numbers, lambda number: lines[number]), "\n")

    text = let(F.split("document.text", "\n"), remaining)
    cleaned = col("document").withField("text", text).alias("document")
    judged = join_documents(verdicts, documents, host=xxhash64(host))
    return judged.select(cleaned).select("document.*")


def _compute_document_metrics(
    documents: DataFrame, host: str, window_words: int
) -> DataFrame:
    """The measures that need only the document itself, and a hash and word count per line."""
    split = documents.select(
        "doc_id",
        text_hash(),
        xxhash64(host).alias("host"),
        count_matches(text_or_empty(), SYMBOL_PATTERN).alias("n_symbols"),
        F.split(text_or_empty(), "\n").alias("lines"),
    )
    parsed = split.withColumn("by_line", transform("lines", lambda line: words(line)))
    worded = F.filter("lines", lambda _, number: size(col("by_line")[number]) > 0)
    return parsed.withColumn("words", flatten("by_line")).select(
        *DOCUMENT_KEY,
        "host",
        size("words").cast("long").alias("n_words"),
        F.length(concat_ws("", "words")).cast("long").alias("word_chars"),
        "n_symbols",
        let(worded, _count_duplicates).cast("long").alias("n_dup_lines"),
        _count_repeated_words(col("words"), window_words).alias("n_repeat_words"),
        transform("by_line", _line_hash).alias("line_hashes"),
        transform("by_line", lambda line: size(line)).alias("line_words"),
    )


def _line_hash(line_words: Column) -> Column:
    normalised = regexp_replace(lower(concat_ws(" ", line_words)), "[0-9]+", "0")
    return when(size(line_words) > 0, xxhash64(normalised))


def _count_duplicates(items: Column) -> Column:
    return size(items) - size(array_distinct(items))


def _count_repeated_words(all_words: Column, length: int) -> Column:
    """How many words lie in a window of `length` words that occurs more than once.

    Distinct hashes prove that most texts have no such window. In the others the windows
    themselves are sorted, which puts equal ones side by side.
    """
    starts = indices(size(all_words) - length + 1)

    def window(start: Column) -> Column:
        return concat_ws(" ", F.slice(all_words, start + 1, length))

    def repeated_starts(ordered: Column) -> Column:
        def has_twin(entry: Column, at: Column) -> Column:
            before, after = (get(ordered, at + step)["window"] for step in (-1, 1))
            return (entry["window"] == before) | (entry["window"] == after)

        return sort_array(F.filter(ordered, has_twin)["start"])

    def covered(found: Column) -> Column:
        def own_words(start: Column, at: Column) -> Column:
            return least(get(found, at + 1) - start, lit(length))

        return array_sum(transform(found, own_words))

    windows = transform(
        starts,
        lambda start: struct(window(start).alias("window"), start.alias("start")),
    )
    exact = let(let(sort_array(windows), repeated_starts), covered)
    return when(
        let(_window_hashes(all_words, length), _count_duplicates) > 0, exact
    ).otherwise(0)


def _window_hashes(items: Column, length: int) -> Column:
    """A hash of the `length` items from each place on, built from the hashes of half as many."""
    if length <= 1:
        return items

    def paired(halves: Column) -> Column:
        later = F.slice(halves, length // 2 + 1, size(halves))
        return zip_with(halves, later, lambda first, second: xxhash64(first, second))

    return let(_window_hashes(items, length - length // 2), paired)


def _find_boilerplate_lines(lines: DataFrame, max_documents: int) -> DataFrame:
    """The `host` and `line` of lines in more than `max_documents` distinct texts of the host."""
    counts = lines.groupBy("host", "line").agg(
        count_distinct("text_hash").alias("with_line")
    )
    return materialize(
        counts.where(col("with_line") > max_documents).select("host", "line")
    )
