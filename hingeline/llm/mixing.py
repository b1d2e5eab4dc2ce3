"""Mix sources to target weights using Pareto order sampling (Rosén, 1997).

A source with a sampling rate of 2.4 contributes two copies of every document, plus a fixed-size
sample holding 0.4 of its words. The sample takes the documents with the lowest ratio of random
odds to inclusion odds. Its size is measured in words rather than documents, so each source is
within half a document of its target.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    sequence,
    try_divide,
    when,
    xxhash64,
)

from hingeline.llm.frames import (
    lookup_join,
    with_row_index,
    with_running_total,
    materialize,
    uniform,
)
from hingeline.llm.text import (
    DOCUMENT_KEY,
    text_hash,
    text_or_empty,
    join_documents,
    words,
)

# A recipe adds a `weight` column to a DataFrame with one row per `source`.
Recipe = Callable[[DataFrame], DataFrame]


def named_weights(weights: Mapping[str | None, float]) -> Recipe:
    """Return a recipe that assigns weights by source name. Unlisted sources get weight 0."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        source = col("source")
        cases = (
            when(source.eqNullSafe(name), float(value))
            for name, value in weights.items()
        )
        return sources.withColumn("weight", coalesce(*cases, lit(0.0)))

    return assign_weights


def round_robin_weights(weights: Sequence[float]) -> Recipe:
    """Return a recipe that assigns weights round-robin to sources sorted by name, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        source_weight = lit([float(weight) for weight in weights])[
            col("place") % len(weights)
        ]
        indexed_sources = with_row_index(sources, col("source").asc_nulls_last())
        return indexed_sources.withColumn("weight", source_weight).drop("place")

    return assign_weights


def plan_mix(
    documents: DataFrame,
    recipe: Recipe,
    source: str = "source",
    budget_share: float = 1.0,
    max_copies: int = 3,
    length_bias: float = 0.5,
    seed: int = 0,
) -> DataFrame:
    """Compute each document's number of `copies` in the mix and their total word count, `taken`.

    Rows also include the document's `size` in words and its source's `source_size` and `target`.
    The budget, `budget_share` of the total word count, is split across sources by weight. Each
    target is capped at `max_copies` times the source size, and the excess is redistributed to the
    other sources. A document's inclusion odds scale with its size to the power `length_bias`:
    0 ignores length, and the default favours whole articles over fragments.

    A null source is treated as its own source. Documents without words and sources without a
    positive weight get no copies. Duplicate rows count as separate documents with adjacent ranks.
    """
    size, fraction = col("size"), col("fraction")
    document_sizes = materialize(
        documents.select(
            "doc_id",
            text_hash(),
            col(source).alias("source"),
            F.size(words(text_or_empty())).cast("long").alias("size"),
        )
    )
    length_weight = F.pow(greatest(size, lit(1)), length_bias)
    sources = materialize(
        recipe(document_sizes.groupBy("source").agg(F.sum(size).alias("source_size")))
    )
    targets = _allocate_source_targets(sources, budget_share, max_copies)
    sampling_rate = coalesce(try_divide("target", "source_size"), lit(0.0))
    allocations = lookup_join(
        document_sizes, targets, ["source"], "doc_id"
    ).withColumns(
        {
            "certain": floor(sampling_rate),
            "fraction": sampling_rate - floor(sampling_rate),
        }
    )

    random_value = uniform(f"mix {seed}", *DOCUMENT_KEY)
    inclusion_odds = when(
        fraction > 0, fraction / (1 - fraction) * length_weight
    ).otherwise(1.0)
    sort_key = log(random_value / (1 - random_value) / inclusion_odds)
    sample_words = col("target") - col("certain") * col("source_size")
    is_sampled = col("before") + size / 2 < sample_words
    copies = when(size > 0, col("certain") + is_sampled.cast("long")).otherwise(0)
    return (
        with_running_total(allocations, ["source"], sort_key, size, DOCUMENT_KEY)
        .select(
            *DOCUMENT_KEY,
            "source",
            "size",
            "source_size",
            "target",
            copies.alias("copies"),
        )
        .withColumn("taken", col("copies") * size)
    )


def mix_documents(
    documents: DataFrame, recipe: Recipe, source: str = "source", **options
) -> DataFrame:
    """Repeat each document the number of times given by `plan_mix`, preserving all columns.

    A document that appears in several sources is sampled separately for each source.
    """
    selected = plan_mix(documents, recipe, source, **options).where(col("copies") > 0)
    by_source = selected.groupBy(*DOCUMENT_KEY, xxhash64("source").alias("source_hash"))
    copy_counts = by_source.agg(F.sum("copies").alias("copies"))
    deduplicated = join_documents(
        copy_counts, documents, distinct=True, source_hash=xxhash64(source)
    )
    replicated = deduplicated.withColumn("copy", explode(sequence(lit(1), "copies")))
    return replicated.select("document.*")


def _allocate_source_targets(
    sources: DataFrame, budget_share: float, max_copies: int
) -> DataFrame:
    """Compute each source's `target` as its weight times a common scale, limited to its cap.

    Uses water-filling: each iteration raises the scale by splitting the remaining budget across
    the uncapped sources, until no more sources reach their cap. Each iteration is a single
    aggregation, so this supports high-cardinality sources such as hosts.
    """
    weight = col("weight")
    cap = max_copies * col("source_size")
    budget = budget_share * (sources.select(F.sum("source_size")).first()[0] or 0)
    eligible_sources = sources.where(weight > 0)
    scale = 0.0
    while True:
        is_capped = cap <= scale * weight
        # Sum as decimals so the result does not depend on row order.
        capped_words, uncapped_weight = eligible_sources.select(
            F.sum(when(is_capped, cap).otherwise(0)),
            F.sum(when(~is_capped, weight.cast("decimal(38,20)"))),
        ).first()
        next_scale = (
            (budget - capped_words) / float(uncapped_weight)
            if uncapped_weight
            else scale
        )
        if next_scale <= scale:
            break
        scale = next_scale
    target = when(weight > 0, least(scale * weight, cap.cast("double"))).otherwise(0.0)
    return sources.select("source", "source_size", target.alias("target"))
