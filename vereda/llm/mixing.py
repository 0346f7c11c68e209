"""Mix sources to target weights by upsampling or downsampling their documents.

There are three steps, all using DataFrame functions: ``compute_source_sizes`` totals each source,
``compute_repetition_rates`` allocates a budget across the sources, and ``repeat_documents`` emits the copies.
Sizes are partially aggregated before the shuffle and sources are never collected to the driver, so this handles
heavy skew and high-cardinality sources such as web hosts. A null source is treated as a regular source.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vereda.llm.text_blocks import WORD_PATTERN
from vereda.operators.numbering import number_rows
from vereda.storage.scratch import stage

TOTAL_RATIO = 1.5
MAX_RATE = 2.0


def word_count() -> Column:
    """Return the number of words in ``text``, or 0 if it is null."""
    return F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "bigint"
    )


def compute_source_sizes(docs: DataFrame, size: Column) -> DataFrame:
    """Sum ``size``, such as a word or token count, into a ``source_size`` per ``source``. Null sizes count as 0."""
    return docs.groupBy("source").agg(
        F.coalesce(F.sum(size), F.lit(0)).alias("source_size")
    )


def assign_cyclic_weights(
    sources: DataFrame, weight_cycle: Sequence[float]
) -> DataFrame:
    """Assign each source a ``weight`` from ``weight_cycle``, round-robin in code-point order with nulls last."""
    ranked, _ = number_rows(
        stage(sources), [F.asc_nulls_last("source")], "weight", start=0
    )
    weights = F.array(*(F.lit(float(weight)) for weight in weight_cycle))
    return ranked.withColumn(
        "weight", weights[(F.col("weight") % len(weight_cycle)).cast("int")]
    )


def compute_repetition_rates(
    sources: DataFrame, total_ratio: float = TOTAL_RATIO, max_rate: float = MAX_RATE
) -> DataFrame:
    """Return each ``source``, ``source_size`` and ``weight`` with its ``target`` size and repetition ``rate``.

    A budget of ``total_ratio`` times the total size is allocated by weight. Each target is capped at
    ``max_rate`` times its source's size, and the excess is redistributed until no target exceeds its cap.
    If all targets are capped, the remaining budget is unused. A source with zero size or without a
    positive weight gets rate 0.
    """
    weight = F.greatest(F.nanvl(F.col("weight").cast("double"), F.lit(0.0)), F.lit(0.0))
    sources = stage(sources.select("source", "source_size", weight.alias("weight")))
    size = F.col("source_size")
    weight = F.col("weight")
    size_per_weight = 0.0
    while True:
        is_capped = weight * size_per_weight > size * max_rate
        remaining_budget = (
            F.sum(size) * total_ratio
            - F.sum(F.when(is_capped, size).otherwise(0)) * max_rate
        )
        next_size_per_weight = sources.agg(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, weight)))
        ).first()[0]
        if next_size_per_weight is None or next_size_per_weight <= size_per_weight:
            break
        size_per_weight = next_size_per_weight
    rates = sources.withColumn(
        "target", F.least(weight * size_per_weight, size * float(max_rate))
    )
    return rates.withColumn(
        "rate",
        F.least(F.coalesce(F.try_divide("target", size), F.lit(0.0)), F.lit(max_rate)),
    )


def repeat_documents(docs: DataFrame, rates: DataFrame, seed: int = 0) -> DataFrame:
    """Emit each row ``floor(rate)`` times, plus once more with probability equal to the rate's fractional part.

    Adds or replaces ``copy``, the zero-based index of each copy. Sampling uses a hash of the seed and
    ``doc_id``, so it is deterministic across reruns; duplicate rows share a random value, as do rows with
    a null id. Text is not inspected, so rows with null or empty text are repeated too. Sources missing
    from ``rates`` are dropped, and empty input gives empty output.
    """
    random_value = F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), F.col("doc_id").cast("bigint")), 11
    ) / float(1 << 53)
    rows = docs.select(
        F.struct("*").alias("row"),
        F.col("source").alias("own_source"),
        random_value.alias("draw"),
    )
    with_rates = rows.join(
        rates.select("source", "rate"), F.col("own_source").eqNullSafe(F.col("source"))
    )
    num_copies = (
        F.floor("rate") + (F.col("draw") < F.col("rate") % 1).cast("int")
    ).cast("int")
    repeated = with_rates.select(
        "row",
        F.explode(F.when(num_copies > 0, F.sequence(F.lit(0), num_copies - 1))).alias(
            "copy"
        ),
    )
    return repeated.select(
        F.col("row").withField("copy", F.col("copy")).alias("row")
    ).select("row.*")
