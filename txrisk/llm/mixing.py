"""Mix sources by weight, sampling each source's documents in hash order to an exact word budget.

Uses only built-in Spark expressions and sorts only keys and sizes. Prefix sums locate the cutoff
key for each source's final epoch, and each document's key is then compared with that cutoff.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txrisk.llm.text import text_or_empty, word_count
from txrisk.operators.running import with_running_totals
from txrisk.workspace import materialize

WeightFunction = Callable[[DataFrame], DataFrame]


def cycling_weights(weights: Sequence[float]) -> WeightFunction:
    """Return a function assigning ``weights`` round-robin in source code point order, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        with_counter = sources.withColumns(
            {"everything": F.lit(0), "sources": F.lit(1)}
        )
        order_by = ["source IS NULL", "source"]
        numbered = with_running_totals(
            with_counter, ["everything"], order_by, ["sources"]
        )
        weight_array = F.array(*(F.lit(float(weight)) for weight in weights))
        index = (F.col("sources_so_far") - 1) % len(weights)
        return numbered.select(*sources.columns, weight_array[index].alias("weight"))

    return assign_weights


def plan_mix(
    documents: DataFrame,
    weight_fn: WeightFunction,
    total_share: float,
    max_epochs: float,
    seed: int = 0,
) -> DataFrame:
    """Compute how many words to sample from each document.

    ``weight_fn`` adds ``weight`` to a DataFrame of ``source`` and ``source_size``. The budget,
    ``total_share`` times the corpus word count, is allocated to sources by weight. Each source is
    capped at ``max_epochs`` times its size, and any excess is redistributed to the others. Sources
    with a null or zero weight get no allocation.

    Returns one row per input row, with the original columns in the ``document`` struct, plus
    ``size``, ``source_size``, ``target`` and ``taken``. For each source, ``taken`` sums to the
    rounded target. Results depend on the input rows and seed, not on partitioning.

    Null or empty text has size 0, and null sources are grouped as one source. Duplicate rows are
    each counted and get the same allocation: at the cutoff, they split the remaining budget
    evenly, rounded down. Empty input returns no rows.
    """
    keyed = documents.select(
        F.struct("*").alias("document"),
        "source",
        F.xxhash64(F.lit(seed), "doc_id", "text").alias("key"),
        word_count(text_or_empty()).alias("size"),
    )
    sizes = materialize(keyed.groupBy("source", "key").agg(F.sum("size").alias("size")))
    sources = materialize(
        sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    )
    targets = compute_source_targets(
        materialize(weight_fn(sources)), total_share, max_epochs
    )
    cutoffs = materialize(_compute_epoch_cutoffs(sizes, targets))
    size = F.col("size")
    key = F.col("key")
    cutoff_key = F.col("cut_key")
    partial_epoch_words = (
        F.when(key < cutoff_key, size)
        .when(
            key == cutoff_key,
            F.expr("size * CAST(cut_words AS DECIMAL(19)) DIV cut_size"),
        )
        .otherwise(0)
    )
    return _join_sources(keyed, cutoffs, "inner").select(
        "document",
        "size",
        "source_size",
        "target",
        (F.col("epochs") * size + partial_epoch_words).alias("taken"),
    )


def apply_mix_plan(plan: DataFrame) -> DataFrame:
    """Expand a mix plan into one row per sampled document per epoch, with the original columns.

    The document that exhausts a source's budget is truncated after the last word that fits.
    """
    size = F.col("size")
    n_sampled = F.col("taken")
    text = F.col("document.text")
    offsets = F.sequence(F.lit(0).cast("long"), n_sampled - 1, size)
    copies = plan.select(
        "*", F.explode(F.when(n_sampled > 0, offsets)).alias("taken_before")
    )
    n_remaining = n_sampled - F.col("taken_before")
    spaced_words = F.split(text, r"(?<=\S)(?=\s)")
    sampled_text = F.when(n_remaining >= size, text).otherwise(
        F.array_join(F.slice(spaced_words, 1, n_remaining.cast("int")), "")
    )
    return copies.select(
        F.col("document").withField("text", sampled_text).alias("copy")
    ).select("copy.*")


def compute_source_targets(
    sources: DataFrame, total_share: float, max_epochs: float
) -> DataFrame:
    """Add a ``target`` word count to a materialized DataFrame of ``source_size`` and ``weight``.

    Uses water-filling: the words per unit of weight increase until no additional source reaches
    its cap. Each iteration runs one aggregation over the sources.
    """
    weight = F.coalesce("weight", F.lit(0.0))
    cap = F.col("source_size") * float(max_epochs)
    words_per_weight, prev_n_uncapped = 0.0, None
    while True:
        is_uncapped = cap > weight * words_per_weight
        budget = F.sum("source_size") * total_share - F.sum(
            F.when(is_uncapped, 0).otherwise(cap)
        )
        new_words_per_weight, n_uncapped = sources.agg(
            F.try_divide(budget, F.sum(F.when(is_uncapped, weight))),
            F.count_if(is_uncapped),
        ).first()
        if new_words_per_weight is None or n_uncapped == prev_n_uncapped:
            return sources.withColumn("target", F.least(cap, weight * words_per_weight))
        words_per_weight = max(new_words_per_weight, words_per_weight)
        prev_n_uncapped = n_uncapped


def _compute_epoch_cutoffs(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Return each source's full epoch count and its partial epoch's cutoff key and word count."""
    budgets = targets.withColumn("budget", F.round("target").cast("long")).selectExpr(
        "source",
        "source_size",
        "target",
        "budget DIV greatest(source_size, 1) AS epochs",
        "budget % greatest(source_size, 1) AS rest",
    )
    running_totals = with_running_totals(sizes, ["source"], ["key"], ["size"])
    cutoff_words = F.col("rest") - (F.col("size_so_far") - F.col("size"))
    cutoffs = (
        _join_sources(running_totals, budgets, "inner")
        .filter(cutoff_words.between(1, F.col("size")))
        .select(
            "source",
            F.col("key").alias("cut_key"),
            F.col("size").alias("cut_size"),
            cutoff_words.alias("cut_words"),
        )
    )
    return _join_sources(budgets, cutoffs, "left")


def _join_sources(df: DataFrame, per_source_df: DataFrame, how: str) -> DataFrame:
    """Join on ``source`` using null-safe equality.

    Spark broadcasts the materialized per-source table if it is small, and otherwise splits skewed
    partitions.
    """
    right_df = per_source_df.withColumnRenamed("source", "other_source")
    return df.join(right_df, F.expr("source <=> other_source"), how).drop(
        "other_source"
    )
