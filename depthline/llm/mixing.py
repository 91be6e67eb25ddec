"""Upsample or downsample sources so that each makes up its target share of a corpus."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from depthline.llm.frames import nest_row, unnest_row, uniform
from depthline.plans.lookups import join_lookup
from depthline.session import checkpoint_to_shared_storage

# Adds a `weight` column to a DataFrame that has one row per `source`.
Weighting = Callable[[DataFrame], DataFrame]

# Words are delimited by ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def named_weights(weights: Mapping[str | None, float]) -> Weighting:
    """Assign weights by source name. Unlisted sources get weight 0."""

    def add_weights(sources: DataFrame) -> DataFrame:
        cases = (
            F.when(F.col("source").eqNullSafe(name), value)
            for name, value in weights.items()
        )
        return sources.withColumn("weight", F.coalesce(*cases, F.lit(0.0)))

    return add_weights


def round_robin_weights(weights: Sequence[float]) -> Weighting:
    """Assign weights round-robin to the sources in code point order, with the null source last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        ordered = sources.orderBy(F.col("source").asc_nulls_last())
        partitioned = checkpoint_to_shared_storage(
            ordered.withColumn("part", F.spark_partition_id())
        )
        running_count = F.sum("count").over(Window.orderBy("part"))
        offsets = (
            partitioned.groupBy("part")
            .count()
            .select("part", (running_count - F.col("count")).alias("n"))
        )
        partition_window = Window.partitionBy("part").orderBy(
            F.col("source").asc_nulls_last()
        )
        source_index = F.col("n") + F.row_number().over(partition_window) - 1
        weight = F.lit([float(value) for value in weights])[source_index % len(weights)]
        return partitioned.join(offsets, "part").select(
            *sources.columns, weight.alias("weight")
        )

    return add_weights


def plan_mix(
    documents: DataFrame,
    weighting: Weighting,
    size: Column | None = None,
    budget: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Annotate each ``(doc_id, text, source)`` row with its number of ``copies`` in the mix.

    A total of ``budget`` times the corpus size is allocated to the sources by weight. Each
    ``target`` is capped at ``max_repeats`` times its ``source_size``, and the excess is
    redistributed to the other sources by weight. With ``rate = target / source_size``, a document
    gets ``floor(rate)`` copies, plus one with probability equal to the fractional part. Sampling
    uses a hash of the seed, id and text, so it is deterministic. ``size`` is the document size
    expression and defaults to the word count.

    A null source is treated like any other. Null and empty texts have size 0 and are sampled at
    their source's rate; sources with size 0 or weight 0 get no copies. Long texts are not
    truncated. Duplicate rows each count towards the size and get the same random draw, and a null
    id is hashed like any other. Existing ``size``, ``source_size``, ``target``, ``rate`` and
    ``copies`` columns are overwritten. Empty input gives an empty result.
    """
    plan = _build_mix_plan(documents, weighting, size, budget, max_repeats, seed)
    return unnest_row(plan, "size", "source_size", "target", "rate", "copies")


def mix_sources(
    documents: DataFrame,
    weighting: Weighting,
    size: Column | None = None,
    budget: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Resample documents according to :func:`plan_mix`, leaving their columns unchanged."""
    plan = _build_mix_plan(documents, weighting, size, budget, max_repeats, seed)
    return unnest_row(
        plan.select("row", F.explode(F.array_repeat(F.lit(0), F.col("copies"))))
    )


def _build_mix_plan(
    documents: DataFrame,
    weighting: Weighting,
    size: Column | None,
    budget: float,
    max_repeats: int,
    seed: int,
) -> DataFrame:
    size = F.regexp_count("text", F.lit(WORD_PATTERN)) if size is None else size
    size = F.greatest(size.cast("long"), F.lit(0))
    sizes = checkpoint_to_shared_storage(
        documents.groupBy("source").agg(F.sum(size).alias("source_size"))
    )
    sources = checkpoint_to_shared_storage(weighting(sizes))
    scale = _target_per_weight(sources, budget, max_repeats)
    target = F.least(F.col("weight") * scale, F.col("source_size") * float(max_repeats))
    # Arrays containing null compare equal, so wrapping the source makes the join null-safe.
    join_key = F.array("source")
    rates = sources.select(
        join_key.alias("key"),
        "source_size",
        target.alias("target"),
        F.coalesce(F.try_divide(target, "source_size"), F.lit(0.0)).alias("rate"),
    )
    rows = nest_row(
        documents, key=join_key, size=size, draw=uniform(F.lit(seed), "doc_id", "text")
    )
    base_copies = F.floor("rate")
    copies = base_copies + (F.col("draw") < F.col("rate") - base_copies).cast("int")
    return join_lookup(rows, rates, "key", "draw").withColumn(
        "copies", copies.cast("int")
    )


def _target_per_weight(sources: DataFrame, budget: float, max_repeats: int) -> float:
    """Compute the target size per unit of weight, redistributing the excess of capped sources."""
    scale = 0.0
    while True:
        max_target = F.col("source_size") * max_repeats
        is_capped = max_target <= F.col("weight") * scale
        total_size, capped_size, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, max_target).otherwise(0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if (
            not uncapped_weight
            or (next_scale := (budget * total_size - capped_size) / uncapped_weight)
            <= scale
        ):
            return scale
        scale = next_scale
