"""Mix sources to target weights using Pareto order sampling (Rosén, 1997).

A source whose target is 2.4 times its size first gets two guaranteed copies of every document. The
remaining 0.4 is sampled without replacement: each document has an inclusion probability, documents
are ranked by their random odds divided by their inclusion odds, and the lowest ranks are selected.
The sample size is fixed in advance, in words or in documents, rather than being random.

To avoid a full sort, each source's ranks are aggregated into about sqrt(document count) bins, and
only the bin containing the cutoff is sorted. This yields one cutoff rank per source, so the mix
can be applied without shuffling the texts.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storeline.llm.frames import WORD_PATTERN, measured
from storeline.operators.joins import lookup, skew_join
from storeline.session import materialize, stored

_SOURCE_BYTES = 256


@dataclass(frozen=True)
class MixConfig:
    """Configuration for source mixing. Sizes are word counts.

    ``weights`` is either a mapping of source to weight (unlisted sources get 0), or a sequence
    cycled over the sources in code point order, nulls last. The total target is ``budget`` times
    the corpus size. Each source is capped at ``max_copies`` times its own size, and any excess is
    redistributed to the other sources.

    ``preference`` is a SQL expression between 0 and 1 that can reference a document's ``size`` and
    its columns as ``doc.NAME``. Higher values raise the sampling probability; the default
    downweights short documents. With ``fixed_in="words"``, each source is within half a document
    of its target. With ``"documents"``, the sample has the expected document count and meets the
    word target only on average.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budget: float = 1.0
    max_copies: int = 3
    preference: str = "size / (size + 100)"
    fixed_in: Literal["words", "documents"] = "words"
    seed: int = 0


def compute_mix_allocation(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Compute how many copies of each row of ``docs`` (doc_id, text, source) go into the mix.

    Returns one row per input row with doc_id, size, source_size, target (for the source), taken
    (words across all copies), copies, source and inclusion (the inclusion probability).

    Texts that are null or have no words get zero copies. A null source is treated as a separate
    source. Random draws depend only on the seed, ID and text, so results are deterministic, null
    IDs are allowed, and duplicate rows are sampled together. Other columns are ignored, and empty
    input produces empty output.
    """
    units = stored(_build_sampling_units(docs, config).drop("doc"))
    allocated_words = F.expr("copies * size AS taken")
    return _with_copy_counts(units, _build_sampling_plans(units, config)).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        allocated_words,
        "copies",
        "source",
        "inclusion",
    )


def mix_documents(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Replicate each row of ``docs`` by its copy count from ``compute_mix_allocation``."""
    units = _build_sampling_units(docs, config)
    plans = _build_sampling_plans(stored(units.drop("doc")), config)
    return _with_copy_counts(units, plans).select(
        F.inline(F.array_repeat("doc", F.col("copies")))
    )


def _build_sampling_units(docs: DataFrame, config: MixConfig) -> DataFrame:
    hash_bits = F.shiftrightunsigned(
        F.xxhash64(F.lit(config.seed), "doc_id", "text"), 12
    )
    return docs.select(
        F.struct("*").alias("doc"),
        "doc_id",
        "source",
        F.md5(F.to_json(F.struct("source"))).alias("source_key"),
        F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0))
        .cast("long")
        .alias("size"),
        ((hash_bits + 0.5) / 2.0**52).alias("draw"),
    ).withColumn(
        "preference", F.expr(f"least(greatest(double({config.preference}), 0D), 1D)")
    )


def _source_weight(weights: Mapping[str | None, float] | Sequence[float]) -> Column:
    if isinstance(weights, Mapping):
        cases = [
            F.when(F.col("source").eqNullSafe(name), float(w))
            for name, w in weights.items()
        ]
        return F.coalesce(*cases, F.lit(0.0))
    source_index = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    return F.lit([float(weight) for weight in weights])[source_index % len(weights)]


def _compute_source_targets(units: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each source's target, split into guaranteed copies and a sampling fraction.

    Uses water-filling: sources saturate in order of capacity per unit weight. For each source,
    assuming that only the preceding ones are saturated gives a candidate share per unit weight for
    the rest. The actual share is the maximum of these candidates.
    """
    source_stats = units.groupBy("source_key", "source").agg(
        F.expr("sum(size) AS source_size"),
        F.expr("ceil(sqrt(count(*))) AS bins"),
        F.expr(
            "double(sum(cast(preference * size AS decimal(28, 6)))) AS preferred_size"
        ),
    )
    order_by = "ORDER BY try_divide(capacity, weight) NULLS LAST, source_key"
    prior_capacity = f"sum(capacity) OVER ({order_by}) - capacity"
    prior_weight = f"sum(weight) OVER ({order_by} ROWS UNBOUNDED PRECEDING) - weight"
    share = f"""try_divide({config.budget}D * sum(source_size) OVER () - ({prior_capacity}),
        if(weight > 0, sum(weight) OVER () - ({prior_weight}), 0))"""
    capacity = F.col("source_size") * config.max_copies
    return (
        source_stats.withColumns(
            {"weight": _source_weight(config.weights), "capacity": capacity}
        )
        .withColumn("share", F.expr(share))
        .withColumn(
            "target",
            F.expr("least(capacity, weight * coalesce(max(share) OVER (), 0))"),
        )
        .withColumn("rate", F.expr("coalesce(try_divide(target, source_size), 0)"))
        .selectExpr(
            "source_key",
            "source_size",
            "target",
            "bins",
            "int(floor(rate)) AS certain",
            "rate - floor(rate) AS fraction",
            "try_divide(preferred_size, source_size) AS mean_preference",
        )
    )


def _with_pareto_rank(units: DataFrame, targets: DataFrame) -> DataFrame:
    """Add ``inclusion`` and the Pareto ``rank``, which is null for rows that can't be sampled.

    Preference adjusts the probabilities around the source's sampling fraction while keeping them
    between 0 and 1 and preserving the expected word count.
    """
    probability = (
        "fraction + least(fraction, 1 - fraction) * (preference - mean_preference)"
    )
    return (
        skew_join(units, targets, ["source_key"])
        .withColumn("inclusion", F.expr(f"if(size > 0, greatest({probability}, 0), 0)"))
        .withColumn(
            "rank", F.expr("try_divide(draw * (1 - inclusion), (1 - draw) * inclusion)")
        )
    )


def _build_sampling_plans(units: DataFrame, config: MixConfig) -> DataFrame:
    """Return the source targets with each ``cutoff`` rank and whether that cutoff is inclusive."""
    targets = measured(
        materialize(_compute_source_targets(units, config)), _SOURCE_BYTES
    )
    # Increases with rank, and is uniform on [0, 1] when all inclusion probabilities are equal.
    quantile = "1 - (1 - fraction) / (1 - fraction + rank * fraction)"
    amount = {"words": "size", "documents": "1L"}[config.fixed_in]
    ranked = (
        _with_pareto_rank(units, targets)
        .filter("rank IS NOT NULL")
        .selectExpr("*", f"floor(bins * ({quantile})) AS bin", f"{amount} AS amount")
    )
    bins = ranked.groupBy("source_key", "bin").agg(
        F.expr("sum(amount) AS amount"),
        F.expr("sum(cast(inclusion * amount AS decimal(28, 6))) AS expected"),
    )
    sample_size = F.expr("double(sum(expected) OVER (PARTITION BY source_key))")
    cutoff_bins = _find_sample_cutoff(bins.withColumn("wanted", sample_size), "bin")
    cutoff_bins = measured(materialize(cutoff_bins.drop("amount")), _SOURCE_BYTES)
    ranks = skew_join(ranked, cutoff_bins, ["source_key", "bin"])
    ranks = ranks.groupBy("source_key", "wanted", "rank").agg(
        F.expr("sum(amount) AS amount")
    )
    cutoffs = _find_sample_cutoff(ranks, "rank").selectExpr(
        "source_key", "rank AS cutoff", "2 * wanted >= amount AS takes_cutoff"
    )
    return measured(materialize(lookup(targets, cutoffs, "source_key")), _SOURCE_BYTES)


def _find_sample_cutoff(df: DataFrame, order_col: str) -> DataFrame:
    """Return the row per source at which the running total of ``amount`` reaches ``wanted``.

    In the result, ``wanted`` is the amount still needed from that row.
    """
    prior_total = F.sum("amount").over(
        Window.partitionBy("source_key").orderBy(order_col)
    ) - F.col("amount")
    remaining = df.select(
        "source_key",
        order_col,
        "amount",
        (F.col("wanted") - prior_total).alias("wanted"),
    )
    return remaining.filter("wanted > 0 AND wanted <= amount")


def _with_copy_counts(units: DataFrame, plans: DataFrame) -> DataFrame:
    is_sampled = "if(rank < cutoff OR rank = cutoff AND takes_cutoff, 1, 0)"
    copies = F.expr(f"if(size > 0, certain + {is_sampled}, 0)")
    return _with_pareto_rank(units, plans).withColumn("copies", copies)
