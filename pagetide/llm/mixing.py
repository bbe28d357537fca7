"""Mix sources to target weights using Pareto order sampling.

Each source is first replicated as many whole times as fit in its target. The remainder is a
fixed-size sample with unequal probabilities: documents are ranked by random odds divided by
their inclusion odds, and the smallest ranks are selected. See Rosén, "On Sampling with
Probability Proportional to Size" (1997).

To avoid sorting a whole source, ranks are bucketed into bands, and only the band containing the
cutoff is sorted. Each row then compares its own rank with its source's cutoff, so texts are not
shuffled as long as the per-source table is small enough to broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_repeat,
    asc_nulls_last,
    col,
    explode,
    expr,
    greatest,
    lit,
    row_number,
    struct,
)

from pagetide.functions.aggregates import named_exprs
from pagetide.llm.texts import unpack_row, unique_column_name
from pagetide.operators.joins import skew_aware_join
from pagetide.workspace import materialize, materialize_with_cleanup

# Null-safe join key: structs with null fields compare equal, so null is a regular source.
_SOURCE_KEY_SQL = "struct(source) AS key"
# The cutoff rank approaches 1 as the sample grows. About a thousand bands cover all ranks, and
# they narrow toward 1 so that the cutoff band for a sample of n has fewer than sqrt(n) rows.
_RANK_BAND_SQL = "floor(32 * asinh(1e6 * ln(rank)))"
_BAND_KEY = ["key", "draw", "band"]


def assign_cyclic_weights(docs: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` by cycling ``pattern`` in name order, nulls last."""
    source_index = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    weight = array(*(lit(float(value)) for value in pattern))[
        source_index % len(pattern)
    ]
    return docs.select("source").distinct().withColumn("weight", weight)


def mix_sources(
    docs: DataFrame,
    size: Column | str,
    weights: DataFrame,
    budget: float = 1.0,
    max_copies: int = 4,
    size_power: float = 0.5,
    draws: int = 16,
    seed: int = 0,
) -> DataFrame:
    """Add ``size``, ``source_size``, ``target`` and each row's number of ``copies`` in the mix.

    A total of ``budget`` times the corpus size is allocated in proportion to ``weights``, which
    has a ``weight`` per ``source``. Each target is capped at ``max_copies`` times the source
    size, and the excess is redistributed by weight. Null is treated as a regular source. Sources
    without a positive weight get no copies.

    The probability of an extra copy is proportional to the document's size raised to
    ``size_power``, capped at 1; a power of 0 samples uniformly. Each source generates ``draws``
    samples with the same number of documents and uses the one closest to its target.

    Null and negative sizes are treated as 0, and such documents never get an extra copy. Rows
    with the same id, source and size are sampled together. The result is deterministic for the
    same rows and ``seed``.
    """
    keyed_docs = docs.select(
        struct("*").alias("row"),
        expr(_SOURCE_KEY_SQL),
        "doc_id",
        greatest(size, lit(0)).cast("bigint").alias("size"),
    )
    inclusion_prob_sql = (
        f"IF(size > 0, least(1, scale * pow(size, {size_power})), 0) AS chance"
    )

    def build_sampling_plan() -> DataFrame:
        sampling_units = materialize(
            keyed_docs.groupBy("key", "doc_id", "size").agg(
                *named_exprs(mass="sum(size)")
            )
        )
        targets = _compute_source_targets(sampling_units, weights, budget, max_copies)
        source_params = materialize(
            _with_sampling_scales(sampling_units, targets, size_power)
        )
        inclusion_probs = skew_aware_join(
            sampling_units, source_params, ["key"], ["doc_id"]
        ).selectExpr(*sampling_units.columns, inclusion_prob_sql)
        return source_params.join(
            _compute_rank_cutoffs(inclusion_probs, draws, seed), "key", "left"
        )

    is_sampled_sql = (
        f"chance = 1 OR (chance > 0 AND {_pareto_rank_sql(seed)} <= cutoff)"
    )
    docs_with_copies = (
        skew_aware_join(
            keyed_docs,
            materialize_with_cleanup(build_sampling_plan),
            ["key"],
            ["doc_id"],
        )
        .selectExpr("*", inclusion_prob_sql)
        .selectExpr("*", f"whole_copies + IF({is_sampled_sql}, 1, 0) AS copies")
    )
    return unpack_row(docs_with_copies, "size", "source_size", "target", "copies")


def repeat_rows(df: DataFrame, copies_col: str = "copies") -> DataFrame:
    """Repeat each row by the count in ``copies_col``, dropping rows with a count of zero."""
    temp_col = unique_column_name(df.columns, "copy")
    explode_expr = explode(array_repeat(lit(0), col(copies_col).cast("int")))
    return df.withColumn(temp_col, explode_expr).drop(temp_col)


def _compute_source_targets(
    sampling_units: DataFrame, weights: DataFrame, budget: float, max_copies: int
) -> DataFrame:
    """Compute each source's size and target, splitting the target into copies and a remainder."""
    source_weights = weights.groupBy(expr(_SOURCE_KEY_SQL)).agg(
        *named_exprs(weight="double(sum(weight))")
    )
    sources = (
        sampling_units.groupBy("key")
        .agg(*named_exprs(source_size="sum(mass)"))
        .join(source_weights, "key", "left")
        .selectExpr(
            "key",
            "source_size",
            "greatest(weight, 0) AS slope",
            f"IF(weight > 0, {max_copies} * source_size, 0) AS cap",
            f"double({budget}) * sum(source_size) OVER () AS amount",
        )
    )
    return (
        _with_water_filling_level(sources, per="")
        .selectExpr("key", "source_size", "least(cap, level * slope) AS target")
        .selectExpr(
            "*", "coalesce(floor(try_divide(target, source_size)), 0) AS whole_copies"
        )
        .selectExpr("*", "target - whole_copies * source_size AS amount")
    )


def _with_sampling_scales(
    sampling_units: DataFrame, targets: DataFrame, size_power: float
) -> DataFrame:
    """Add the probability ``scale`` at which a source's expected sample mass is its remainder."""
    size_groups = (
        sampling_units.groupBy("key", "size")
        .agg(*named_exprs(cap="sum(mass)"))
        .selectExpr("key", "cap", f"cap * pow(size, {size_power}) AS slope")
    )
    return (
        _with_water_filling_level(
            size_groups.join(targets, "key"), per="PARTITION BY key"
        )
        .groupBy("key", "source_size", "target", "whole_copies")
        .agg(*named_exprs(scale="coalesce(max(level), 0)"))
    )


def _with_water_filling_level(df: DataFrame, per: str) -> DataFrame:
    """Add the ``level`` at which min(``cap``, level * ``slope``) sums to ``amount``.

    Each row solves the equation assuming that only the rows that saturate before it are capped.
    A wrong assumption overestimates the sum and underestimates the level, so the maximum
    candidate is the solution.
    """
    running_frame = "ROWS UNBOUNDED PRECEDING"
    capped_total_sql = f"sum(cap) OVER ({per} ORDER BY try_divide(cap, slope), cap {running_frame}) - cap"
    uncapped_slope_sql = (
        f"sum(slope) OVER ({per} ORDER BY filled DESC, cap DESC {running_frame})"
    )
    return (
        df.selectExpr("*", f"{capped_total_sql} AS filled")
        .selectExpr("*", f"try_divide(amount - filled, {uncapped_slope_sql}) AS guess")
        .selectExpr(*df.columns, f"max(guess) OVER ({per}) AS level")
    )


def _compute_rank_cutoffs(
    inclusion_probs: DataFrame, draws: int, seed: int
) -> DataFrame:
    """Return each source's best ``draw`` and the rank of the last document sampled in it."""
    candidates = inclusion_probs.filter("chance > 0 AND chance < 1")
    ranked = candidates.selectExpr(
        "*", f"explode(sequence(1, {draws})) AS draw"
    ).selectExpr(
        "key",
        "draw",
        "chance",
        "mass",
        f"{_pareto_rank_sql(seed)} AS rank",
        f"{_RANK_BAND_SQL} AS band",
    )
    cutoff_band_rows = skew_aware_join(
        ranked, materialize(_find_cutoff_bands(ranked)), _BAND_KEY, ["rank"], "inner"
    )
    running_window = f"OVER (PARTITION BY {', '.join(_BAND_KEY)} ORDER BY rank)"
    samples = (
        cutoff_band_rows.selectExpr(
            "*",
            f"row_number() {running_window} AS place",
            f"sum(mass) {running_window} AS taken",
        )
        .filter("place = rows_due")
        .selectExpr(
            "key", "struct(abs(taken - mass_due), draw, rank AS cutoff) AS sample"
        )
    )
    best_samples = samples.groupBy("key").agg(*named_exprs(best="min(sample)"))
    return best_samples.select("key", "best.draw", "best.cutoff")


def _find_cutoff_bands(ranked: DataFrame) -> DataFrame:
    """Find each sample's cutoff band, with the row count and mass still needed at its start."""
    # Cast to decimal so that sums do not depend on row order.
    decimal_prob_sql = "CAST(chance AS decimal(13, 12))"
    band_stats = ranked.groupBy(*_BAND_KEY).agg(
        *named_exprs(rows="count(*)", rows_expected=f"sum({decimal_prob_sql})"),
        *named_exprs(mass="sum(mass)", mass_expected=f"sum({decimal_prob_sql} * mass)"),
    )
    total_window = "OVER (PARTITION BY key, draw)"
    running_window = "OVER (PARTITION BY key, draw ORDER BY band)"
    return (
        band_stats.selectExpr(
            *_BAND_KEY,
            "rows",
            f"round(sum(rows_expected) {total_window}) - sum(rows) {running_window} + rows AS rows_due",
            f"sum(mass_expected) {total_window} - sum(mass) {running_window} + mass AS mass_due",
        )
        .filter("rows_due BETWEEN 1 AND rows")
        .drop("rows")
    )


def _pareto_rank_sql(seed: int) -> str:
    """Return SQL for a document's Pareto rank in a draw: random odds divided by inclusion odds."""
    random_bits = f"shiftrightunsigned(xxhash64({seed}, draw, doc_id, size), 12)"
    uniform = f"(({random_bits} + 0.5D) / {2**52})"
    return f"try_divide({uniform} * (1 - chance), (1 - {uniform}) * chance)"
