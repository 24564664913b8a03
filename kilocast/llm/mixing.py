"""Mix sources to target weights using balanced sampling (the cube method).

If a source's target is 1.4 times its word count, each document is included once, and a second time
with probability 0.4. Independent draws would miss the target depending on which long documents
were sampled. The cube method instead applies an unbiased random update to the inclusion
probabilities, preserving the expected document and word counts, until one of them reaches 0 or 1.
Tasks repeat this on small cells of a source, longest documents first, and pass the two undecided
documents to the next level. The last two of a source, usually short, are rounded to best fit its target.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kilocast.llm.frames import (
    document_key,
    alias_columns,
    null_to_empty,
    unique_column_name,
    materialise,
    union_all,
    join_lookup,
)
from kilocast.operators.ordered import add_running_total
from kilocast.operators.skew import null_safe_join, join_lookup_table

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_PROBABILITY_TOLERANCE = 1e-9


def assign_cyclic_weights(
    docs: DataFrame, pattern: Sequence[float], source_column: str = "source"
) -> DataFrame:
    """Give each ``source`` a ``weight`` by cycling ``pattern``, in code point order, nulls last."""
    sources = materialise(docs.select(F.col(source_column).alias("source")).distinct())
    with_sort_keys = sources.withColumns(
        {"all": F.lit(0), "unnamed": F.col("source").isNull()}
    )
    ranked = add_running_total(
        with_sort_keys,
        ["all"],
        ["unnamed", "source"],
        F.lit(1),
        so_far="place",
        total="sources",
    )
    weights = F.lit([float(weight) for weight in pattern])
    return ranked.select(
        "source", weights[(F.col("place") - 1) % len(pattern)].alias("weight")
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    *,
    budget: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
    cell_rows: int = 1000,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """Add ``size`` in words, the source's ``source_size`` and ``target``, and sampled ``copies``.

    ``budget`` times the total word count is allocated by ``weights`` (``source``, ``weight``).
    Targets are capped at ``max_repeats`` times the source size, and the excess is redistributed by
    weight. The sampled word count is within half a document of each target. The sample depends
    only on the rows and ``seed``, not on row order or partitioning.

    Null is treated as a separate source, and sources without a weight are not sampled. Null or
    blank text has size 0. Rows with the same id, source and text form a single sampling unit; null
    ids are treated like any other id. Empty input returns an empty result.
    """
    if cell_rows < 4:
        raise ValueError("cell_rows must be at least 4")
    keys = {**document_key(id_column, text_column), "source": F.col(source_column)}
    word_count = F.regexp_count(null_to_empty(text_column), F.lit(_WORD_PATTERN)).cast(
        "long"
    )
    units = materialise(
        docs.groupBy(*alias_columns(keys), word_count.alias("size")).agg(
            F.count("*").alias("rows")
        )
    )
    sources = _compute_source_targets(units, weights, budget, max_repeats)

    sampling_rate = F.least(
        F.zeroifnull(F.try_divide("target", "source_size")), F.lit(max_repeats)
    )
    num_cells = F.ceil(F.col("row_count") / cell_rows)
    sampling_plan = join_lookup_table(
        units, sources, ["source"], "inner", key_counts=sources
    ).withColumns(
        {
            "draw": F.xxhash64(F.lit(seed), *keys),
            "cells": num_cells,
            "whole": F.floor(sampling_rate),
            "chance": sampling_rate - F.floor(sampling_rate),
        }
    )
    sampled = _draw_balanced_sample(
        sampling_plan.withColumn("cell", F.pmod("draw", "cells")), cell_rows
    )
    return join_lookup(
        docs,
        sampled,
        keys,
        lambda match: {
            **{name: match[name] for name in ("size", "source_size", "target")},
            "copies": (match["whole"] + match["chance"]).cast("int"),
        },
    )


def repeat_rows(df: DataFrame) -> DataFrame:
    """Build the mixture by repeating each row ``copies`` times."""
    copy_column = unique_column_name(df, "copy")
    return df.withColumn(
        copy_column, F.explode(F.array_repeat(F.lit(0), F.col("copies")))
    ).drop(copy_column)


def run_flight_phase(
    probs: np.ndarray,
    row_counts: np.ndarray,
    sizes: np.ndarray,
    rng: np.random.Generator,
) -> None:
    """Move all but two probabilities to 0 or 1, preserving expectations and row and word totals.

    ``probs[i]`` applies to ``row_counts[i]`` rows of size ``sizes[i]``. Sizes must be ascending.
    """
    while len(undecided := np.flatnonzero((probs > 0) & (probs < 1))) > 2:
        current = probs[undecided]
        direction = (
            _balanced_direction(sizes[undecided], current * (1 - current))
            / row_counts[undecided]
        )
        forward = 1 / np.maximum(direction / (1 - current), -direction / current).max()
        backward = 1 / np.maximum(-direction / (1 - current), direction / current).max()
        updated = (
            current
            + (forward if rng.random() * (forward + backward) < backward else -backward)
            * direction
        )
        probs[undecided] = np.where(
            abs(updated - updated.round()) < _PROBABILITY_TOLERANCE,
            updated.round(),
            updated,
        )


def run_landing_phase(probs: np.ndarray, word_counts: np.ndarray) -> None:
    """Round the few remaining fractional probabilities, minimising the change in expected words."""
    undecided = np.flatnonzero(probs % 1)
    probs[undecided] = min(
        product((0, 1), repeat=len(undecided)),
        key=lambda rounded: abs((rounded - probs[undecided]) @ word_counts[undecided]),
    )


def _balanced_direction(sizes: np.ndarray, variances: np.ndarray) -> np.ndarray:
    """Return a direction that adds 1 to the longest document, offset by minimal change to the rest.

    If the rest all have the same size they cannot offset a longer one, so one of them is the pivot.
    """
    pivot = 0 if sizes[0] == sizes[-2] else -1
    variances[pivot] = 0
    centred = sizes - variances @ sizes / variances.sum()
    slope = centred[pivot] / (variances @ centred**2) if sizes[0] < sizes[-1] else 0
    direction = -variances * (1 / variances.sum() + slope * centred)
    direction[pivot] = 1
    return direction


def _compute_source_targets(
    units: DataFrame, weights: DataFrame, budget: float, max_repeats: int
) -> DataFrame:
    """Compute each source's ``row_count`` (sampling units), ``source_size`` and ``target``."""
    sizes = units.groupBy("source").agg(
        F.count("*").alias("row_count"),
        F.sum(F.col("size") * F.col("rows")).alias("source_size"),
    )
    positive_weights = (
        weights.filter("weight > 0")
        .groupBy("source")
        .agg(F.max("weight").alias("weight"))
    )
    sources = materialise(null_safe_join(sizes, positive_weights, ["source"], "left"))
    # Decimal sums are order-independent, which keeps reruns deterministic.
    weight = F.zeroifnull("weight").cast("decimal(28, 12)")
    max_words = F.col("source_size") * max_repeats
    words_per_weight = 0.0
    while True:
        is_capped = (weight > 0) & (max_words <= weight * words_per_weight)
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, max_words)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        next_words_per_weight = (
            (budget * total_words - (capped_words or 0)) / float(uncapped_weight)
            if uncapped_weight
            else 0
        )
        if next_words_per_weight <= words_per_weight:
            target = F.least(max_words, weight * words_per_weight).cast("double")
            return sources.withColumn("target", target).drop("weight")
        words_per_weight = next_words_per_weight


def _draw_balanced_sample(units: DataFrame, cell_rows: int) -> DataFrame:
    """Balance each cell, then merge the undecided units into new cells until none remain."""
    fan_in = cell_rows // 2
    is_undecided = F.col("chance") % 1 > 0
    levels = []
    while not levels or not units.isEmpty():
        level = materialise(
            units.groupBy("source", "cell").applyInArrow(_balance_cell, units.schema)
        )
        levels.append(level.filter(~is_undecided))
        units = level.filter(is_undecided).withColumns(
            {
                "cell": F.floor(F.col("cell") / fan_in),
                "cells": F.ceil(F.col("cells") / fan_in),
            }
        )
    return union_all(levels)


def _balance_cell(cell: pa.Table) -> pa.Table:
    cell = cell.sort_by([("size", "ascending"), ("draw", "ascending")])
    probs, row_counts, sizes = (
        cell[c].to_numpy().astype(float) for c in ("chance", "rows", "size")
    )
    seed = [cell["draw"][0].as_py() % 2**64, cell["cells"][0].as_py()]
    run_flight_phase(probs, row_counts, sizes, np.random.default_rng(seed))
    if cell["cells"][0].as_py() == 1:
        run_landing_phase(probs, row_counts * sizes)
    return cell.set_column(cell.column_names.index("chance"), "chance", pa.array(probs))
