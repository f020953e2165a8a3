"""Sample a corpus so that its tokens meet target shares by source, language and topic simultaneously.

Tokens are summed per cell, a combination of one value from each axis. Iterative proportional fitting (Deming and
Stephan, 1940) rakes the cells to the target marginals, and each document is sampled with its cell's probability.
An axis may have any cardinality. The cells are raked in memory if their table is measured to be small enough;
otherwise the same steps run as distributed joins.
"""

import warnings
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    greatest,
    isnull,
    least,
    lit,
    sign,
    struct,
    try_divide,
    when,
)
from pyspark.sql.types import StructType

from wattledger.llm.sampling import uniform_draw
from wattledger.operators.lookups import fits_broadcast, broadcast_or_salted_join
from wattledger.partitions import hash_salt
from wattledger.scratch import materialize, create_scratch_folder, scratch_scope

# The target weight of each value, per axis: a mapping, or a DataFrame with one row per `value` and its `weight`.
# `OTHER_VALUES` represents null and all unlisted values as a single group.
Targets = Mapping[str, Mapping[object, float] | DataFrame]
OTHER_VALUES = None
TOLERANCE, MAX_SWEEPS = 1e-6, 300
MAX_FACTOR = 1e100


class MissedTargets(UserWarning):
    """Raking did not meet all target marginals. They conflict, or require more tokens than some cells contain."""


def _warn_missed_targets(error: float, budget: float) -> None:
    message = f"After {MAX_SWEEPS} sweeps, {error / budget / 2:.3%} of the tokens miss their target on some axis."
    warnings.warn(MissedTargets(message), stacklevel=3)


def _non_negative_tokens() -> Column:
    return greatest(col("n_tokens"), lit(0))


def tempered_targets(rows: DataFrame, exponents: Mapping[str, float]) -> Targets:
    """Weight each value by its `n_tokens` raised to the axis's exponent: 1 keeps the shares, and 0 makes them equal.

    Every value that has tokens gets its own weight, including null.
    """
    targets = {}
    for axis, exponent in exponents.items():
        totals = rows.groupBy(col(axis).alias("value")).agg(
            F.sum(_non_negative_tokens()).alias("n")
        )
        targets[axis] = totals.filter(col("n") > 0).select(
            "value", F.pow("n", lit(exponent)).alias("weight")
        )
    return targets


def _allocate_budget(
    supply: np.ndarray, weight: np.ndarray, budget: float
) -> np.ndarray:
    """Allocate the budget by weight, capping each value at its supply and redistributing the shortfall."""
    is_capped = supply == 0
    while not is_capped.all():
        allocation = (
            weight * (budget - supply[is_capped].sum()) / weight[~is_capped].sum()
        )
        if (allocation < supply)[~is_capped].all():
            return np.where(is_capped, supply, allocation)
        is_capped |= allocation >= supply
    return supply


def _scale_to_budget(
    whole: float, sampled: float, rest: float, budget: float
) -> tuple[float, float, float]:
    """Compute the adjustment that makes raked cells sum to the budget, even if some marginals could not be met.

    The cells of capped values contain `whole` tokens. The other cells contain `rest` tokens, of which `sampled` are
    selected. Return the probability of the former, and a slope and an offset for the probabilities of the latter.
    """
    remaining_budget = min(budget - whole, rest)
    if remaining_budget <= 0:
        return min(budget / whole, 1.0), 0.0, 0.0
    if remaining_budget <= sampled:
        return 1.0, remaining_budget / sampled, 0.0
    offset = (remaining_budget - sampled) / (rest - sampled)
    return 1.0, 1 - offset, offset


def rake(
    tokens: np.ndarray, cells: np.ndarray, weights: Sequence[np.ndarray], budget: float
) -> np.ndarray:
    """Return each cell's sampling probability, given its `tokens` and its values (one row of `cells` per axis).

    Sampling is without replacement. A value that cannot supply its share of `budget` tokens is kept in full, and the
    other values on its axis cover the shortfall. If the targets conflict or require too much of some cells, the
    budget is still met, the marginals that raking ends at are used instead, and `MissedTargets` reports the error.
    """
    is_eligible = np.all(
        [weight[values] > 0 for values, weight in zip(cells, weights)], axis=0
    )
    tokens = tokens * is_eligible
    if not tokens.any() or budget <= 0:
        return np.zeros(len(tokens))
    if budget >= tokens.sum():
        return is_eligible.astype(float)
    supplies = [
        np.bincount(values, tokens, len(weight))
        for values, weight in zip(cells, weights)
    ]
    targets = [
        _allocate_budget(supply, weight, budget)
        for supply, weight in zip(supplies, weights)
    ]
    capped_masks = [
        (target >= supply) & (supply > 0) for target, supply in zip(targets, supplies)
    ]
    is_capped = np.any(
        [mask[values] for values, mask in zip(cells, capped_masks)], axis=0
    )
    factors = np.ones(len(tokens))
    for _ in range(MAX_SWEEPS):
        error = 0
        for values, target in zip(cells, targets):
            marginal = np.bincount(
                values,
                tokens * np.where(is_capped, 1, np.minimum(factors, 1)),
                len(target),
            )
            ratio = np.divide(target, marginal, out=np.sign(target), where=marginal > 0)
            factors = np.minimum(factors * ratio[values], MAX_FACTOR)
            error = max(error, np.abs(marginal - target).sum())
        if error <= TOLERANCE * budget:
            break
    else:
        _warn_missed_targets(error, budget)
    probs = np.minimum(factors, 1)
    uncapped_tokens = tokens * ~is_capped
    capped_prob, slope, offset = _scale_to_budget(
        tokens @ is_capped, uncapped_tokens @ probs, uncapped_tokens.sum(), budget
    )
    return np.where(is_capped, capped_prob, slope * probs + offset) * is_eligible


def _allocate_budget_distributed(
    cells: DataFrame, group: str, budget: float
) -> DataFrame:
    """Distributed `_allocate_budget`: return each `group` value's `goal` and whether it is capped (`scarce`)."""
    aggs = F.sum("tokens").alias("supply"), F.max(f"{group}.weight").alias("weight")
    values = materialize(cells.groupBy(group).agg(*aggs))
    scale = 0.0
    while True:
        is_capped = col("weight") * scale >= col("supply")
        capped_supply, uncapped_weight = values.agg(
            F.sum(when(is_capped, values.supply)),
            F.sum(when(~is_capped, values.weight)),
        ).first()
        if (
            uncapped_weight is None
            or (next_scale := (budget - (capped_supply or 0)) / uncapped_weight)
            <= scale
        ):
            target = least("supply", col("weight") * scale)
            return values.select(group, target.alias("goal"), is_capped.alias("scarce"))
        scale = next_scale


def _rake_distributed(
    cells: DataFrame, groups: Sequence[str], token_share: float
) -> DataFrame:
    """Distributed `rake` for any number of cells. Only global aggregates are collected to the driver."""
    tokens = col("tokens")
    is_eligible = array_min(array(*(f"{group}.weight" for group in groups))) > 0
    budget, supply = cells.agg(
        token_share * F.sum(tokens), F.sum(when(is_eligible, tokens))
    ).first()
    if not supply or budget <= 0:
        return cells.select("_cell", lit(0.0).alias("probability"))
    if budget >= supply:
        return cells.select("_cell", is_eligible.cast("double").alias("probability"))
    targets = {
        group: _allocate_budget_distributed(cells.filter(is_eligible), group, budget)
        for group in groups
    }
    raked = cells.filter(is_eligible).withColumns(
        {"whole": lit(False), "factor": lit(1.0)}
    )
    for group in groups:
        raked = broadcast_or_salted_join(
            raked, targets[group], [group], "part"
        ).withColumnRenamed("goal", f"{group}_goal")
        raked = materialize(
            raked.withColumn("whole", col("whole") | col("scarce")).drop("scarce")
        )

    is_capped = col("whole")
    prob = least("factor", lit(1.0))
    marginal = F.sum(when(is_capped, tokens).otherwise(tokens * prob))
    spark = cells.sparkSession
    checkpoint_dir = create_scratch_folder(cells.sparkSession)
    for sweep in range(MAX_SWEEPS):
        # Sweeps alternate between two checkpoint paths and release all other intermediate data as they finish.
        error = 0
        checkpoint_path = f"{checkpoint_dir}/{sweep % 2}"
        with scratch_scope(spark):
            for group in groups:
                target = F.max(f"{group}_goal")
                ratio = coalesce(try_divide(target, marginal), sign(target))
                ratios = materialize(
                    raked.groupBy(group).agg(
                        ratio.alias("step"), F.abs(marginal - target).alias("miss")
                    )
                )
                error = max(error, ratios.agg(F.sum("miss")).first()[0])
                raked = broadcast_or_salted_join(
                    raked, ratios.drop("miss"), [group], "part"
                )
                factor = least(col("factor") * col("step"), lit(MAX_FACTOR))
                raked = raked.withColumn("factor", factor).drop("step")
                if group != groups[-1]:
                    raked = materialize(raked)
            raked.write.parquet(checkpoint_path, mode="overwrite")
        raked = spark.read.schema(raked.schema).parquet(checkpoint_path)
        if error <= TOLERANCE * budget:
            break
    else:
        _warn_missed_targets(error, budget)
    uncapped_tokens = tokens * (~is_capped).cast("int")
    totals = raked.agg(
        F.sum(tokens - uncapped_tokens),
        F.sum(uncapped_tokens * prob),
        F.sum(uncapped_tokens),
    ).first()
    capped_prob, slope, offset = _scale_to_budget(*totals, budget)
    cell_probs = raked.select(
        "_cell",
        when(is_capped, capped_prob)
        .otherwise(slope * prob + offset)
        .alias("probability"),
    )
    return cell_probs.union(cells.filter(~is_eligible).select("_cell", lit(0.0)))


def _rake_in_memory(
    cells: DataFrame, groups: Sequence[str], token_share: float
) -> DataFrame:
    """Run `rake` on the driver, for a table of cells that is small enough to collect."""
    collected = cells.coalesce(1).sortWithinPartitions("_cell").toArrow()
    value_indices = []
    weights = []
    for group in groups:
        value, weight = collected[group].combine_chunks().flatten()
        value_indices.append(value.dictionary_encode("encode").indices.to_numpy())
        weights.append(
            weight.to_numpy()[np.unique(value_indices[-1], return_index=True)[1]]
        )
    tokens = collected["tokens"].to_numpy()
    probability = rake(
        tokens, np.array(value_indices), weights, token_share * tokens.sum()
    )
    return cells.sparkSession.createDataFrame(
        pa.table({"_cell": collected["_cell"], "probability": probability})
    )


def _with_group(
    cells: DataFrame, axis: str, weights: Mapping[object, float] | DataFrame, group: str
) -> DataFrame:
    """Add the struct column `group`: the `value` whose marginal a cell counts towards on `axis`, and its `weight`."""
    cells = cells.withColumn("value", col("_cell")[axis])
    if not isinstance(weights, DataFrame):
        schema = (
            StructType()
            .add("value", cells.schema["value"].dataType)
            .add("weight", "double")
        )
        weights = cells.sparkSession.createDataFrame(
            zip(weights, map(float, weights.values())), schema
        )
    weights = materialize(weights.select("value", col("weight").cast("double")))
    other_weight = (
        weights.filter(isnull("value")).agg(F.sum("weight")).first()[0] or 0.0
    )
    listed_value = when(col("weight").isNotNull(), col("value"))
    weight = coalesce("weight", lit(other_weight))
    joined = broadcast_or_salted_join(cells, weights, ["value"], "part", "left")
    return joined.withColumn(
        group, struct(listed_value.alias("value"), weight.alias("weight"))
    ).drop("value", "weight")


def mix_to_targets(
    rows: DataFrame, targets: Targets, token_share: float = 0.7, seed: int = 0
) -> DataFrame:
    """Return `doc_id`, the axis columns, `n_tokens`, `probability` and `kept` for every row.

    In expectation, the kept rows contain `token_share` of all `n_tokens`, provided the weighted values have enough,
    and meet the `targets` as closely as `rake` can. A value without a weight is never kept, and the weight of a value
    absent from the data is redistributed. Null or negative `n_tokens` count as 0.

    The random draw depends only on `doc_id` and `seed`, so rows with the same id, or a null id, get the same draw.
    Other columns are ignored.
    """
    docs = rows.select(
        "doc_id",
        *targets,
        _non_negative_tokens().alias("n_tokens"),
        struct(*targets).alias("_cell"),
    )
    cells = docs.groupBy("_cell").agg(F.sum("n_tokens").cast("double").alias("tokens"))
    cells = cells.withColumn("part", hash_salt("_cell"))
    groups = [f"axis_{n}" for n in range(len(targets))]
    for group, (axis, weights) in zip(groups, targets.items()):
        cells = _with_group(cells, axis, weights, group)
    cells = materialize(cells)
    cell_probs = (_rake_in_memory if fits_broadcast(cells) else _rake_distributed)(
        cells, groups, token_share
    )
    joined = broadcast_or_salted_join(
        docs.withColumn("_part", hash_salt("doc_id")), cell_probs, ["_cell"], "_part"
    )
    return joined.drop("_cell", "_part").withColumn(
        "kept", uniform_draw("doc_id", f"mix {seed}") < col("probability")
    )
