"""Customer reports, keyed by normalized account name. `contracts` come from `operators.contracts.drop_footer`."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    greatest,
    least,
    length,
    lit,
    log1p,
    sha1,
    stddev_pop,
    zeroifnull,
)

from wattledger.functions import terms
from wattledger.functions.columns import with_optimizer_barrier
from wattledger.operators.components import connected_components
from wattledger.operators.edit_distance import fuzzy_self_join
from wattledger.operators.ordered import group_aggregate, with_group_totals
from wattledger.scratch import materialize

SEGMENT_MEASURES = ("meter_count", "contract_count", "mwh", "total")
MIN_SEGMENT_SHARE = 0.02
MAX_FITS = 3


def _select_with_customer(contracts: DataFrame, *columns: Column) -> DataFrame:
    return contracts.select(with_optimizer_barrier(terms.customer()), *columns).filter(
        col("customer") != ""
    )


def customer_groups(contracts: DataFrame) -> DataFrame:
    """Group customers into connected components by shared meters, with each group's minimum name, size and meter count.

    Each meter links its customers to a single hub customer rather than pairwise, and is counted only for that hub.
    """
    node = sha1("customer")
    customer_meters = materialize(
        _select_with_customer(contracts, terms.meter()).distinct()
    ).withColumn("node", node)
    hub_agg = {"hub": group_aggregate(F.min, col("node"))}
    edges = with_group_totals(
        customer_meters.dropna(subset="meter"), ["meter"], ["node"], hub_agg
    ).select("node", "hub")
    components = connected_components(
        edges.filter(col("node") != col("hub")).distinct().toDF("a", "b")
    )

    hub_meter_counts = (
        customer_meters.dropna(subset="meter")
        .groupBy("meter")
        .agg(F.min("node").alias("node"))
        .groupBy("node")
        .count()
    )
    members = (
        customer_meters.select("customer", "node")
        .distinct()
        .join(components, "node", "left")
        .join(hub_meter_counts, "node", "left")
        .select(
            "customer",
            coalesce("component", "node").alias("group"),
            zeroifnull("count").alias("meters"),
        )
    )
    group_aggs = {
        "group_key": group_aggregate(F.min, col("customer")),
        "customer_count": group_aggregate(F.sum, lit(1)),
        "meter_count": group_aggregate(F.sum, col("meters")),
    }
    return with_group_totals(
        materialize(members), ["group"], ["customer"], group_aggs
    ).select("customer", *group_aggs)


def similar_customers(
    contracts: DataFrame, max_distance: int = 2, min_length: int = 10
) -> DataFrame:
    """Find all customer pairs within `max_distance` edits. Names below `min_length` are skipped to avoid false matches."""
    names = (
        _select_with_customer(contracts)
        .filter(length("customer") >= min_length)
        .distinct()
    )
    return fuzzy_self_join(names.toDF("text"), max_distance).toDF(
        "customer_a", "customer_b", "distance"
    )


def frequent_customers(
    contracts: DataFrame, support_denominator: int = 500
) -> DataFrame:
    """Return customers with at least 1 / `support_denominator` of all contracts. The counts are exact."""
    counts = materialize(
        _select_with_customer(contracts)
        .groupBy("customer")
        .agg(count("*").alias("contract_estimate"))
    )
    with_total = counts.withColumn(
        "all_contracts", counts.agg(F.sum("contract_estimate")).scalar()
    )
    return with_total.filter(
        col("contract_estimate") * support_denominator >= col("all_contracts")
    )


def _fit_segments(features: DataFrame, num_segments: int, seed: int) -> KMeansModel:
    """Fit k-means, retrying with a new seed if a cluster holds only a few outliers. Return the lowest-cost model."""
    models = []
    for attempt in range(MAX_FITS):
        models.append(
            KMeans(k=num_segments, seed=seed + attempt, maxIter=50, tol=0.01).fit(
                features
            )
        )
        sizes = models[-1].summary.clusterSizes
        if min(sizes) >= MIN_SEGMENT_SHARE * sum(sizes):
            break
    return min(models, key=lambda model: model.summary.trainingCost)


def customer_segments(
    contracts: DataFrame, num_segments: int = 5, seed: int = 1
) -> DataFrame:
    """Cluster customers by k-means on the standardised logarithms of `SEGMENT_MEASURES`.

    Segments are numbered from the smallest customers to the largest.
    """
    customers = materialize(
        _select_with_customer(contracts, terms.meter(), terms.mwh(), terms.amount())
        .groupBy("customer")
        .agg(
            count_distinct("meter").alias("meter_count"),
            count("*").alias("contract_count"),
            zeroifnull(F.sum("mwh")).alias("mwh"),
            F.sum("amount").alias("total"),
        )
    )
    # Cap each measure so that a sum that overflowed to infinity cannot corrupt every distance.
    log_cols = [
        log1p(greatest(least(measure, lit(1e308)), lit(0.0)))
        for measure in SEGMENT_MEASURES
    ]
    means, stddevs = customers.agg(
        array(*map(avg, log_cols)), array(*map(stddev_pop, log_cols))
    ).first()
    if not any(stddevs):
        return customers.withColumn("segment", lit(0))

    scaled = (
        (log_col - mean) / stddev if stddev else lit(0.0)
        for log_col, mean, stddev in zip(log_cols, means, stddevs)
    )
    features = customers.withColumn("features", array_to_vector(array(*scaled)))
    model = _fit_segments(features, num_segments, seed)
    sorted_clusters = sorted(
        range(len(model.clusterCenters())),
        key=lambda cluster: model.clusterCenters()[cluster].sum(),
    )
    segment = (array_position(lit(sorted_clusters), col("prediction")) - 1).cast("int")
    return model.transform(features).select(
        "customer", *SEGMENT_MEASURES, segment.alias("segment")
    )
