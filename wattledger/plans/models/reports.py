"""Prediction reports.

`contracts` come from `operators.contracts.drop_footer`, or from `number_contracts` when the supplier is needed.

Every row is assigned a `subset`. Models are fitted on 'train' rows only, evaluated on 'test' rows, and
used to predict the unlabelled 'score' rows. The split is based on the meter's last digit, so
duplicates of a deal never leak between the train and test sets.
"""

from collections import Counter, defaultdict
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    exp,
    greatest,
    isnull,
    least,
    lit,
    log,
    regexp_extract,
    right,
    when,
)

from wattledger.functions import terms
from wattledger.functions.columns import with_optimizer_barrier
from wattledger.functions.numbers import to_number
from wattledger.functions.text import null_to_empty
from wattledger.operators.accounts import is_internal
from wattledger.operators.contracts import ROW_KEY
from wattledger.operators.ordered import group_aggregate, with_group_totals
from wattledger.plans.deals.reports import supplied_deals
from wattledger.rules import DEFAULT_RULES, ImportRules
from wattledger.scratch import materialize, create_scratch_folder

DEAL_TYPES = ("CONQUETE", "RENOUVELLEMENT", "VENTE ADDITIONNELLE")
# Categorical features are hashed into this many buckets, which bounds model size regardless of cardinality.
LABEL_HASH_BUCKETS = 512


def _assign_split(has_label: Column) -> Column:
    is_holdout = right("meter", lit(1)).isin("8", "9")
    return (
        when(~has_label, "score")
        .when(is_holdout, "test")
        .otherwise("train")
        .alias("subset")
    )


def _training_rows(examples: DataFrame) -> DataFrame:
    return examples.filter(col("subset") == "train")


def _log_size_features(rules: ImportRules) -> list[Column]:
    """Return `log_mwh` and `log_months`, ignoring unit suffixes. Values outside the plausible ranges in `rules` are null."""

    def log_transform(field: str, valid_range: tuple[float, float]) -> Column:
        value = to_number(regexp_extract(field, r"\A([\d.,]++) ?+\p{L}*+\z", 1))
        return when(value.between(*valid_range), log(value))

    return [
        log_transform("annual_mwh", rules.plausible_mwh).alias("log_mwh"),
        log_transform("duration_months", rules.plausible_months).alias("log_months"),
    ]


def _with_features(examples: DataFrame, categorical_cols: Sequence[str]) -> DataFrame:
    """Add a `features` vector of both log sizes, their missing-value indicators and the hashed `categorical_cols`."""
    numeric_cols = ["log_mwh", "log_months"]
    missing_flags = {f"no_{column}": isnull(column) for column in numeric_cols}
    hashed = FeatureHasher(
        inputCols=list(categorical_cols),
        outputCol="labels",
        numFeatures=LABEL_HASH_BUCKETS,
    ).transform(examples)
    assembler = VectorAssembler(
        inputCols=[*numeric_cols, *missing_flags, "labels"], outputCol="features"
    )
    return assembler.transform(
        hashed.withColumns(missing_flags).fillna(0.0, numeric_cols)
    )


def estimate_amounts(
    contracts: DataFrame, rules: ImportRules = DEFAULT_RULES
) -> DataFrame:
    """Estimate each commission from its contract terms, to impute the amounts that are billed as 0.

    A commission is roughly a rate times a volume, so its logarithm is fitted by ridge regression.
    """
    categorical_cols = [terms.key("product"), terms.key("deal_type"), terms.supplier()]
    parsed = contracts.select(
        *ROW_KEY,
        with_optimizer_barrier(terms.amount()),
        terms.meter(),
        *categorical_cols,
        *_log_size_features(rules),
    )
    examples = materialize(
        parsed.filter(col("amount") >= 0).select("*", _assign_split(col("amount") > 0))
    )
    examples = _with_features(examples, ["product_key", "deal_type_key", "supplier"])
    training = _training_rows(examples).withColumn("label", log("amount"))
    estimate = lit(None).cast("double")
    if not training.isEmpty():
        examples = (
            LinearRegression(solver="normal", regParam=0.001)
            .fit(training)
            .transform(examples)
        )
        estimate = exp(greatest(least("prediction", lit(700.0)), lit(-700.0)))
    return examples.select(*ROW_KEY, "subset", "amount", estimate.alias("estimate"))


def _with_history(deals: DataFrame, owner: str) -> DataFrame:
    """Add `<owner>_history`: two 'y'/'n'/'?' flags for whether the owner has an earlier start and an earlier signature."""
    date_cols = ["start_date", "signed_date"]

    def build_history_flag(date_col: str) -> Column:
        has_earlier = when(col(owner) != "", col(f"first_{date_col}") < col(date_col))
        return when(has_earlier, "y").when(~has_earlier, "n").otherwise("?")

    min_date_aggs = {
        f"first_{date_col}": group_aggregate(F.min, col(date_col))
        for date_col in date_cols
    }
    with_min_dates = with_group_totals(
        materialize(deals), [owner], ROW_KEY, min_date_aggs
    )
    return with_min_dates.withColumn(
        f"{owner}_history", concat(*map(build_history_flag, date_cols))
    ).drop(*min_date_aggs)


def predict_deal_types(contracts: DataFrame) -> DataFrame:
    """Predict the deal type from whether the meter and the customer have been seen before.

    Uses the majority class of each history pattern (at most 81), or the overall majority class for unseen patterns.
    """
    known_type = when(col("deal_type_key").isin(*DEAL_TYPES), col("deal_type_key"))
    owner_cols = [null_to_empty(terms.meter()).alias("meter"), terms.customer()]
    examples = materialize(
        contracts.select(
            *ROW_KEY,
            terms.key("deal_type"),
            *owner_cols,
            terms.start_date(),
            terms.signed_date(),
        )
        .withColumn("known_type", known_type)
        .withColumn("subset", _assign_split(col("known_type").isNotNull()))
        .transform(_with_history, "meter")
        .transform(_with_history, "customer")
        .select(
            *ROW_KEY,
            "subset",
            "known_type",
            concat("meter_history", "customer_history").alias("history"),
        )
    )

    counts = _training_rows(examples).groupBy("history", "known_type").count()
    counts_by_history = defaultdict(Counter)
    for history, deal_type, count in sorted(counts.collect()):
        counts_by_history[history][deal_type] = count
    predicted = lit(None).cast("string")
    if counts_by_history:
        cases = (
            when(col("history") == history, type_counts.most_common(1)[0][0])
            for history, type_counts in counts_by_history.items()
        )
        predicted = coalesce(
            *cases, lit(sum(counts_by_history.values(), Counter()).most_common(1)[0][0])
        )
    return examples.select(
        *ROW_KEY, "subset", "known_type", predicted.alias("predicted_type")
    )


def _strip_training_summary(
    model: LogisticRegressionModel, scratch_dir: str
) -> LogisticRegressionModel:
    """Save and reload the model to drop its summary, whose session is not serializable once it has observed a query."""
    model.save(f"{scratch_dir}/model")
    return LogisticRegressionModel.load(f"{scratch_dir}/model")


def predict_switches(
    contracts: DataFrame, rules: ImportRules = DEFAULT_RULES
) -> DataFrame:
    """Predict the probability that a meter switches supplier after each deal, by logistic regression on that deal alone."""
    deals = supplied_deals(
        contracts, "product", "introducer", "annual_mwh", "duration_months"
    ).select(
        *terms.DEAL_KEY,
        _assign_split(col("next_supplier").isNotNull()),
        (col("next_supplier") != col("supplier")).alias("switched"),
        "supplier",
        terms.key("product"),
        is_internal(rules).alias("is_internal"),
        *_log_size_features(rules),
    )
    examples = _with_features(
        materialize(deals), ("supplier", "product_key", "is_internal")
    )
    training = _training_rows(examples).withColumn(
        "label", col("switched").cast("double")
    )
    probability = lit(None).cast("double")
    if not training.isEmpty():
        model = LogisticRegression(
            family="binomial", regParam=0.005, maxIter=30, tol=1e-4
        ).fit(training)
        model = _strip_training_summary(
            model, create_scratch_folder(contracts.sparkSession)
        )
        examples = model.transform(examples)
        probability = vector_to_array(col("probability"))[1]
    return examples.select(
        *terms.DEAL_KEY, "subset", "switched", probability.alias("probability")
    )
