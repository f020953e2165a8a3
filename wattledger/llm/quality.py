"""Classify documents by perplexity under a model of trusted text, using a quantile threshold per language."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    count,
    exp,
    floor,
    isnotnull,
    lit,
    log,
    struct,
    when,
    zeroifnull,
)

from wattledger.llm.kneser_ney import KneserNeyModel
from wattledger.llm.sampling import uniform_draw
from wattledger.llm.texts import sanitized_text
from wattledger.operators.lookups import broadcast_if_small, broadcast_or_salted_join
from wattledger.operators.ordered import group_aggregate, sum_before, with_block_window
from wattledger.partitions import hash_salt, spread
from wattledger.scratch import materialize

# Quantiles are computed from a histogram of all documents, with `STEPS` bins per unit of log-perplexity.
STEPS, STEPS_PER_BLOCK = 1000, 50
# Perplexity is biased low on a model's training data, so one in this many trusted documents is held out of the fit
# and weighted by the same factor when the quantiles are chosen.
HELD_OUT_ONE_IN = 5


def _distinct_texts(docs: DataFrame, among: DataFrame) -> DataFrame:
    """Return the distinct `text` values of the documents whose `doc_id` is in `among`."""
    matched_docs = docs.join(
        broadcast_if_small(among.select("doc_id")), "doc_id", "left_semi"
    )
    return spread(matched_docs.select(sanitized_text()), "text").distinct()


def _label_weights(labels: DataFrame, positive_weight: Column) -> DataFrame:
    """Return the weight of each labelled `doc_id` as `vote`: -1 for low quality, `positive_weight` for high quality."""
    weight = when(F.min("quality") == 0, -1).when(
        F.min("quality") == 1, positive_weight
    )
    return labels.groupBy("doc_id").agg(weight.alias("vote")).dropna()


def _fit_language_thresholds(
    scored: DataFrame, weights: DataFrame, quantile: float | None
) -> DataFrame:
    """For each `language`, return the highest histogram bin (`step`) to keep as `cut`, along with its `quantile`."""
    weighted = scored.filter(col("n_words") > 0).join(
        broadcast_if_small(weights), "doc_id", "left"
    )
    # Duplicate texts have the same perplexity, so group by it to count their label weight only once.
    duplicate_groups = weighted.groupBy(
        "language", "step", when(isnotnull("vote"), col("perplexity"))
    )
    group_stats = duplicate_groups.agg(
        count("*").alias("n"), zeroifnull(F.round(avg("vote"))).alias("vote")
    )
    histogram = group_stats.groupBy("language", "step").agg(
        F.sum("n").alias("n"), F.sum("vote").alias("net_good")
    )
    blocks = materialize(
        histogram.withColumn("block", floor(col("step") / STEPS_PER_BLOCK))
    )
    n, net_good = col("n"), col("net_good")
    window_aggs = {
        "below": sum_before(n),
        "all": group_aggregate(F.sum, n),
        "merit": sum_before(net_good),
    }
    candidates = with_block_window(
        blocks, ["language"], "block", ["step"], window_aggs
    ).withColumns(
        {"quantile": (col("below") + n) / col("all"), "merit": col("merit") + net_good}
    )
    if quantile is not None:
        candidates = candidates.filter(col("quantile") >= quantile).withColumn(
            "merit", -col("step")
        )
    best = candidates.groupBy("language").agg(
        F.max(struct("merit", "step", "quantile")).alias("best")
    )
    return best.select("language", col("best.step").alias("cut"), "best.quantile")


def classify_quality(
    docs: DataFrame,
    labels: DataFrame,
    quantile: float | None = None,
    model: KneserNeyModel | None = None,
) -> DataFrame:
    """Return `doc_id`, `lang`, `n_words`, `perplexity`, `quantile`, `threshold` and `kept` for every row.

    `labels` assigns a `quality` of 1 or 0 to a subset of `doc_id` values. If no `model` is given, one is fitted on
    the documents with quality 1, with no cap on their number: each is either used for training or held out for
    threshold selection. Every `text` is scored in full.

    A document is kept if its perplexity is at or below the given `quantile` for its `lang`. The share of low-quality
    text varies by language, so by default each language uses the quantile that misclassifies the fewest of its
    labelled texts, with ties going to the highest. A language with no low-quality labels therefore keeps everything.
    During threshold selection, duplicates count once and high-quality texts are represented by the held-out 20%.

    Documents tied at a threshold are all kept. A null `lang` is treated as a separate language. Texts with no words
    are rejected and excluded from the quantiles. Null labels are ignored, and a document with conflicting labels
    counts as low quality. Each input row yields one output row, including duplicate rows and null ids. Other columns
    are ignored.
    """
    positive_weight = lit(1)
    if model is None:
        is_held_out = uniform_draw("doc_id", "quality threshold") < 1 / HELD_OUT_ONE_IN
        train_labels = labels.filter((col("quality") == 1) & ~is_held_out)
        model = KneserNeyModel.fit(_distinct_texts(docs, among=train_labels))
        positive_weight = when(is_held_out, HELD_OUT_ONE_IN)
    scored = materialize(model.perplexity(docs, "doc_id", "lang")).withColumns(
        {
            "language": coalesce("lang", lit("")),
            "step": ceil(log("perplexity") * STEPS),
            "part": hash_salt("doc_id"),
        }
    )
    thresholds = materialize(
        _fit_language_thresholds(
            scored, _label_weights(labels, positive_weight), quantile
        )
    )
    return broadcast_or_salted_join(
        scored, thresholds, ["language"], "part", "left"
    ).select(
        "doc_id",
        "lang",
        "n_words",
        "perplexity",
        "quantile",
        exp(col("cut") / STEPS).alias("threshold"),
        ((col("n_words") > 0) & (col("step") <= col("cut"))).alias("kept"),
    )
