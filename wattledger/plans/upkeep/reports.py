"""Reconcile the chart of accounts with the exports. `contracts` come from `operators.contracts.drop_footer`."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    inline,
    isnull,
    levenshtein,
    lit,
    min_by,
    struct,
    when,
    zeroifnull,
)

from wattledger.functions import terms
from wattledger.functions.columns import with_optimizer_barrier
from wattledger.functions.text import constant_key, label_key
from wattledger.operators.accounts import (
    PARTNER_FIELDS,
    AccountBook,
    is_internal,
    plan_key_for_field,
)
from wattledger.operators.chart import CHART_KEY, chart_index, select_with_chart_keys
from wattledger.operators.contracts import ROW_KEY
from wattledger.operators.edit_distance import fuzzy_join
from wattledger.plans.cleaning.reports import label_spellings
from wattledger.rules import DEFAULT_RULES, ImportRules
from wattledger.scratch import materialize

MAX_TYPO_EDITS = 2


def label_accounts(rows: DataFrame, book: AccountBook) -> DataFrame:
    """Return the lookup key and matched account for each distinct label in the four label fields."""
    labels = label_spellings(rows, list(book.rules.field_plans)).groupBy(
        "field", "label_key"
    )
    resolved = book.look_up(
        labels.agg(F.sum("row_count").alias("row_count")), salt_by=["field"]
    )
    return resolved.select(
        "field", "label_key", "lookup_key", "account_id", "row_count"
    )


def unmatched_labels(contracts: DataFrame, book: AccountBook) -> DataFrame:
    """Find labels with no account, with their most frequent spelling and the affected contract count and commission."""
    cells = contracts.unpivot(
        [*ROW_KEY, "unit_price"], list(book.rules.field_plans), "field", "spelling"
    )
    resolved = book.look_up(
        cells.select(
            "*", with_optimizer_barrier(label_key("spelling").alias("label_key"))
        ),
        salt_by=ROW_KEY,
    )
    unmatched = resolved.filter(isnull("account_id") & (col("label_key") != ""))

    # Grouping sets count each label by spelling and by export in a single pass.
    keys = ["field", "label_key"]
    counts = unmatched.groupingSets(
        [[*keys, "spelling"], [*keys, "source_id"]], *keys, "spelling", "source_id"
    ).agg(count("*").alias("contracts"), F.sum(terms.amount()).alias("amount"))
    is_spelling_group = col("spelling").isNotNull()
    return counts.groupBy(*keys).agg(
        min_by(
            "spelling", when(is_spelling_group, struct(-col("contracts"), "spelling"))
        ).alias("spelling"),
        F.sum(when(is_spelling_group, col("contracts"))).alias("contract_count"),
        count("source_id").alias("export_count"),
        F.sum(when(is_spelling_group, col("amount"))).alias("total"),
    )


def suggest_aliases(
    unmatched: DataFrame, index: DataFrame, rules: ImportRules = DEFAULT_RULES
) -> DataFrame:
    """Fuzzy-match each of the `unmatched_labels` to the closest label in its plan, within `MAX_TYPO_EDITS` edits."""
    text = col("label_key").alias("text")
    labels = materialize(
        unmatched.select(
            "field", text, "contract_count", plan_key_for_field("field", rules)
        )
    )
    chart_labels = index.filter(col("label_key") != "").select(
        "plan_key", text, "account_id"
    )
    matches = fuzzy_join(
        labels.select("plan_key", "text").distinct(),
        chart_labels,
        MAX_TYPO_EDITS,
        within=["plan_key"],
    )
    best_matches = (
        matches.join(
            chart_labels.withColumnRenamed("text", "match"), ["plan_key", "match"]
        )
        .groupBy("plan_key", "text")
        .agg(F.min(struct("distance", "match", "account_id")).alias("best"))
    )
    return labels.join(best_matches, ["plan_key", "text"]).select(
        "field",
        col("text").alias("label_key"),
        col("best.match").alias("suggested_key"),
        "best.account_id",
        "best.distance",
        "contract_count",
    )


def account_usage(
    contracts: DataFrame, chart: DataFrame, book: AccountBook
) -> DataFrame:
    """Classify each deal type, product and partner chart row as 'used', 'unused' or 'shadowed' by a later row."""
    plan_keys = {
        field: constant_key(plan) for field, plan in book.rules.field_plans.items()
    }

    def build_chart_key(field: str) -> Column:
        is_used = col("partner_from") == field if field in PARTNER_FIELDS else lit(True)
        label = when(is_used, col(f"{field}_lookup_key"))
        return struct(lit(plan_keys[field]).alias("plan_key"), label.alias("label_key"))

    usage = (
        book.with_codes(contracts.select("*", terms.amount()))
        .select(inline(array(*map(build_chart_key, plan_keys))), "amount")
        .groupBy(*CHART_KEY)
        .agg(count("*").alias("contract_count"), F.sum("amount").alias("total"))
    )
    effective_rows = (
        chart_index(chart)
        .join(usage, CHART_KEY, "left")
        .select(
            "row_no",
            when(isnull("total"), "unused").otherwise("used").alias("state"),
            "contract_count",
            "total",
        )
    )
    rows = (
        select_with_chart_keys(chart, "row_no")
        .drop("account_id")
        .filter(col("plan_key").isin(*plan_keys.values()))
    )
    return rows.join(effective_rows, "row_no", "left").fillna(
        {"state": "shadowed", "contract_count": 0, "total": 0.0}
    )


def alias_audit(
    contracts: DataFrame,
    index: DataFrame,
    aliases: DataFrame,
    rules: ImportRules = DEFAULT_RULES,
) -> DataFrame:
    """Return each alias's `verdict` and the number of contract cells it matches.

    The verdict is 'unreachable' if no lookup key can match the alias, 'identity' if it maps to itself,
    'dangling' if its target has no account, and 'effective' otherwise.
    """
    hits = (
        label_spellings(contracts, list(rules.field_plans))
        .groupBy(plan_key_for_field("field", rules), col("label_key").alias("alias"))
        .agg(F.sum("row_count").alias("hits"))
    )
    is_reachable = (col("alias") == col("alias_key")) & col("plan").isin(
        *rules.field_plans.values()
    )
    verdict = (
        when(~is_reachable, "unreachable")
        .when(col("target_key") == col("alias"), "identity")
        .when(isnull("account_id"), "dangling")
        .otherwise("effective")
    )
    hit_count = zeroifnull(when(is_reachable, col("hits")))
    return (
        aliases.select(
            "plan", "alias", terms.key("plan"), terms.key("alias"), terms.key("target")
        )
        .join(
            index.withColumnRenamed("label_key", "target_key"),
            ["plan_key", "target_key"],
            "left",
        )
        .join(hits, ["plan_key", "alias"], "left")
        .select(
            "plan",
            "alias",
            "target_key",
            verdict.alias("verdict"),
            hit_count.alias("hit_count"),
        )
    )


def house_misspellings(
    contracts: DataFrame, rules: ImportRules = DEFAULT_RULES
) -> DataFrame:
    """Find introducers classified as external because they differ from the broker's name by a typo or an accent."""
    distance = levenshtein(
        label_key("spelling"), lit(constant_key(rules.house_name)), MAX_TYPO_EDITS
    )
    return (
        contracts.filter(~is_internal(rules))
        .groupBy(col("introducer").alias("spelling"))
        .agg(
            count("*").alias("contract_count"),
            count_distinct("source_id").alias("export_count"),
            F.sum(terms.amount()).alias("total"),
        )
        .select(
            "spelling",
            with_optimizer_barrier(distance.alias("distance")),
            "contract_count",
            "export_count",
            "total",
        )
        .filter(col("distance") >= 0)
    )
