"""Resolve a contract's labels to analytic accounts."""

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    get,
    lit,
    struct,
    upper,
    when,
)

from wattledger.functions import terms
from wattledger.functions.text import constant_key, label_key, null_to_empty
from wattledger.operators.chart import CHART_KEY, chart_index
from wattledger.operators.contracts import ROW_KEY, require_columns
from wattledger.operators.lookups import Lookup
from wattledger.rules import DEFAULT_RULES, ImportRules

# The fields that may identify the partner, in order of precedence.
PARTNER_FIELDS = ("introducer", "seller")


def is_internal(rules: ImportRules) -> Column:
    """Return whether the broker introduced the deal itself. The match is case-insensitive but accent-sensitive."""
    return upper("introducer") == rules.house_name.upper()


def plan_key_for_field(field_col: str, rules: ImportRules) -> Column:
    """Map a column of label field names to their `plan_key`."""
    cases = (
        when(col(field_col) == name, constant_key(plan))
        for name, plan in rules.field_plans.items()
    )
    return coalesce(*cases).alias("plan_key")


def apply_aliases(
    index: DataFrame, aliases: DataFrame, rules: ImportRules = DEFAULT_RULES
) -> DataFrame:
    """Merge aliases into a chart index, so that a lookup takes one join instead of two.

    An alias is matched verbatim and overrides the label of the same name, even when its target has no
    account. Aliases are not transitive. `lookup_key` is the chart label that a row resolves to.
    """
    require_columns(aliases, ["plan", "alias", "target"], "The alias table")
    alias_keys = aliases.filter(col("plan").isin(*rules.field_plans.values())).select(
        terms.key("plan"),
        col("alias").alias("label_key"),
        label_key("target").alias("lookup_key"),
    )
    aliased = alias_keys.join(
        index.withColumnRenamed("label_key", "lookup_key"),
        ["plan_key", "lookup_key"],
        "left",
    )
    unaliased = index.join(alias_keys, CHART_KEY, "left_anti").withColumn(
        "lookup_key", col("label_key")
    )
    return unaliased.unionByName(aliased)


def partner_columns(rules: ImportRules) -> dict[str, Column]:
    """Build the `partner_id` and `partner_from` expressions from `introducer_account` and `seller_account`.

    Falls back to the seller only when the introducer is unmatched: a blank account id still counts as a match.
    """
    accounts = {field: col(f"{field}_account") for field in PARTNER_FIELDS}
    sources = (when(account.isNotNull(), field) for field, account in accounts.items())
    return {
        "partner_id": coalesce(*accounts.values(), lit(rules.no_partner_id)),
        "partner_from": coalesce(*sources, lit("none")),
    }


class AccountBook:
    """An account lookup built once from a chart and its aliases, and reusable across batches and streams."""

    def __init__(
        self,
        index: DataFrame,
        aliases: DataFrame | None = None,
        rules: ImportRules = DEFAULT_RULES,
    ):
        if aliases is None:
            aliases = index.sparkSession.createDataFrame(
                [], "plan string, alias string, target string"
            ).limit(0)
        self.rules = rules
        self.labels = Lookup.of(
            apply_aliases(index.select(*CHART_KEY, "account_id"), aliases, rules)
        )

    @classmethod
    def from_chart(
        cls,
        chart: DataFrame,
        aliases: DataFrame | None = None,
        rules: ImportRules = DEFAULT_RULES,
    ) -> "AccountBook":
        """Build an `AccountBook` from chart rows: `row_no`, `plan`, `label` and `account_id`."""
        return cls(chart_index(chart), aliases, rules)

    @cached_property
    def fixed_accounts(self) -> tuple[str, ...]:
        """The ids of the external unit, the internal unit and the residual account."""
        rules = self.rules
        account_specs = [
            (
                constant_key(rules.unit_plan),
                constant_key(rules.external_label),
                rules.external_id,
            ),
            (
                constant_key(rules.unit_plan),
                constant_key(rules.internal_label),
                rules.internal_id,
            ),
            (
                constant_key(rules.partner_plan),
                constant_key(rules.residual_label),
                rules.residual_id,
            ),
        ]
        plans, labels, _ = zip(*account_specs)
        matches = self.labels.table.filter(
            col("plan_key").isin(*plans) & col("label_key").isin(*labels)
        )
        ids_by_key = {
            (row.plan_key, row.label_key): row.account_id
            for row in matches.dropna().collect()
        }
        return tuple(
            ids_by_key.get((plan, label), default)
            for plan, label, default in account_specs
        )

    def look_up(self, labels: DataFrame, salt_by: list[str]) -> DataFrame:
        """Add `lookup_key` and `account_id` (null if unmatched) to rows with `field` and `label_key` columns."""
        with_plan = labels.select("*", plan_key_for_field("field", self.rules))
        joined = self.labels.join(with_plan, CHART_KEY, salt_by)
        return joined.withColumn("lookup_key", coalesce("lookup_key", "label_key"))

    def with_accounts(self, contracts: DataFrame, *fields: str) -> DataFrame:
        """Add `<field>_account` (null if unmatched) and `<field>_lookup_key` for each label field."""
        existing_cols = set(contracts.columns)
        contracts = contracts.select(
            "*",
            *(
                terms.key(field)
                for field in fields
                if f"{field}_key" not in existing_cols
            ),
        )
        contracts = contracts.drop(
            *(
                f"{field}_{suffix}"
                for field in fields
                for suffix in ("account", "lookup_key")
            )
        )
        for field in fields:
            plan_lookup = self.labels.subset(
                col("plan_key") == constant_key(self.rules.field_plans[field]),
                col("label_key").alias(f"{field}_key"),
                col("lookup_key").alias(f"{field}_lookup_key"),
                col("account_id").alias(f"{field}_account"),
            )
            contracts = plan_lookup.join(contracts, [f"{field}_key"], salt_by=ROW_KEY)
        return contracts

    def with_business_unit(self, contracts: DataFrame) -> DataFrame:
        """Add `is_internal`, `bu_id` and `residual_id` ('' where the broker retains no residual)."""
        external_id, internal_id, residual_id = self.fixed_accounts

        def choose_by_unit(internal: str, external: str) -> Column:
            return when(col("is_internal"), internal).otherwise(external)

        def get_residual_id(unit_id: str) -> str:
            return residual_id if unit_id.startswith(self.rules.residual_prefix) else ""

        return contracts.withColumn("is_internal", is_internal(self.rules)).withColumns(
            {
                "bu_id": choose_by_unit(internal_id, external_id),
                "residual_id": choose_by_unit(
                    get_residual_id(internal_id), get_residual_id(external_id)
                ),
            }
        )

    def with_partner(self, contracts: DataFrame) -> DataFrame:
        """Add `partner_id` (the introducer's account, falling back to the seller's) and `partner_from`."""
        return self.with_accounts(contracts, *PARTNER_FIELDS).withColumns(
            partner_columns(self.rules)
        )

    def with_codes(self, contracts: DataFrame) -> DataFrame:
        """Add all five codes: `bu_id`, `type_id`, `product_id`, `partner_id` and `residual_id`."""
        resolved = self.with_accounts(
            self.with_business_unit(contracts), *self.rules.field_plans
        )
        return resolved.withColumns(
            {
                "type_id": null_to_empty("deal_type_account"),
                "product_id": null_to_empty("product_account"),
                **partner_columns(self.rules),
            }
        )


def with_partner_as_of(
    contracts: DataFrame,
    time_col: str,
    history: DataFrame,
    aliases: DataFrame,
    rules: ImportRules = DEFAULT_RULES,
) -> DataFrame:
    """Point-in-time version of `AccountBook.with_partner`, using the chart as of each contract's `time_col`.

    `history` is the output of `build_index_history`. A label has few validity periods, so they are collected
    into one array to keep the join many-to-one.
    """
    period_lookup = Lookup.of(
        apply_aliases(history, aliases, rules)
        .groupBy(*CHART_KEY)
        .agg(
            collect_list(struct("valid_from", "valid_to", "account_id")).alias(
                "periods"
            )
        )
    )

    def is_effective(period: Column) -> Column:
        has_started = period.valid_from.isNull() | (period.valid_from <= col(time_col))
        return has_started & (
            period.valid_to.isNull() | (col(time_col) < period.valid_to)
        )

    contracts = contracts.select("*", *map(terms.key, PARTNER_FIELDS))
    for field in PARTNER_FIELDS:
        partner_lookup = period_lookup.subset(
            col("plan_key") == constant_key(rules.partner_plan),
            col("label_key").alias(f"{field}_key"),
            "periods",
        )
        contracts = (
            partner_lookup.join(contracts, [f"{field}_key"], salt_by=ROW_KEY)
            .withColumn(
                f"{field}_account", get(F.filter("periods", is_effective), 0).account_id
            )
            .drop("periods")
        )
    return contracts.withColumns(partner_columns(rules))
