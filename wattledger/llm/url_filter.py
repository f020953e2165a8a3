"""Allow or block pages by URL, using explicit rules first and falling back to rules mined from labelled URLs.

Uses only the DataFrame API and Spark's FP-growth; no Python runs on the executors.
"""

import math
from functools import reduce

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    array_max,
    array_remove,
    bit_xor,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count_if,
    explode,
    explode_outer,
    format_string,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    translate,
    trim,
    when,
    xxhash64,
    zeroifnull,
)

from wattledger.llm.sampling import sample_up_to
from wattledger.operators.lookups import Lookup, broadcast_or_salted_join
from wattledger.partitions import hash_salt
from wattledger.scratch import materialize, materialize_observed

ALLOW, BLOCK = "allow", "block"
# Captures the host, path and query of a URL.
URL_PARTS = r"://([^/?#]*)([^?#]*)([^#]*)"
# FP-growth enumerates every subset of a frequent itemset, so baskets are built to cap frequent itemsets at this size.
MAX_SET_ITEMS = 10


def _part(group: int) -> Column:
    return coalesce(regexp_extract("url", URL_PARTS, group), lit(""))


def _ascii_lower(text: Column) -> Column:
    return translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_tokens() -> Column:
    """Return the distinct alphanumeric tokens in `url`, each prefixed with its URL component, e.g. `host:casino`."""

    def tokenize_component(component: str, group: int) -> Column:
        words = regexp_extract_all(_ascii_lower(_part(group)), lit(r"[\p{L}\p{N}]+"), 0)
        return transform(words, lambda word: concat(lit(f"{component}:"), word))

    return array_distinct(
        concat(
            tokenize_component("host", 1),
            tokenize_component("path", 2),
            tokenize_component("query", 3),
        )
    )


def _empty_mined_rules(spark: SparkSession) -> DataFrame:
    schema = (
        "items array<array<string>>, verdict string, confidence double, support double"
    )
    return spark.range(0).select(inline(lit(None).cast(f"array<struct<{schema}>>")))


def _find_frequent_items(examples: DataFrame, min_count: int) -> DataFrame:
    """Find frequent tokens, grouping those that occur in exactly the same URLs as the `members` of one `item`.

    URL sets are compared by size and a 128-bit fingerprint. Item ids sort by ascending frequency.
    """
    fingerprint_halves = (bit_xor(xxhash64(lit(seed), "url")) for seed in range(2))
    by_token = examples.select("url", explode(url_tokens()).alias("token")).groupBy(
        "token"
    )
    tokens = by_token.agg(
        F.count("*").alias("n"), array(*fingerprint_halves).alias("urls")
    ).filter(col("n") >= min_count)
    items = tokens.groupBy("n", "urls").agg(
        sort_array(collect_list("token")).alias("members")
    )
    return items.select(
        format_string("%012d%s", "n", col("members")[0]).alias("item"), "members"
    )


def _build_transactions(examples: DataFrame, items: DataFrame) -> DataFrame:
    """Return each example's `verdict`, its frequent `items`, and a `part` salt for splitting skewed groups."""
    exploded = examples.withColumns(
        {"token": explode_outer(url_tokens()), "part": hash_salt("url")}
    )
    joined = broadcast_or_salted_join(
        exploded,
        items.select("item", explode("members").alias("token")),
        ["token"],
        "part",
        "left",
    )
    return (
        joined.groupBy("url", "verdict", "part")
        .agg(sort_array(collect_set("item")).alias("items"))
        .drop("url")
    )


def _filter_informative_items(projected: DataFrame, min_count: int) -> DataFrame:
    """Keep only the `items` in each transaction that could raise the confidence of a rule on its `prefix`.

    An item qualifies if it co-occurs with the prefix frequently but not always, and the prefix has both verdicts.
    """
    exploded = projected.select(
        "prefix", explode(concat("items", array("verdict"))).alias("item")
    )
    is_verdict = col("item").isin(ALLOW, BLOCK)
    count = col("count")
    prefix_stats = (
        exploded.groupBy("prefix", "item")
        .count()
        .groupBy("prefix")
        .agg(
            count_if(is_verdict).alias("verdicts"),
            F.sum(when(is_verdict, count)).alias("n"),
            collect_list(
                when(~is_verdict & (count >= min_count), struct("item", "count"))
            ).alias("frequent"),
        )
    )
    informative_items = F.filter("frequent", lambda entry: entry["count"] < col("n"))[
        "item"
    ].alias("telling")
    ambiguous_prefixes = Lookup.stored(
        prefix_stats.filter(col("verdicts") == 2).select("prefix", informative_items)
    )
    joined = ambiguous_prefixes.join_by_part(projected, ["prefix"], "part")
    return (
        joined.withColumn("items", array_intersect("items", "telling"))
        .filter(size("items") > 0)
        .drop("telling")
    )


def _build_baskets(transactions: DataFrame, min_count: int) -> DataFrame:
    """Build the FP-growth input: the `items` of each transaction, with its verdict as an extra item.

    If enough long transactions could share a very large itemset, they are projected first (Han et al., 2004):
    each item becomes a prefix, followed by the more frequent items tagged with that prefix. This preserves
    support counts and only skips itemsets whose rules would be pruned anyway.
    """
    pending = transactions.withColumn("prefix", lit(""))
    baskets = []
    basket_items = concat(
        array("verdict"), transform("items", lambda item: concat("prefix", item))
    ).alias("items")
    while True:
        oversized_counts = (
            pending.filter(size("items") > MAX_SET_ITEMS).groupBy("prefix").count()
        )
        prefixes_to_project = Lookup.stored(
            oversized_counts.filter(col("count") >= min_count)
        )
        if prefixes_to_project.table.isEmpty():
            return reduce(DataFrame.union, baskets, pending.select(basket_items))
        pending = prefixes_to_project.join_by_part(pending, ["prefix"], "part", "left")
        exploded = pending.filter(isnotnull("count")).select(
            "*", posexplode("items").alias("place", "item")
        )
        prefix = concat("prefix", "item", lit(" "))
        suffix = F.slice("items", col("place") + 2, size("items"))
        projected = exploded.select(
            "verdict", "part", prefix.alias("prefix"), suffix.alias("items")
        )
        baskets += [
            pending.filter(isnull("count")).select(basket_items),
            projected.select(array("verdict", "prefix")),
        ]
        pending = materialize(_filter_informative_items(projected, min_count))


def _mine_association_rules(
    transactions: DataFrame, min_count: int, confidence: float
) -> DataFrame:
    """Mine association rules from an antecedent (`body`) to a `verdict`, each with its support count `n`."""
    baskets, metrics = materialize_observed(
        _build_baskets(transactions, min_count), n=F.count("*")
    )
    model = FPGrowth(
        minSupport=(min_count - 0.5) / metrics["n"], minConfidence=confidence
    ).fit(baskets)
    rules = model.associationRules.select(
        sort_array(
            array_distinct(split(trim(array_join("antecedent", " ")), " +"))
        ).alias("body"),
        col("consequent")[0].alias("verdict"),
        "confidence",
        F.round(col("support") * metrics["n"]).alias("n"),
    )
    return rules.filter(col("verdict").isin(ALLOW, BLOCK))


def _prune_redundant_rules(rules: DataFrame) -> DataFrame:
    """Keep the rules that have higher confidence than every parent rule (the same rule with one item removed)."""
    parent_bodies = transform("body", lambda item: array_remove("body", item))
    exploded = rules.withColumns(
        {"rest": explode(parent_bodies), "part": hash_salt("body")}
    )
    parent_rules = rules.select(
        col("body").alias("rest"), "verdict", col("confidence").alias("without")
    )
    by_rule = broadcast_or_salted_join(
        exploded, parent_rules, ["rest", "verdict"], "part", "left"
    ).groupBy(*rules.columns)
    return (
        by_rule.agg(zeroifnull(F.max("without")).alias("best"))
        .filter("confidence > best")
        .drop("best")
    )


def _with_item_tokens(rules: DataFrame, items: DataFrame) -> DataFrame:
    """Add an `items` column with the token list of each item in the rule body, rarest item first."""
    exploded = rules.withColumns({"item": explode("body"), "part": hash_salt("body")})
    by_rule = broadcast_or_salted_join(exploded, items, ["item"], "part").groupBy(
        *rules.columns
    )
    return by_rule.agg(
        sort_array(collect_list(struct("item", "members")))["members"].alias("items")
    )


def mine_url_rules(
    labelled: DataFrame,
    min_support: float = 0.002,
    min_confidence: float = 0.8,
    min_examples: int = 10,
    max_examples: int = 200_000,
) -> DataFrame:
    """Mine association rules from labelled URLs (`url`, `verdict`): combinations of `items` that predict a verdict.

    An item is a list of tokens that always co-occur in the examples, so any one of them matches the item.
    A rule must meet `min_support` and `min_confidence`, and hold for at least `min_examples` examples. It must
    also have higher confidence than every rule with one item removed. Its rarest item comes first.

    Mining uses a uniform sample of at most `max_examples` distinct URLs, each with all its tokens. Rows with
    nulls are ignored, and a URL with both verdicts counts as blocked. Returns no rules if there are too few examples.
    """
    valid = labelled.filter(col("url").isNotNull() & col("verdict").isin(ALLOW, BLOCK))
    deduplicated = materialize(
        valid.groupBy("url").agg(F.max("verdict").alias("verdict"))
    )
    examples = sample_up_to(deduplicated, "url", max_examples)
    n_examples = examples.count()
    if n_examples < max(min_examples, 1):
        return _empty_mined_rules(labelled.sparkSession)

    min_count = max(math.ceil(min_support * n_examples), min_examples, 1)
    items = materialize(_find_frequent_items(examples, min_count))
    rules = _mine_association_rules(
        materialize(_build_transactions(examples, items)), min_count, min_confidence
    )
    rules_with_tokens = _with_item_tokens(
        materialize(_prune_redundant_rules(materialize(rules))), items
    )
    return materialize(
        rules_with_tokens.select(
            "items", "verdict", "confidence", (col("n") / n_examples).alias("support")
        )
    )


def _build_inverted_index(listed_rules: DataFrame, mined_rules: DataFrame) -> Lookup:
    """Map each `key` to its `listed` rules, its `mined` rules, and the mined `item` it belongs to.

    Rules are structs whose sort order puts the highest-priority rule last. An item is identified by its first token.
    """
    pattern = concat("host", "path")
    listed_struct = struct(
        length(pattern).alias("length"), "verdict", pattern.alias("rule"), "path"
    )
    by_host = listed_rules.select(
        concat(lit("."), "host").alias("key"), listed_struct.alias("listed")
    )
    item_ids = sort_array(transform("items", lambda members: members[0]))
    keyed_rules = mined_rules.withColumn("key", explode(col("items")[0])).withColumn(
        "items", item_ids
    )
    by_rarest_item = keyed_rules.select(
        "key", struct("confidence", "support", "verdict", "items").alias("mined")
    )
    items = mined_rules.select(explode("items").alias("members")).distinct()
    by_member = items.select(
        explode("members").alias("key"), col("members")[0].alias("item")
    )
    by_token = by_rarest_item.unionByName(by_member, allowMissingColumns=True)
    return Lookup.stored(by_host.unionByName(by_token, allowMissingColumns=True))


def filter_urls(
    pages: DataFrame, listed_rules: DataFrame, mined_rules: DataFrame | None = None
) -> DataFrame:
    """Return `page_id`, `url`, `host`, `path`, `rule`, `verdict` and the best mined rule (`mined_*`) for each page.

    The host runs from the first `://` to the next `/`, `?` or `#`, with A-Z lower-cased. The path follows it, up to
    a `?` or `#`. Both are empty if the URL is null or has no `://`.

    A listed rule (`host`, `path`, `verdict`) matches its host and all subdomains if its path is a prefix of the
    page's path. The longest match sets the verdict and is returned as `rule`. Otherwise the verdict comes from the
    best mined rule whose items all occur in the URL, ranked by confidence and then support. If no rule matches, the
    page is allowed. Ties resolve to block.

    Both kinds of rule are looked up in one inverted index, keyed by host suffix and by rarest item. Rows are
    deduplicated on `page_id` and `url`. Listed rules containing nulls are ignored, as are other columns.
    """
    listed_rules = (
        listed_rules.select("host", "path", "verdict")
        .dropna()
        .withColumn("host", _ascii_lower(col("host")))
    )
    index = _build_inverted_index(
        listed_rules,
        _empty_mined_rules(pages.sparkSession) if mined_rules is None else mined_rules,
    )
    # A suffix with more domain labels than any listed host cannot match a rule.
    max_labels = listed_rules.agg(F.max(size(split("host", r"\.")))).first()[0] or 1
    suffixes = array(
        *(
            concat(lit("."), substring_index("host", ".", -n))
            for n in range(1, max_labels + 1)
        )
    )
    parsed = pages.select(
        "page_id", "url", _ascii_lower(_part(1)).alias("host"), _part(2).alias("path")
    )
    probes = parsed.withColumns(
        {"part": hash_salt("page_id"), "key": explode(concat(suffixes, url_tokens()))}
    )
    candidates = (
        index.join_by_part(probes, ["key"], "part", "left")
        .groupBy(*parsed.columns)
        .agg(
            F.max(
                when(col("path").startswith(col("listed.path")), col("listed"))
            ).alias("listed"),
            collect_set("item").alias("items"),
            collect_set("mined").alias("mined"),
        )
    )
    matching_rules = F.filter(
        "mined", lambda rule: size(array_except(rule["items"], "items")) == 0
    )
    return candidates.withColumn("mined", array_max(matching_rules)).select(
        "page_id",
        "host",
        "path",
        "listed.rule",
        coalesce("listed.verdict", "mined.verdict", lit(ALLOW)).alias("verdict"),
        array_join("mined.items", " ").alias("mined_rule"),
        col("mined.verdict").alias("mined_verdict"),
        col("mined.confidence").alias("mined_confidence"),
        "url",
    )
