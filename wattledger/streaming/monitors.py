"""Monitoring views over export rows and the delivery log. Each works on both streaming and batch DataFrames."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_sub,
    floor,
    isnull,
    lit,
    weekday,
    when,
)

from wattledger.functions import terms
from wattledger.functions.terms import DEAL_KEY
from wattledger.operators.accounts import AccountBook
from wattledger.operators.contracts import ROW_KEY, trim_fields, select_with_deal_key
from wattledger.operators.deliveries import deliveries
from wattledger.operators.lines import with_share

LATE_AFTER_SECONDS = 24 * 3600


def aggregate_partner_totals(
    rows_df: DataFrame, account_book: AccountBook
) -> DataFrame:
    """Aggregate the row count, gross commission and commission share for each partner.

    An export's footer cannot be located while it is still arriving, so every row with a product is counted.
    """
    sales_df = (
        trim_fields(rows_df).where(col("product") != "").select("*", terms.amount())
    )
    return (
        account_book.with_partner(with_share(sales_df, account_book.rules))
        .groupBy("partner_id")
        .agg(
            count("*").alias("row_count"),
            F.sum("amount").alias("gross"),
            F.sum(col("amount") * col("share_pct") / 100).alias("partner_share"),
        )
    )


def aggregate_weekly_deliveries(log_df: DataFrame) -> DataFrame:
    """Aggregate the export count, number over a day late and maximum delay by agency and week (starting Monday)."""
    export_date = col("export_time").cast("date")
    delay_seconds = (col("received_at") - col("exported_at")).cast("decimal(18, 6)")
    return (
        deliveries(log_df)
        .groupBy(
            date_sub(export_date, weekday(export_date)).alias("week_start"), "agency"
        )
        .agg(
            count("*").alias("export_count"),
            count_if(delay_seconds > LATE_AFTER_SECONDS).alias("late_count"),
            F.max(floor(delay_seconds).cast("long")).alias("max_delay_seconds"),
        )
    )


def deduplicate_deals(rows_df: DataFrame) -> DataFrame:
    """Return one row per deal, taken from the first batch that contains it.

    On a stream, `dropDuplicates` shuffles every row, so each Arrow batch is deduplicated before the shuffle
    to reduce skew from heavily duplicated deals.
    """

    def deduplicate_within_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(
                ~batch.select(DEAL_KEY)
                .to_pandas(date_as_object=False)
                .duplicated()
                .to_numpy()
            )

    deals_df = select_with_deal_key(trim_fields(rows_df), *ROW_KEY, terms.amount())
    return deals_df.mapInArrow(
        deduplicate_within_batches, deals_df.schema
    ).dropDuplicates(DEAL_KEY)


def reconcile_deliveries(rows_df: DataFrame, log_df: DataFrame) -> DataFrame:
    """Report whether each export's rows, its delivery log entry or both have arrived.

    Aggregating the union keeps one state row per export, whereas a stream-stream join would keep every row.
    """
    events_df = rows_df.select("source_id", lit(1).alias("is_row")).unionByName(
        log_df, allowMissingColumns=True
    )
    exports_df = events_df.groupBy("source_id").agg(
        count("is_row").alias("row_count"),
        F.max("file_path").alias("file_path"),
        F.max("received_at").alias("received_at"),
    )
    match_status = (
        when(isnull("file_path"), "no_log")
        .when(col("row_count") == 0, "no_rows")
        .otherwise("matched")
    )
    return exports_df.select(
        "source_id",
        match_status.alias("state"),
        "row_count",
        "file_path",
        "received_at",
    )
