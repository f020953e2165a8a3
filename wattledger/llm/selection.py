"""Filter documents by an operator's keep/reject decisions."""

import math
import uuid

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from wattledger.operators.lookups import Lookup
from wattledger.partitions import target_task_count

DOCUMENTS_PER_BUCKET = 100_000
MAX_BUCKETS_SETTING = "spark.sql.sources.bucketing.maxBuckets"


def estimate_bucket_count(docs: DataFrame) -> int:
    """Estimate a bucket count that gives every task a bucket and keeps each bucket small enough for one task."""
    target_buckets = max(
        math.ceil(docs.count() / DOCUMENTS_PER_BUCKET),
        target_task_count(docs.sparkSession),
    )
    return min(target_buckets, int(docs.sparkSession.conf.get(MAX_BUCKETS_SETTING)))


def write_bucketed_by_id(docs: DataFrame, path: str, buckets: int) -> DataFrame:
    """Write documents to a new directory as Parquet bucketed by `doc_id`, and return the bucketed table.

    A later join on `doc_id` shuffles only the other side, and its output can be written again without a shuffle.
    """
    spark = docs.sparkSession
    table_name = f"documents_{uuid.uuid4().hex}"
    docs.repartition(buckets, "doc_id").write.bucketBy(buckets, "doc_id").saveAsTable(
        table_name, "parquet", path=path
    )
    try:
        return spark.table(table_name)
    finally:
        # Bucketing metadata is only available through the catalog. The table is external, so DROP keeps its files.
        spark.sql(f"DROP TABLE {table_name}")


def _ids_for_hash_join(df: DataFrame) -> DataFrame:
    """Return the `doc_id` column hinted as the build side of a hash join, to avoid sorting the texts."""
    ids = Lookup.stored(df.select("doc_id"))
    return ids.hinted() if ids.is_small else ids.table.distinct().hint("shuffle_hash")


def filter_kept_documents(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return the documents kept by `decisions` (`doc_id`, `kept`), with their original columns.

    An id is kept only if none of its decisions rejects it, and is then deduplicated to one row. Rows with a null id
    are dropped. Only rejected and duplicate ids are joined, and they are broadcast if there are few. Regardless of
    their number, documents written by `write_bucketed_by_id` are not shuffled.
    """
    docs_with_id = docs.filter(col("doc_id").isNotNull())
    rejected_ids = _ids_for_hash_join(decisions.filter(~col("kept")))
    duplicate_ids = _ids_for_hash_join(
        docs_with_id.groupBy("doc_id").agg(count("*").alias("n")).filter("n > 1")
    )
    kept_docs = docs_with_id.join(rejected_ids, "doc_id", "left_anti")
    if not duplicate_ids.isEmpty():
        deduplicated = kept_docs.join(
            duplicate_ids, "doc_id", "left_semi"
        ).dropDuplicates(["doc_id"])
        kept_docs = kept_docs.join(duplicate_ids, "doc_id", "left_anti").union(
            deduplicated
        )
    return kept_docs.select(
        *(col("`" + name.replace("`", "``") + "`") for name in docs.columns)
    )
