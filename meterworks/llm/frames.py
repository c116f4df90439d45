"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    count,
    inline,
    isnotnull,
    lit,
    min_by,
    shiftrightunsigned,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from meterworks.llm.expressions import nested_literal
from meterworks.llm.worker_memory import BatchFunction, with_memory_cleanup
from meterworks.operators.frames import create_single_row_df
from meterworks.operators.joins import filter_by_keys
from meterworks.session import configure, get_fixed_partition_count, materialize

# Vectorized code needs tens of bytes of working memory per byte of text, so keep the batches sent to Python small.
_ARROW_BATCH_BYTES = ("spark.sql.execution.arrow.maxBytesPerBatch", str(2**19))
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply the Spark settings required by the corpus operators."""
    spark.conf.set(*_ARROW_BATCH_BYTES)
    return configure(spark)


def select_doc_texts(docs: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select `doc_id`, `text` and any extra columns, dropping rows with a null ID and replacing null text with ''."""
    configure_session(docs.sparkSession)
    text = coalesce(col("text").cast("string"), lit("")).alias("text")
    return docs.filter(isnotnull("doc_id")).select(
        col("doc_id").cast("long").alias("doc_id"), text, *extra_columns
    )


def stored(df: DataFrame) -> DataFrame:
    """Materialize `df` to shared storage and have Spark clean up its shuffle files as soon as the write finishes."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP)
    conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        return materialize(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP, previous_value)


def _filter_by_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    return filter_by_keys(docs, ids, ["doc_id"]).select(docs["*"])


def filter_passing_documents(
    docs: DataFrame, results: DataFrame, condition: Column
) -> DataFrame:
    """Filter `docs` to the `doc_id` values whose rows in `results` all satisfy `condition`, leaving rows unchanged."""
    doc_results = results.groupBy("doc_id").agg(bool_and(condition).alias("passes"))
    return _filter_by_ids(docs, stored(doc_results.filter("passes").select("doc_id")))


def deduplicate_by_doc_id(docs: DataFrame, selected_ids: DataFrame) -> DataFrame:
    """Return one row per `doc_id` in `selected_ids`, keeping the row whose text sorts first.

    Each selected ID must appear as many times in `selected_ids` as in `docs`. Only rows with duplicate IDs are
    shuffled, and each task sends one row per ID.
    """
    ids = stored(selected_ids.groupBy("doc_id").agg((count("*") > 1).alias("repeated")))
    unique_docs = _filter_by_ids(docs, ids.filter(~col("repeated")))
    duplicate_ids = ids.filter("repeated")
    if duplicate_ids.isEmpty():
        return unique_docs
    duplicate_docs = _filter_by_ids(docs, duplicate_ids).select(
        "doc_id", struct("*").alias("row")
    )
    first_row = min_by("row", coalesce("row.text", lit(""))).alias("row")
    return unique_docs.union(
        duplicate_docs.groupBy("doc_id").agg(first_row).select("row.*")
    )


def bounded_sample(df: DataFrame, key: str, max_rows: int) -> DataFrame:
    """Sample up to `max_rows` rows with the lowest key hashes. The sample is deterministic regardless of partitioning.

    A map-side filter drops rows whose hash is well above the cutoff, so the final sort sees a small multiple of
    `max_rows` rows in total rather than `max_rows` from every task.
    """
    normalized_hash = shiftrightunsigned(xxhash64(key, lit("sample")), 11) / 2**53
    fraction = (2 * max_rows + 100) / max(df.count(), 1)
    return (
        df.filter(normalized_hash < fraction)
        .orderBy(normalized_hash, key)
        .limit(max_rows)
    )


def create_literal_df(
    spark: SparkSession, rows: Sequence[dict], schema: str
) -> DataFrame:
    """Create a small DataFrame from literals in the query plan, without starting a Python worker."""
    return create_single_row_df(spark).select(
        inline(nested_literal(list(rows), f"array<struct<{schema}>>"))
    )


def map_batches(
    df: DataFrame, func: BatchFunction, schema: StructType | str
) -> DataFrame:
    """Apply `func` to each partition's Arrow batches and release its working memory afterwards."""
    return df.mapInArrow(with_memory_cleanup(func), schema)


def apply_by_key(df: DataFrame, key: str, func: Callable, schema: str) -> DataFrame:
    """Apply `func` to each group as an Arrow table. Intended for compute-heavy groups whose size is known to be bounded.

    The partition count is explicit because Spark would otherwise coalesce partitions by size and leave cores idle.
    """
    repartitioned = df.repartition(get_fixed_partition_count(df.sparkSession), key)
    return repartitioned.groupBy(key).applyInArrow(lambda group: func(group), schema)
