"""Pipeline that turns raw documents into packed training sequences.

Every stage takes `(spark, docs, sf_dir)`, where `sf_dir` contains the `labels` and `benchmark` tables. Each stage's
output is materialized as Parquet, so losing an executor only recomputes part of one stage. All stages except the last
preserve the input columns. Edge cases follow the conventions in `meterworks.llm`; the first stage drops rows with
null or blank text or a null id.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, size

from meterworks.llm import decontamination, packing, quality, simhash, substring_dedup
from meterworks.llm.frames import (
    deduplicate_by_doc_id,
    filter_passing_documents,
    stored,
)
from meterworks.llm.queries import read_table, training_sequences


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the co-trained classifier rejects.

    Null and blank texts are rejected. Rows that share an id are kept only if all of them are accepted.
    """
    scores = quality.classify_quality(docs, read_table(spark, sf_dir, "labels"))
    return filter_passing_documents(docs, scores, col("keep"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each SimHash near-duplicate group.

    Duplicate rows are reduced to one. All texts without words, including nulls, form a single group.
    """
    groups = simhash.find_near_duplicate_groups(docs)
    return deduplicate_by_doc_id(
        docs, groups.filter(col("doc_id") == col("component_id"))
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that already appear in an earlier document.

    A document is dropped if all its text is removed. Null, empty and short texts are kept, and duplicate rows get
    the same result.
    """
    return substring_dedup.deduplicate_passages(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap with a benchmark item.

    Null and empty texts never match. Rows that share an id are all dropped if any of them is contaminated.
    """
    contamination = decontamination.find_contamination(
        docs, read_table(spark, sf_dir, "benchmark")
    )
    return filter_passing_documents(docs, contamination, size("hit_words") == 0)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and its position in a training sequence.

    A null or empty text yields only the end token, long texts are split into chunks, and duplicate rows are each packed.
    """
    return packing.sequence_pieces(training_sequences(docs)).withColumn(
        "ids_crc32", crc32("ids")
    )


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
