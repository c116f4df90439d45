"""Queries of the form `(spark, data_dir)` that run each corpus operator on full tables with production parameters.

`data_dir` contains `documents`, `pages`, `benchmark` and `labels` as `<table>.parquet`. Where an operator returns
texts or token ids, its query reports their sizes and digests.
"""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    col,
    crc32,
    greatest,
    length,
    lit,
    lower,
    lpad,
    regexp_extract,
    sha2,
    size,
    sort_array,
)

from meterworks import storage
from meterworks.llm import (
    capture_index,
    decontamination,
    licenses,
    packing,
    quality,
    simhash,
    substring_dedup,
    token_counts,
    url_filter,
    urls,
    warc,
)
from meterworks.llm.frames import create_literal_df, configure_session
from meterworks.llm.tokenization import resolve_tokenizer_path
from meterworks.session import make_work_path

TOKENIZER_FILENAME = "word_bpe_49k.json"
SEQUENCE_LENGTH = 4096
EOS_TOKEN_ID = 2
CRAWLED_AT = datetime(2024, 3, 4, tzinfo=timezone.utc)
URL_LIST = [
    {"verdict": url_filter.BLOCK, "host": "net", "path": "/"},
    {"verdict": url_filter.ALLOW, "host": "example.net", "path": "/en/"},
    {"verdict": url_filter.BLOCK, "host": "example.com", "path": "/de/"},
    {"verdict": url_filter.ALLOW, "host": "org", "path": "/fr/"},
]


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return configure_session(spark).read.parquet(
        storage.escape_glob(f"{data_dir}/{table}.parquet")
    )


def archived_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC as one crawl, read them back, and return each capture's position in the merged index."""
    pages = read_table(spark, data_dir, "pages").withColumn(
        "captured_at", lit(CRAWLED_AT)
    )
    manifest = warc.write_archives(pages, make_work_path(spark, "warc"))
    histories = capture_index.build_capture_histories(warc.read_archives(manifest))
    record_columns = [
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
    ]
    return histories.select(
        *record_columns, "url_key", "position", "capture_number", "url_captures"
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license family and its counts of predicted and confirmed license statements."""
    docs = read_table(spark, data_dir, "documents")
    detected = licenses.aggregate_document_licenses(
        licenses.classify_paragraphs(docs, licenses.train_license_model(docs))
    )
    confirmed = F.filter("statements", lambda statement: statement["confirmed"])
    matching_statements = F.filter(
        confirmed, lambda statement: statement["family"] == col("license")
    )
    return detected.select(
        "doc_id",
        "license",
        array_max(matching_statements["probability"]).alias("probability"),
        array_max(matching_statements["similarity"]).alias("similarity"),
        array_join("families", ",").alias("families"),
        "n_paragraphs",
        size("statements").alias("n_predicted"),
        size(confirmed).alias("n_confirmed"),
    )


def training_sequences(docs: DataFrame) -> DataFrame:
    """Pack documents using the production tokenizer, sequence length and EOS token."""
    return packing.pack_documents(
        docs, resolve_tokenizer_path(TOKENIZER_FILENAME), SEQUENCE_LENGTH, EOS_TOKEN_ID
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the training sequences, with a checksum of its token ids."""
    pieces = packing.sequence_pieces(
        training_sequences(read_table(spark, data_dir, "documents"))
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "size_class",
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(
        read_table(spark, data_dir, "documents")
    )
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that overlap benchmark passages, with a digest of the matched item ids."""
    docs, benchmark = (
        read_table(spark, data_dir, table) for table in ("documents", "benchmark")
    )
    item_ids = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return decontamination.find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        size("hit_words").cast("long").alias("n_hit"),
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids, 256).alias("items_sha256"),
        (size("hit_words") > 0).alias("contaminated"),
    )


def token_length_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the document count, quantile and tokens retained at that context size for each document length."""
    histogram = token_counts.length_histogram(
        read_table(spark, data_dir, "documents"),
        resolve_tokenizer_path(TOKENIZER_FILENAME),
    )
    return token_counts.length_profile(histogram)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document duplicates an earlier one, with a digest of the deduplicated text."""
    return substring_dedup.remove_duplicate_spans(
        read_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's content, metadata and combined probabilities of good quality, and a `keep` flag."""
    return quality.classify_quality(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page URL as allowed or blocked, using `URL_LIST` and rules mined from document labels.

    The trailing number in a page's path is its `doc_id`. Pages whose document is low quality or toxic are labelled
    as blocked for rule mining.
    """
    pages = read_table(spark, data_dir, "pages")
    labels = read_table(spark, data_dir, "labels")
    doc_id = (
        regexp_extract(urls.path(col("url")), r"/(\d+)(?:\.\w+|/)?$", 1)
        .try_cast("long")
        .alias("doc_id")
    )
    is_blocked = greatest(col("quality") == 0, col("toxic") == 1).alias("blocked")
    rules = url_filter.mine_rules(
        pages.select("url", doc_id).join(labels.select("doc_id", is_blocked), "doc_id")
    )
    url_list = create_literal_df(
        spark, URL_LIST, "verdict string, host string, path string"
    )
    return url_filter.classify_urls(pages, url_list, rules)
