"""Exact token statistics from a histogram of document lengths.

The corpus is tokenized once and aggregated into a document count per length. Suffix sums over that histogram then
give the totals, any quantile, and the tokens retained under any context limit, without rescanning the texts.
"""

from collections.abc import Iterator, Sequence
from decimal import Decimal
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    lit,
    max_by,
    shiftright,
    struct,
    try_divide,
)

from meterworks.errors import InvalidArgument
from meterworks.llm.frames import (
    create_literal_df,
    select_doc_texts,
    map_batches,
    stored,
)
from meterworks.llm.tokenization import encode_batches, broadcast_tokenizer

_HISTOGRAM_SCHEMA = "length long, documents long"
# A text is under 2**31 bytes, so there are at most 2**16 length bands, regardless of corpus size.
_BAND_BITS = 15


def _count_lengths(
    tokenizer: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for _, _, offsets in encode_batches(tokenizer, batches):
        yield pa.record_batch(
            list(np.unique(np.diff(offsets), return_counts=True)),
            ["length", "documents"],
        )


def length_histogram(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Count `documents` by `length` in tokens. Null and empty texts have length 0; duplicate rows are counted."""
    count_fn = partial(
        _count_lengths, broadcast_tokenizer(docs.sparkSession, tokenizer_path)
    )
    partial_counts = map_batches(
        select_doc_texts(docs).select("text"), count_fn, _HISTOGRAM_SCHEMA
    )
    return partial_counts.groupBy("length").agg(F.sum("documents").alias("documents"))


def _exclusive_prefix_sum(column: str, window: WindowSpec) -> Column:
    return coalesce(
        F.sum(column).over(window.rowsBetween(Window.unboundedPreceding, -1)), lit(0)
    )


def _truncated_tokens(limit_col: str) -> Column:
    retained_tokens = (
        col("total_tokens")
        - col("longer_tokens")
        + col(limit_col) * col("longer_documents")
    )
    return retained_tokens.alias("truncated_tokens")


def length_profile(histogram: DataFrame) -> DataFrame:
    """Add suffix sums to a histogram, or to a union of histograms.

    Each `length` has its `documents`; the `longer_documents` and their `longer_tokens`; the corpus-wide
    `total_documents` and `total_tokens`; the `truncated_tokens` retained if every document is truncated to this
    length; and the `quantile`, the fraction of documents of at most this length. Length 0 always has a row, so an
    empty corpus returns only that row, with a null quantile.
    """
    zero_row = create_literal_df(
        histogram.sparkSession, [{"length": 0, "documents": 0}], _HISTOGRAM_SCHEMA
    )
    by_length = (
        histogram.select("length", "documents").union(zero_row).groupBy("length")
    )
    lengths = stored(by_length.agg(F.sum("documents").alias("documents"))).withColumns(
        {
            "tokens": col("length") * col("documents"),
            "band": shiftright("length", _BAND_BITS),
        }
    )
    band_totals = lengths.groupBy("band").agg(
        F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")
    )
    across_bands = Window.orderBy(desc("band"))
    within_band = Window.partitionBy("band").orderBy(desc("length"))
    all_bands = across_bands.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    measures = ("documents", "tokens")
    band_offsets = band_totals.select(
        "band",
        *(
            _exclusive_prefix_sum(name, across_bands).alias(f"carried_{name}")
            for name in measures
        ),
        *(F.sum(name).over(all_bands).alias(f"total_{name}") for name in measures),
    )
    suffix_sums = lengths.join(band_offsets, "band").select(
        "length",
        "documents",
        *(
            (col(f"carried_{name}") + _exclusive_prefix_sum(name, within_band)).alias(
                f"longer_{name}"
            )
            for name in measures
        ),
        "total_documents",
        "total_tokens",
    )
    quantile = try_divide(
        col("total_documents") - col("longer_documents"), "total_documents"
    )
    return suffix_sums.select(
        "*", _truncated_tokens("length"), quantile.alias("quantile")
    )


def context_limit_totals(profile: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Return `longer_documents`, the retained `truncated_tokens` and `total_tokens` for each `context_limit`."""
    if any(limit < 0 for limit in limits):
        raise InvalidArgument("a context limit cannot be negative")
    with_limits = profile.withColumn(
        "context_limit", explode(lit(list(limits)).cast("array<long>"))
    )
    sums = max_by(
        struct("longer_documents", "longer_tokens", "total_tokens"), "length"
    ).alias("sums")
    totals = (
        with_limits.filter(col("length") <= col("context_limit"))
        .groupBy("context_limit")
        .agg(sums)
    )
    return totals.select("context_limit", "sums.*").select(
        "context_limit",
        "longer_documents",
        _truncated_tokens("context_limit"),
        "total_tokens",
    )


def length_quantiles(profile: DataFrame, probabilities: Sequence[float]) -> DataFrame:
    """For each `share`, return the smallest document `length` whose cumulative fraction of documents reaches it."""
    if not all(0 <= probability <= 1 for probability in probabilities):
        raise InvalidArgument("a quantile lies between 0 and 1")
    decimal_probs = lit(
        [Decimal(str(probability)) for probability in probabilities]
    ).cast("array<decimal(16,15)>")
    with_shares = profile.filter(col("documents") > 0).withColumn(
        "share", explode(decimal_probs)
    )
    meets_share = col("total_documents") - col("longer_documents") >= col(
        "share"
    ) * col("total_documents")
    quantiles = (
        with_shares.filter(meets_share)
        .groupBy("share")
        .agg(F.min("length").alias("length"))
    )
    return quantiles.withColumn("share", col("share").cast("double"))
