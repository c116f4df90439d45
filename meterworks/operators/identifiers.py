"""Operators for identifiers, the name/value tags that link a detail line to a server, zone or cost center."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    concat,
    count,
    count_if,
    inline,
    lit,
    nullif,
    when,
)

from meterworks.functions.export_format import quote_text
from meterworks.operators.charges import concat_ordered_items

DETAIL_LINE_KEY = ["load_tracking_uid", "detail_uid", "detail_line"]

ACCOUNT_CODE = "ACCOUNT_CODE"
SERVER = "SERVER"
COST_CENTER = "COST_CENTER"

# Maps each wide-format column to its source identifier name.
WIDE_COLUMNS = {
    "account_code": ACCOUNT_CODE,
    "server": SERVER,
    "network_zone": "NetworkZone",
    "template_name": "TemplateName",
    "cost_center": COST_CENTER,
}


def with_identifier_names(identifiers: DataFrame, name_lookup: DataFrame) -> DataFrame:
    """Add `ident_name`, which is null for an unknown `ident_number`. The other operators here require this column."""
    return identifiers.join(name_lookup, "ident_number", "left")


def filter_exportable_identifiers(
    identifiers: DataFrame, excluded: Sequence[str] = (ACCOUNT_CODE,)
) -> DataFrame:
    """Drop unnamed and `excluded` identifiers. The default excludes the account code, which is exported separately."""
    return identifiers.filter(
        col("ident_name").isNotNull() & ~col("ident_name").isin(*excluded)
    )


def pack_identifiers(identifiers: DataFrame) -> DataFrame:
    """Count and list each line's `name,"value"` pairs, sorted by number and value. Nulls are counted but not listed."""
    item = concat("ident_name", lit(","), quote_text(col("ident_value")))
    return identifiers.groupBy(*DETAIL_LINE_KEY).agg(
        count("*").alias("num_identifiers"),
        concat_ordered_items(item, "ident_number", "ident_value").alias("identifiers"),
    )


def get_identifier_values(
    identifiers: DataFrame, name: str, output_col: str
) -> DataFrame:
    """Return each detail line's non-empty values for the named identifier."""
    matching = identifiers.filter(
        (col("ident_name") == name) & (col("ident_value") != "")
    )
    return matching.select(*DETAIL_LINE_KEY, col("ident_value").alias(output_col))


def pivot_identifiers(identifiers: DataFrame) -> DataFrame:
    """Pivot to one row per line, with the minimum non-empty value of each known identifier and a count of the rest."""
    name = col("ident_name")
    value = nullif("ident_value", lit(""))
    return identifiers.groupBy(*DETAIL_LINE_KEY).agg(
        *(
            F.min(when(name == known_name, value)).alias(column)
            for column, known_name in WIDE_COLUMNS.items()
        ),
        count_if(name.isNull() | ~name.isin(*WIDE_COLUMNS.values())).alias(
            "other_count"
        ),
    )


def find_frequent_values(identifiers: DataFrame, support: float = 0.02) -> DataFrame:
    """Return every value whose relative frequency within its identifier is at least `support`, and none below half that.

    Each task builds one frequent-items sketch per name, so shuffle size does not grow with value cardinality. The
    sketch is sized to keep its error under a tenth of `support`, and the filter threshold is set midway between
    the two bounds.
    """
    top_k = int(2 / support)
    max_tracked = int(40 / support)
    top_values = (
        identifiers.dropna(subset=["ident_name", "ident_value"])
        .groupBy("ident_name")
        .agg(
            count("*").alias("name_rows"),
            call_function(
                "approx_top_k", col("ident_value"), lit(top_k), lit(max_tracked)
            ).alias("top"),
        )
    )
    return (
        top_values.select(
            "ident_name",
            "name_rows",
            inline("top").alias("ident_value", "row_estimate"),
        )
        .filter(col("row_estimate") >= 0.75 * support * col("name_rows"))
        .select("ident_name", "ident_value", "name_rows", "row_estimate")
    )
