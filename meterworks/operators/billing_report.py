"""Build the month-end billing report, format it for export, and validate the exported lines."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    asc_nulls_last,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    get,
    isnotnull,
    isnull,
    lit,
    row_number,
    when,
)

from meterworks.functions.amounts import round_to_scale, sum_or_zero
from meterworks.functions.csv_fields import split_fields
from meterworks.functions.export_format import format_export_line, quote_text
from meterworks.operators.charges import (
    ACCOUNT_PERIOD_KEY,
    MATCH_KEYS,
    PERIOD_KEY,
    build_account_statements,
    with_detail_match_keys,
    with_summary_match_keys,
    aggregate_by_rate,
)
from meterworks.operators.frames import with_columns_computed_once
from meterworks.operators.identifiers import (
    filter_exportable_identifiers,
    pack_identifiers,
)
from meterworks.operators.joins import lookup_join, filter_by_keys, salted_join
from meterworks.session import materialize

# Columns of an export line, in order. `rus` holds four fields per rate and `identifiers` two per identifier.
EXPORTED_COLUMNS = [
    "year",
    "period",
    "account_code",
    "usage_start_date",
    "usage_end_date",
    "detail_line",
    "num_rus",
    "rus",
    "num_identifiers",
    "identifiers",
]
REPORT_KEY = [*ACCOUNT_PERIOD_KEY, "detail_uid", "load_tracking_uid"]
REPORT_SCHEMA = """
    year int, period int, account_code string, detail_uid bigint, load_tracking_uid bigint,
    usage_start_date date, usage_end_date date, detail_line int,
    num_rus bigint, rus string, num_identifiers bigint, identifiers string"""

# This join key excludes the load: every account that shares a detail line gets one row per load that tags it.
_DETAIL_LINE_KEY = ["detail_uid", "detail_line"]
# Packed identifiers can be very long, so a few accounts produce enough output to fill a task.
_ACCOUNTS_PER_SALT = 16

_RATE_COUNT_FIELD = EXPORTED_COLUMNS.index("num_rus")
_FIELDS_PER_RATE, _FIELDS_PER_IDENTIFIER = 4, 2


def filter_details_to_summary_range(detail: DataFrame, summary: DataFrame) -> DataFrame:
    """Filter details to the summaries' range of accounting start dates, since no other details can match.

    Details have no period column, so Spark cannot prune them on its own. Collecting the two bounds first enables
    predicate pushdown, so a one-month report does not shuffle every month's details.
    """
    min_start, max_start = summary.agg(F.min("start_date"), F.max("start_date")).first()
    return detail.filter(
        col("accounting_start_date").between(lit(min_start), lit(max_start))
    )


def last_detail_lines(summary: DataFrame, detail: DataFrame) -> DataFrame:
    """Return the highest matched detail line per period, account and detail uid.

    Only the maximum is needed, so both sides are pre-aggregated to avoid the many-to-many join.
    """
    summary_keys = (
        with_summary_match_keys(summary)
        .select(*PERIOD_KEY, *MATCH_KEYS)
        .dropna(subset=MATCH_KEYS)
        .distinct()
    )
    max_line = F.max("detail_line").alias("detail_line")
    candidates = (
        with_detail_match_keys(filter_details_to_summary_range(detail, summary))
        .groupBy(*MATCH_KEYS, "detail_uid")
        .agg(max_line)
    )
    return (
        lookup_join(candidates, summary_keys, MATCH_KEYS)
        .groupBy(*ACCOUNT_PERIOD_KEY, "detail_uid")
        .agg(max_line)
    )


def _pack_last_line_identifiers(
    last_lines: DataFrame, identifiers: DataFrame
) -> DataFrame:
    """Pack exportable identifiers for the materialized `last_lines` only."""
    return pack_identifiers(
        filter_by_keys(
            filter_exportable_identifiers(identifiers), last_lines, _DETAIL_LINE_KEY
        )
    )


def build_month_end_report(
    summary: DataFrame,
    detail: DataFrame,
    identifiers: DataFrame,
    identifier_pattern: str | None = None,
    half_up: bool = False,
) -> DataFrame:
    """Return each account's statement once per last detail line with identifiers, for all periods in `summary`.

    `identifier_pattern` is a LIKE pattern on the packed identifiers, including names, used to select an environment.
    For `half_up`, see `build_account_statements`.
    """
    last_lines = materialize(last_detail_lines(summary, detail))
    packed_identifiers = _pack_last_line_identifiers(last_lines, identifiers)
    if identifier_pattern is not None:
        packed_identifiers = packed_identifiers.filter(
            col("identifiers").like(identifier_pattern)
        )
    lines = salted_join(
        last_lines,
        packed_identifiers,
        _DETAIL_LINE_KEY,
        rows_per_salt=_ACCOUNTS_PER_SALT,
    )
    report = lookup_join(
        lines, build_account_statements(summary, half_up), ACCOUNT_PERIOD_KEY
    )
    return report.select(
        *REPORT_KEY, *(name for name in EXPORTED_COLUMNS if name not in REPORT_KEY)
    )


def with_export_line(report: DataFrame) -> DataFrame:
    """Add a `line` column containing the report row serialized for invoicing."""
    columns = {name: col(name) for name in EXPORTED_COLUMNS} | {
        "account_code": quote_text(col("account_code"))
    }
    typed_columns = [
        (column, report.schema[name].dataType) for name, column in columns.items()
    ]
    return report.withColumn("line", format_export_line(typed_columns))


def export_coverage(
    summary: DataFrame,
    detail: DataFrame,
    identifiers: DataFrame,
    identifier_pattern: str,
) -> DataFrame:
    """Count export rows per period and billed account, with a status that explains any omission.

    `export_error` is the amount by which summing the export would overstate or understate the account's charges.
    """
    last_lines = materialize(last_detail_lines(summary, detail))
    match_count = count_if(col("identifiers").like(identifier_pattern)).alias(
        "fitting_loads"
    )
    line_matches = (
        _pack_last_line_identifiers(last_lines, identifiers)
        .groupBy(*_DETAIL_LINE_KEY)
        .agg(match_count)
    )
    export_counts = (
        lookup_join(last_lines, line_matches, _DETAIL_LINE_KEY, "left")
        .groupBy(*ACCOUNT_PERIOD_KEY)
        .agg(
            bool_or(isnotnull("fitting_loads")).alias("identified"),
            F.sum("fitting_loads").alias("export_rows"),
        )
    )
    billed_totals = summary.groupBy(*ACCOUNT_PERIOD_KEY).agg(
        sum_or_zero("money_value").alias("money")
    )
    export_rows = coalesce("export_rows", lit(0))
    status = (
        when(col("identified").isNull(), "no_detail")
        .when(~col("identified"), "no_identifiers")
        .when(export_rows == 0, "filtered_out")
        .when(export_rows == 1, "exported_once")
        .otherwise("exported_repeatedly")
    )
    return lookup_join(billed_totals, export_counts, ACCOUNT_PERIOD_KEY, "left").select(
        *ACCOUNT_PERIOD_KEY,
        "money",
        export_rows.alias("export_rows"),
        status.alias("status"),
        (col("money") * (export_rows - 1)).cast("decimal(38,4)").alias("export_error"),
    )


def _parse_count_field(index: Column) -> Column:
    field = get("fields", index.try_cast("int"))
    return when(field.rlike(r"^[0-9]{1,9}\z"), field.try_cast("bigint"))


def validate_export(export: DataFrame) -> DataFrame:
    """Check that each distinct export line can be parsed using its declared item counts.

    The format has no escaping and its counts include omitted items, so dirty values can make a line unparseable.
    """
    line = col("line")
    has_line_break = line.rlike(r"[\r\n]")
    lines = with_columns_computed_once(
        export.groupBy("line").agg(count("*").alias("copies")),
        fields=when(~has_line_break, split_fields(line)),
    )
    ident_count_index = (
        _RATE_COUNT_FIELD
        + 1
        + _FIELDS_PER_RATE * _parse_count_field(lit(_RATE_COUNT_FIELD))
    )
    expected_field_count = (
        ident_count_index
        + 1
        + _FIELDS_PER_IDENTIFIER * _parse_count_field(ident_count_index)
    )
    status = (
        when(has_line_break, "line_break")
        .when(col("fields").isNull(), "unclosed_quote")
        .when(array_size("fields") == expected_field_count, "ok")
        .otherwise("count_mismatch")
    )
    return lines.select(
        "line",
        "copies",
        array_size("fields").alias("field_count"),
        status.alias("status"),
    )


def build_invoice_lines(
    export: DataFrame, summary: DataFrame, half_up: bool = False
) -> DataFrame:
    """Build one invoice line per rate for each account in a single period's `export`.

    The export repeats an account's full statement on each of its `export_rows` and is not always parseable. Rates
    therefore come from the period's `summary`, at their exported scale, so dirty values never drop an account. A rate
    omitted from the export because of a null field is kept, with a `status` that names the field.
    """
    export_counts = export.groupBy("account_code").agg(count("*").alias("export_rows"))
    window = Window.partitionBy("account_code").orderBy(
        asc_nulls_last("rate_code"), asc_nulls_last("rate_table")
    )
    rates = aggregate_by_rate(summary, half_up).join(export_counts, "account_code")
    items = rates.select(
        "account_code",
        row_number().over(window).alias("item_no"),
        "rate_code",
        "units",
        col("mean_rate").alias("rate"),
        round_to_scale(col("money"), 2, half_up).cast("decimal(28,2)").alias("money"),
        "export_rows",
    )
    null_checks = (
        when(isnull(field), f"no_{field}")
        for field in ("rate_code", "units", "rate", "money")
    )
    return items.withColumn("status", coalesce(*null_checks, lit("ok")))
