"""Tests for billing job outputs, reruns, recovery from interruption and invalid input handling."""

from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from meterworks.errors import (
    ControlTotalMismatch,
    InvalidArgument,
    SchemaMismatch,
    StageFailed,
)
from meterworks.operators.billing_checks import control_totals
from meterworks.operators.billing_report import build_invoice_lines
from meterworks.operators.charges import rtrim_strings
from meterworks.periods import Period
from meterworks.plans import billing_export, billing_tables, inputs, month_end_close
from meterworks.plans.stored_query import export_stored_query
from meterworks.queries import sql
from meterworks.sources import TableFolder
from meterworks.sources.schemas import BILLING_TABLES
from tests.support import (
    assert_same_rows,
    make_detail_row,
    get_file_mtimes,
    make_ident_row,
    read_text,
    run_sql,
    make_summary_row,
)

RATES = "2,CPU,40.00000,0.37500000,12.50,MEM,4.00000,0.00000000,-1.23"


def february_date(day: int) -> date:
    return date(2018, 2, day)


@pytest.fixture
def worked_example(source_of):
    return source_of(
        bill_summary=[
            make_summary_row("A1  ", "CPU", february_date(1), "10", "0.5", "5"),
            make_summary_row("A1", "CPU", february_date(2), "30", "0.25", "7.509"),
            make_summary_row("A1", "MEM", february_date(2), "4", "0", "-1.239"),
            make_summary_row("A2", "CPU", february_date(3), "1", "1", "1"),
            make_summary_row("A3", "CPU", february_date(4), "2", "1", "2"),
            make_summary_row("A1", "CPU", date(2018, 1, 31), "99", "1", "99"),
        ],
        bill_detail=[
            make_detail_row(100, 1, "A1", "CPU", february_date(1)),
            make_detail_row(100, 2, "A1", "CPU", february_date(2)),
            make_detail_row(100, 9, "A1", "CPU", february_date(20)),
            make_detail_row(101, 1, "A1", "MEM", february_date(2)),
            make_detail_row(102, 1, "A3", "CPU", february_date(4)),
            make_detail_row(103, 1, None, "CPU", february_date(4)),
        ],
        detail_idents=[
            make_ident_row(100, 1, 2, "srv-prd-old"),
            make_ident_row(100, 2, 1, "A1"),
            make_ident_row(100, 2, 3, "a,b"),
            make_ident_row(100, 2, 2, "srv-prd-1  "),
            make_ident_row(100, 9, 2, "srv-prd-9"),
            make_ident_row(101, 1, 2, "srv-prd-2"),
            make_ident_row(102, 1, 2, 'srv-stg-1"'),
        ],
        ident_names=[
            {"ident_number": number, "ident_name": name}
            for number, name in enumerate(
                ["ACCOUNT_CODE", "SERVER  ", "SEGMENT "], start=1
            )
        ],
    )


def test_month_end_export_matches_expected_lines(worked_example, output):
    billing_export.export_month_end(worked_example, "2018-03-01", "%srv-prd%", output)
    assert read_text(f"{output}/export") == [
        f'2018,2,"A1",20180201,20180202,2,{RATES},2,SERVER,"srv-prd-1",SEGMENT,"a,b"',
        f'2018,2,"A1",20180201,20180202,1,{RATES},1,SERVER,"srv-prd-2"',
    ]
    billing_export.export_month_end(
        worked_example, "2018-03-01", "%srv-prd%", output, half_up=True
    )
    assert (
        RATES.replace("12.50", "12.51").replace("-1.23", "-1.24")
        in read_text(f"{output}/export")[0]
    )
    billing_export.export_month_end(worked_example, "2018-03-01", "%nothing%", output)
    assert read_text(f"{output}/export") == []


def test_accounts_with_multiple_or_malformed_export_lines_are_invoiced_once(
    worked_example,
):
    export_df = billing_export.build_export_rows(worked_example, "2018-03-01", "%")
    assert_same_rows(
        build_invoice_lines(
            export_df, inputs.load_summary(worked_example, Period(2018, 2))
        ),
        [
            ("A1", 1, "CPU", 40, Decimal("0.375"), Decimal("12.50"), 2, "ok"),
            ("A1", 2, "MEM", 4, 0, Decimal("-1.23"), 2, "ok"),
            ("A3", 1, "CPU", 2, 1, 2, 1, "ok"),
        ],
    )


def test_export_is_sorted_by_account_across_part_files(
    spark, data_dirs, settings, output
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = billing_export.export_month_end(
        TableFolder(spark, data_dirs["small"]), "2024-03-04", "%", output
    ).collect()
    assert len(list(Path(output, "export").glob("part-*"))) > 1
    assert read_text(f"{output}/export") == [row.line for row in sorted(rows)]


def test_failed_export_reports_stage_and_preserves_previous_output(
    worked_example, output
):
    billing_export.export_month_end(worked_example, "2018-03-01", "%", output)
    previous_lines = read_text(f"{output}/export")
    Path(worked_example.folder, "detail_idents.parquet").write_text(
        "made up for the test: not Parquet"
    )
    with pytest.raises(StageFailed, match="compute the report"):
        billing_export.export_month_end(worked_example, "2018-03-01", "%", output)
    with pytest.raises(StageFailed, match="read the billing tables"):
        billing_export.export_month_end(
            TableFolder(worked_example.spark, output), "2018-03-01", "%", output
        )
    with pytest.raises(InvalidArgument):
        billing_export.export_month_end(worked_example, "2018-02-30", "%", output)
    assert read_text(f"{output}/export") == previous_lines


def test_malformed_lines_and_null_key_charges_are_quarantined(
    spark, worked_example, output
):
    billing_export.validate_export(
        billing_export.build_export_rows(worked_example, "2018-03-01", "%"), output
    )
    assert_same_rows(
        spark.read.parquet(f"{output}/export_quarantine").select("status"),
        [("unclosed_quote",)],
    )
    billing_tables.reconcile_charges(worked_example, output)
    assert_same_rows(
        spark.read.parquet(f"{output}/unmatchable_charges").select(
            "side", "detail_uid"
        ),
        [("detail", 103)],
    )


def test_drill_down_filters_are_optional(worked_example):
    result_df = billing_tables.drill_down(worked_example, Period(2018, 2)).select(
        "account_code", "detail_uid"
    )
    assert_same_rows(
        result_df, [("A1", 100), ("A1", 100), ("A1", 101), ("A2", None), ("A3", 102)]
    )


def test_stored_query_binds_parameters(worked_example, tmp_path, output):
    query_path = tmp_path / "query.sql"
    query_path.write_text(
        "SELECT period, sum(money_value) FROM bill_summary WHERE rate_code = :code GROUP BY 1 ORDER BY 1"
    )
    export_stored_query(worked_example, query_path, {"code": "CPU"}, output)
    assert read_text(f"{output}/stored_queries/query.sql") == ["1,99.0000", "2,15.5090"]
    export_stored_query(worked_example, query_path, {"code": "CPU' OR '' = '"}, output)
    assert read_text(f"{output}/stored_queries/query.sql") == []
    with pytest.raises(StageFailed, match="prepare the query"):
        export_stored_query(worked_example, query_path, {}, output)
    with pytest.raises(StageFailed, match="read the query file"):
        export_stored_query(worked_example, tmp_path / "absent.sql", {}, output)


def test_stored_query_returns_written_rows_and_preserves_other_exports(
    worked_example, tmp_path, output
):
    billing_export.export_month_end(worked_example, "2018-03-01", "%", output)
    export_mtimes = get_file_mtimes(output)
    query_path = tmp_path / "export"
    query_path.write_text(
        "SELECT reflect('java.util.UUID', 'randomUUID') FROM bill_summary"
    )
    returned_lines = [
        row.line
        for row in export_stored_query(worked_example, query_path, {}, output).collect()
    ]
    query_path.write_text(
        "SELECT raise_error('made up for the test') FROM bill_summary"
    )
    with pytest.raises(StageFailed, match="run the query"):
        export_stored_query(worked_example, query_path, {}, output)
    assert read_text(f"{output}/stored_queries/export") == returned_lines
    assert export_mtimes.items() <= get_file_mtimes(output).items()


def test_interrupted_backfill_resumes_with_remaining_periods_only(
    spark, data_dirs, stop_at, output
):
    tables = TableFolder(spark, data_dirs["tiny"])
    stop_at("report_progress", skip=1)
    with pytest.raises(InterruptedError):
        billing_export.backfill_reports(tables, output, "first", periods_per_pass=1)
    completed_mtimes = get_file_mtimes(f"{output}/report/year=2023")
    report_df = billing_export.backfill_reports(tables, output, "first")
    assert (
        completed_mtimes
        and get_file_mtimes(f"{output}/report/year=2023") == completed_mtimes
    )
    assert_same_rows(
        report_df,
        run_sql(data_dirs["tiny"], sql.build_statement("month_end_backfill"))[1],
    )


def test_backfill_from_empty_source_clears_only_target_period(spark, data_dirs, output):
    initial_rows = billing_export.backfill_reports(
        TableFolder(spark, data_dirs["tiny"]), output, "first"
    ).collect()
    january = Period(2024, 1)
    rebuilt_df = billing_export.backfill_reports(
        TableFolder(spark, data_dirs["empty"]), output, "second", january, january
    )
    assert any(row.period == 1 for row in initial_rows)
    assert_same_rows(rebuilt_df, [row for row in initial_rows if row.period != 1])


def test_extract_writes_table_folder_with_trimmed_strings(spark, data_dirs, output):
    billing_tables.extract_billing_tables(TableFolder(spark, data_dirs["tiny"]), output)
    tables = TableFolder(spark, data_dirs["odd"])
    billing_tables.extract_billing_tables(tables, output)
    assert Path(output, "bill_summary.parquet/year=2024/period=2").is_dir()
    for table in BILLING_TABLES:
        assert_same_rows(
            TableFolder(spark, output).read(table), rtrim_strings(tables.read(table))
        )


def test_extract_validates_schema_before_writing(
    spark, worked_example, tmp_path, output
):
    for table in BILLING_TABLES:
        df = worked_example.read(table)
        df = df.withColumn("money_value", lit(1.0)) if table == "bill_detail" else df
        df.write.parquet(f"{tmp_path}/source/{table}.parquet")
    with pytest.raises(SchemaMismatch, match="money_value"):
        billing_tables.extract_billing_tables(
            TableFolder(spark, f"{tmp_path}/source"), output
        )
    assert not Path(output).exists()


def test_extract_does_not_overwrite_source(worked_example):
    initial_mtimes = get_file_mtimes(worked_example.folder)
    with pytest.raises(InvalidArgument):
        billing_tables.extract_billing_tables(
            worked_example, f"file://{worked_example.folder}/"
        )
    assert get_file_mtimes(worked_example.folder) == initial_mtimes


def test_copy_with_control_total_mismatch_is_rejected(worked_example):
    summary_df = worked_example.read("bill_summary")
    for copy_df in (
        summary_df.filter("period = 2"),
        summary_df.withColumn("money_value", F.abs("money_value")),
    ):
        with pytest.raises(ControlTotalMismatch):
            billing_tables.check_copies(
                control_totals(summary_df, "bill_summary"), {"bill_summary": copy_df}
            )


@pytest.mark.parametrize("stopped_in", ["applied_loads", "rate_totals"])
def test_overlapping_and_interrupted_batches_merge_each_load_exactly_once(
    spark, data_dirs, stop_at, output, stopped_in
):
    summary_df = inputs.load_summary(TableFolder(spark, data_dirs["odd"]))
    billing_tables.RateTotals(spark, output).merge(
        summary_df.filter("load_tracking_uid > 1")
    )
    stop_at(stopped_in)
    with pytest.raises(InterruptedError):
        billing_tables.RateTotals(spark, output).merge(summary_df)
    totals = billing_tables.RateTotals(spark, output)
    totals.merge(summary_df.filter("load_tracking_uid IN (-1, 2)"))
    totals.merge(summary_df)
    assert_same_rows(
        totals.read(),
        run_sql(data_dirs["odd"], sql.build_statement("rate_totals_load_merge"))[1],
    )
    assert_same_rows(
        totals.applied_loads(), summary_df.select("load_tracking_uid").distinct()
    )


def test_resumed_month_end_close_skips_completed_stages(
    spark, data_dirs, stop_at, output
):
    def run_close():
        return month_end_close.close_month(
            TableFolder(spark, data_dirs["tiny"]), "2024-03-04", "%srv-prd%", output
        )

    stop_at("stages", skip=2)
    with pytest.raises(StageFailed, match="usage_audit"):
        run_close()
    findings_path = f"{output}/2024-02/findings/run_id=close-2024-02"
    completed_mtimes = get_file_mtimes(f"{findings_path}/audit=delivery")
    interrupted_mtimes = get_file_mtimes(f"{findings_path}/audit=usage")
    stages_df = run_close()
    assert (
        completed_mtimes
        and get_file_mtimes(f"{findings_path}/audit=delivery") == completed_mtimes
    )
    assert get_file_mtimes(f"{findings_path}/audit=usage") != interrupted_mtimes
    assert_same_rows(
        stages_df, run_sql(data_dirs["tiny"], sql.build_statement("month_end_close"))[1]
    )
    assert (
        len(read_text(f"{output}/2024-02/export"))
        == stages_df.filter("stage = 'export'").first().row_count
    )
