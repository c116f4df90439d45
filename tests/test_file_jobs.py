"""Tests for file collection, splitting and ingestion: outputs, reruns and recovery from interruption."""

from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pytest

from meterworks.errors import InvalidArgument, InvalidConfiguration, MissingInput
from meterworks.operators.routing import route_lines
from meterworks.periods import DayRange, Period
from meterworks.plans import ingest, inputs
from meterworks.plans.collection import collect_daily_files
from meterworks.plans.provisional_charges import charge_deliveries
from meterworks.plans.splitting import (
    StoredSplit,
    split_collected,
    split_usage,
    write_routes,
)
from meterworks.sources import TableFolder
from tests.support import (
    NOW,
    assert_same_rows,
    config_docs,
    get_file_mtimes,
    make_job_log,
    read_text,
    make_usage_record,
    make_region_block,
    make_summary_row,
    make_upload_row,
    make_usage_line,
    write_files,
)

FIRST, SECOND = date(2024, 2, 1), date(2024, 2, 2)


def test_redelivery_fully_replaces_only_the_matching_file(source_of, stop_at, output):
    def run_collection(*deliveries: dict):
        uploads_df = source_of(upload_files=deliveries).read("upload_files")
        return collect_daily_files(uploads_df, Period(2024, 2).days, output).select(
            "file_date", "line_no", "line"
        )

    delivered_at = datetime(2024, 2, 5)
    redelivered_at = datetime(2024, 2, 6)
    originals = [
        make_upload_row(f"2024020{day}.txt", "a\nb\n", delivered_at)
        for day in (1, 2, 3)
    ]
    redeliveries = [
        make_upload_row("20240202.txt", "c", redelivered_at),
        make_upload_row("20240203.txt", "", redelivered_at),
    ]
    initial_rows = run_collection(*originals).collect()
    mtimes = get_file_mtimes(output)

    stop_at("collected_files")
    with pytest.raises(InterruptedError):
        run_collection(*redeliveries)
    assert_same_rows(run_collection(), initial_rows)

    assert_same_rows(
        run_collection(*redeliveries),
        [(FIRST, 1, "a"), (FIRST, 2, "b"), (SECOND, 1, "c")],
    )
    assert mtimes.items() <= get_file_mtimes(output).items()
    mtimes = get_file_mtimes(output)
    run_collection(*originals, *redeliveries)
    assert get_file_mtimes(output) == mtimes


def test_collected_files_are_split_and_charged_and_redelivery_removes_stale_rows(
    spark, source_of, output
):
    prices = [make_summary_row("A1", "CPU", SECOND, "1", "0.00004996", "1")]
    west_record = make_usage_record(region="WEST")
    large_units_record = make_usage_record(units="-20001.5")
    deliveries = [
        make_upload_row("20240201.txt", f"{make_usage_record()}\n", NOW),
        make_upload_row(
            "20240202.txt",
            f"{large_units_record}\n{large_units_record}\n{west_record}\ncut",
            NOW,
        ),
    ]

    def charge_uploads(*uploads: dict):
        source = source_of(upload_files=uploads, bill_summary=prices)
        return charge_deliveries(source, DayRange(FIRST, SECOND), "STD", output).drop(
            "account_code", "rate_code"
        )

    unpriced_row = ("prod", FIRST, 1, None, None)
    price = Decimal("0.00004996")
    priced_rows = [
        ("prod", SECOND, Decimal("-20001.5"), price, Decimal("-0.9993")),
        ("non_prod", SECOND, 1, price, 0),
    ]
    assert_same_rows(charge_uploads(*deliveries), [unpriced_row, *priced_rows])
    assert sorted(read_text(f"{output}/split/route=non_prod")) == ["cut", west_record]
    split_collected(source_of(), SECOND, f"{output}/day", f"{output}/day", output)
    assert read_text(f"{output}/day/route=prod") == [
        large_units_record,
        large_units_record,
    ]

    assert_same_rows(
        charge_uploads(make_upload_row("20240202.txt", "", datetime(2024, 3, 5))),
        [unpriced_row],
    )
    assert read_text(f"{output}/split/route=non_prod") == []
    assert spark.read.parquet(f"{output}/charges").count() == 1


@pytest.mark.parametrize("other_folder", ["a", "b"], ids=["one output", "two outputs"])
def test_text_file_split_preserves_lines_and_overwrites_both_outputs(
    source_of, tmp_path, other_folder
):
    lines = ["x,NORTH,SOUTH\r", "SOUTH", "SOUTH", "", "north", "WEST,NORTHERN"]
    write_files(tmp_path, {"in [1].txt": "\n".join(lines), "a/notes.txt": "kept"})
    prod_dir = f"{tmp_path}/a"
    non_prod_dir = f"{tmp_path}/{other_folder}"

    def run_split(log_date: str) -> tuple[list[str], list[str]]:
        split_usage(
            source_of(), log_date, prod_dir, non_prod_dir, f"{tmp_path}/in [1].txt"
        )
        return read_text(f"{prod_dir}/route=prod"), read_text(
            f"{non_prod_dir}/route=non_prod"
        )

    assert run_split("20240220") == ([*lines[:3], lines[5]], lines[3:5])
    assert run_split("20240219") == ([lines[0], lines[5]], lines[1:5])
    assert run_split("20231231") == ([], lines)
    write_files(tmp_path, {"in [1].txt": ""})
    assert run_split("20240220") == ([], [])
    assert (tmp_path / "a/notes.txt").read_text() == "kept"


def test_write_routes_scans_input_once_for_shared_output(spark, output):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    lines_df = spark.range(100).selectExpr(
        "string(id) AS line", "if(id < 30, 'prod', 'non_prod') AS route"
    )
    write_routes(lines_df.mapInArrow(count_rows, lines_df.schema), output, output)
    assert rows_read.value == 100
    assert read_text(f"{output}/route=prod") + read_text(
        f"{output}/route=non_prod"
    ) == list(map(str, range(100)))


@pytest.mark.parametrize(
    "documents",
    [
        [],
        config_docs(region_rules='{"regions": [{"type": "prod"'),
        config_docs(region_rules='{"regions": []} and more'),
        config_docs(region_rules={"regions": "none"}),
        config_docs(region_rules={"other": []}),
        config_docs(
            region_rules={
                "regions": [{"type": "prod", "regions": [{"date": "2024-01-01"}]}]
            }
        ),
        config_docs(region_rules={"regions": [make_region_block("prod", NORTH=None)]}),
        config_docs(
            region_rules={"regions": [make_region_block("prod", NORTH="2024-02-30")]}
        ),
    ],
)
def test_split_rejects_invalid_region_rules_before_writing(
    source_of, output, documents
):
    with pytest.raises(InvalidConfiguration):
        split_usage(source_of(config_docs=documents), "2024-02-29", output, output)
    assert not Path(output).exists()


def test_split_fails_on_invalid_date_or_missing_input(source_of, output):
    with pytest.raises(InvalidArgument):
        split_usage(source_of(), "2023-02-29", output, output)
    with pytest.raises(MissingInput):
        split_usage(source_of(), "2024-02-29", output, output, f"{output}/absent.txt")
    assert not Path(output).exists()


@pytest.mark.parametrize("text_input", ["", "route=prod/earlier.txt"])
def test_split_rejects_overlapping_input_and_output_paths(
    source_of, tmp_path, text_input
):
    folder = write_files(tmp_path, {"route=prod/earlier.txt": "NORTH"})
    with pytest.raises(InvalidArgument):
        split_usage(source_of(), "2024-02-29", folder, folder, f"{folder}/{text_input}")
    assert (tmp_path / "route=prod/earlier.txt").exists()


def test_incremental_split_matches_full_recompute_at_each_log_date(
    spark, data_dirs, stop_at, output
):
    tables = TableFolder(spark, data_dirs["odd"])
    lines_df = tables.read("usage_lines")
    rules = inputs.load_region_rules(tables)
    store = StoredSplit(spark, output)

    def assert_split_as_of(day: date) -> None:
        assert_same_rows(
            store.read(), route_lines(lines_df, rules, day).select(store.read().columns)
        )

    store.create(lines_df, rules, date(2024, 2, 15))
    stop_at("split_lines")
    with pytest.raises(InterruptedError):
        store.advance(rules, date(2024, 2, 28))
    assert_split_as_of(date(2024, 2, 15))
    for day in (date(2024, 2, 28), date(2024, 3, 1), date(2024, 3, 1)):
        store.create(lines_df, rules, date(2024, 2, 15))
        assert not store.advance(rules, day).isEmpty()
        assert_split_as_of(day)
    with pytest.raises(InvalidArgument):
        store.advance(rules, date(2024, 2, 20))


def test_reingest_overwrites_accepted_and_quarantined_rows_for_selected_days(
    spark, tmp_path, output
):
    ignored_files = dict.fromkeys(
        [
            "p/f/20240230.txt",
            "p/f/20240201.txt.part",
            "p/f/old/20240203.txt",
            "p/20240204.txt",
        ],
        "a,b,c,d",
    )
    initial_files = {
        "p/f/20240201.txt": 'a,"b,",c,d\r\n\n"cut\n',
        "p/_g +%41/20240202.txt": "1,2,3,4\nshort",
    }
    counts_df = ingest.ingest_usage_tree(
        spark, write_files(tmp_path / "first", initial_files | ignored_files), output
    )
    assert_same_rows(
        counts_df, [("p", "f", FIRST, 3, 1, 2), ("p", "_g +%41", SECOND, 2, 1, 1)]
    )

    updated_root = write_files(
        tmp_path / "again",
        {"p/f/20240201.txt": "w,x,y,z\n", "p/f/20240202.txt": "not asked for"},
    )
    ingest.ingest_usage_tree(spark, updated_root, output, DayRange.of(FIRST))
    assert_same_rows(
        spark.read.parquet(f"{output}/usage_records").select(
            "status", "path", "fields", "parse_error", "line"
        ),
        [
            ("accepted", "p/f/20240201.txt", ["w", "x", "y", "z"], None, None),
            ("accepted", "p/_g +%41/20240202.txt", ["1", "2", "3", "4"], None, None),
            ("quarantined", "p/_g +%41/20240202.txt", None, "too_few_fields", "short"),
        ],
    )


def test_metered_totals_overwrite_only_days_present_in_input(spark, source_of, output):
    lines = [
        make_usage_line(make_usage_record(units="2.5"), line_no, day=day)
        for day in (FIRST, SECOND)
        for line_no in (1, 2)
    ]
    ingest.aggregate_metered_usage(source_of(usage_lines=lines), output)
    ingest.aggregate_metered_usage(
        source_of(
            usage_lines=[make_usage_line(make_usage_record(units="many"), day=SECOND)]
        ),
        output,
    )
    columns = (
        "status",
        "file_date",
        "account_code",
        "rate_code",
        "units",
        "measure_count",
        "incomplete.line",
    )
    assert_same_rows(
        spark.read.parquet(f"{output}/metered_usage").select(*columns),
        [
            ("accepted", FIRST, "A1", "CPU", Decimal("2.5"), 1, None),
            (
                "quarantined",
                SECOND,
                "A1",
                None,
                None,
                0,
                make_usage_record(units="many"),
            ),
        ],
    )


def test_malformed_logs_are_quarantined_by_path(spark, source_of, output):
    logs = [
        make_job_log("a", "good", NOW, "<message>hello</message>"),
        make_job_log("a", "cut", NOW, xml="<Log>"),
    ]
    assert_same_rows(
        ingest.flatten_job_logs(source_of(job_logs=logs), output).select(
            "message_text"
        ),
        [("hello",)],
    )
    assert_same_rows(
        spark.read.parquet(f"{output}/log_messages/status=quarantined").select("path"),
        [("logs/a/cut.xml",)],
    )


def test_list_tree_returns_all_entries_of_wide_and_deep_tree(spark, tmp_path, output):
    feed_files = {f"upload/p/feed {i}/inner/x.txt": "abc" for i in range(80)}
    write_files(
        tmp_path / "a root",
        feed_files | {"upload/" + "d/" * 70: None, "upload/_é%20:*": ""},
    )
    root = tmp_path / "a root" / "upload"
    expected = [
        (
            str(path.relative_to(root.parent)),
            path.is_dir(),
            None if path.is_dir() else path.stat().st_size,
        )
        for path in root.rglob("*")
    ]
    assert_same_rows(
        ingest.list_tree(spark, str(root), output).select(
            "path", "is_dir", "size_bytes"
        ),
        expected,
    )
    with pytest.raises(MissingInput):
        ingest.list_tree(spark, f"{root}/absent", output)
