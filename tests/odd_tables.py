"""Small input tables made up mostly of edge cases: nulls, ties, duplicates, boundary values and special characters.

All data is synthetic, including the malformed lines and documents. Values are sampled from short lists so that
they collide often.
"""

import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from tests.support import NOW, config_docs

MICROSECOND, SECOND, HOUR, DAY = (
    timedelta(**{unit: 1}) for unit in ("microseconds", "seconds", "hours", "days")
)
SENTINEL_TIMESTAMP = datetime(1900, 1, 1)

ACCOUNTS = [
    "a_web",
    "a_web  ",
    " a_web",
    "A_web",
    "web",
    "\nweb",
    'b,"x_web',
    "c\t",
    "",
    "  ",
    "😀",
    "\uffee",
    None,
]
RATE_CODES = ["VCPUHR", "VCPUHR  ", "VCPUHR", "vcpuhr", "M,EM", "", None]
SERVERS = [
    "srv-prd-1",
    "srv-prd-1  ",
    "srv-PRD-2",
    'srv-prd-"3',
    "srv-prd\n4",
    "s,5",
    "😀",
    "\uffee",
    "",
    " ",
    None,
]
FEEDS = {
    "s1_NORTH_nova": "nova_compute",
    "s2_NORTH_nova": "nova_compute",
    "s3_NORTH_nova": "cinder_volume",
    "_s 4%41+é[x]{y}_SOUTH_cinder": "cinder_volume",
    ".s5=a:b_VMWARE_cinder": "cinder_volume",
    "_nova": "nova_compute",
    "s7_swift": "nova_compute",
    "unlisted_nova": "nova_compute",
}
REGIONS = ["NORTH", "NORTH_EAST", "EAST", "S%UTH", "S_UTH", "a.b(c", "ÅS😀", "LAB"]
USAGE_DAYS = [
    date(2024, 1, 31),
    date(2024, 2, 1),
    *(date(2024, 2, 27) + offset * DAY for offset in range(8)),
]
JOBS = [
    "load",
    "Load",
    "relevé 1",
    "idle",
    "quiet",
    "homeless",
    "collect_s1_NORTH_nova",
    "collect_s2_NORTH_nova",
]


def _billing(rng: random.Random) -> dict:
    def sample_amount(*values: str) -> Decimal | None:
        return rng.choice([*map(Decimal, values), None])

    def sample_timestamp(day: date) -> datetime | None:
        offset = rng.choice(
            [
                0 * HOUR,
                0 * HOUR,
                5 * HOUR,
                5 * HOUR + 1000 * MICROSECOND,
                DAY - MICROSECOND,
            ]
        )
        return (
            None
            if rng.random() < 0.04
            else datetime(day.year, day.month, day.day) + offset
        )

    def sample_charge() -> tuple[dict, date, date | None]:
        day = rng.choice(
            [
                date(2023, 12, 31),
                date(2024, 1, 15),
                date(2024, 2, 1),
                date(2024, 2, 28),
                date(2024, 2, 29),
            ]
        )
        common_fields = {
            "load_tracking_uid": rng.choice([-1, 1, 2, 2**40]),
            "account_code": rng.choice(ACCOUNTS),
            "rate_code": rng.choice(RATE_CODES),
            "resource_units": sample_amount(
                "0", "1", "-1", "0.00001", "2.5", "99999999.99999"
            ),
            "money_value": sample_amount(
                "0", "1", "-1", "-0.0099", "0.0101", "2.5", "7.509", "9999999.9999"
            ),
        }
        return common_fields, day, None if rng.random() < 0.04 else day.replace(day=1)

    summaries, details = [], []
    for _ in range(700):
        common_fields, day, month_start = sample_charge()
        year, period = rng.choice(
            [(day.year, day.month)] * 6 + [(2024, 2), (2024, 5), (2023, 13), (2024, 0)]
        )
        summaries.append(
            common_fields
            | {
                "year": year,
                "period": period,
                "usage_start_date": sample_timestamp(day),
                "usage_end_date": sample_timestamp(day),
            }
            | {
                "start_date": month_start,
                "end_date": month_start,
                "rate_table": rng.choice(["STD", "STD ", "", None]),
            }
            | {
                "rate_value": sample_amount(
                    "0", "1", "0.00000001", "-0.00000002", "0.00005", "0.33333333"
                )
            }
        )
        common_fields, day, month_start = sample_charge()
        details.append(
            common_fields
            | {"detail_uid": rng.randrange(40), "detail_line": rng.randrange(-1, 3)}
            | {"start_date": sample_timestamp(day), "end_date": sample_timestamp(day)}
            | {"accounting_start_date": month_start, "accounting_end_date": month_start}
        )
    ident_names = [
        "ACCOUNT_CODE ",
        "SERVER  ",
        "SERVER",
        "Server",
        "COST_CENTER",
        "NetworkZone",
        "srv-prd-peer",
        "",
        None,
    ]
    idents = [
        {
            "load_tracking_uid": rng.choice([1, 2, 2**40]),
            "detail_uid": rng.randrange(10, 45),
            "detail_line": rng.randrange(3),
            "ident_number": rng.randrange(len(ident_names) + 1),
            "ident_value": rng.choice(SERVERS),
        }
        for _ in range(500)
    ]
    return {
        "bill_summary": summaries + summaries[:60],
        "bill_detail": details + details[:60],
        "detail_idents": idents + idents[:40],
        "ident_names": [
            {"ident_number": number, "ident_name": name}
            for number, name in enumerate(ident_names)
        ],
    }


def _generate_usage_text(rng: random.Random, day: date, hour: int) -> str:
    start_time = rng.choice(
        [f"{hour:02d}:00:00"] * 12
        + [f'"{hour:02d}:00":00', "24:00:00", f"{hour}:05:00", "", " 01:00:00"]
    )
    servers = ['"srv-1"', "srv-1", '"srv,""2"x"', '""', "s\\", '"srv-prd-1"']
    tags = [
        (
            "ACCOUNT_CODE",
            rng.choice(['"a_web"', "a_web", '"b,""x_web"', '""', '"SERVER"']),
        ),
        (rng.choice(["SERVER", '"SERVER"', '"SER"VER']), rng.choice(servers)),
        (
            rng.choice(
                ["ActionInProgress"] * 6 + ['""ActionInProgress', "ActionInProgress "]
            ),
            'a"b',
        ),
        (
            rng.choice(
                ["NetworkZone"] * 6 + ['",NetworkZone,"', '"x"",NetworkZone,""y"']
            ),
            f'"{rng.choice(REGIONS)}"',
        ),
        rng.choice(
            [
                ("TemplateName", '"t\r\n\u2028"'),
                ("Note", "TemplateName"),
                ("TemplateName", ""),
            ]
        ),
    ]
    tags = rng.sample(tags, rng.choice([0, 4, 5])) if rng.random() < 0.2 else tags
    units = ["1", "2.5", "-0.00001", '"3"', "999999999999.99999"] * 3 + [
        "1.",
        "1e3",
        "٣",
        "1.000001",
        "1\n",
        "",
    ]
    measures = [
        (rng.choice(["VCPUHR", '"M,EM"', ""]), rng.choice(units))
        for _ in range(rng.randrange(3))
    ]
    fields = [
        rng.choice([*REGIONS, "SOUTH", "north"]),
        rng.choice([f"{day:%Y%m%d}"] * 9 + [f'"{day:%Y%m%d}"', "20240230"]),
        *("", start_time, ""),
        rng.choice(
            [str(len(tags))] * 9 + [f"{len(tags):04d}", f"{len(tags):05d}", "9999"]
        ),
        *(part for pair in tags for part in pair),
        str(len(measures)),
        *(part for pair in measures for part in pair),
    ]
    line = ",".join(fields)
    return rng.choice(
        [line] * 12
        + [
            line[: rng.randrange(len(line))],
            f"{line},",
            f"{line},SERVER",
            "",
            " \t",
            ",,,",
        ]
    )


def _generate_usage_lines(rng: random.Random) -> list[dict]:
    rows = []
    for feed, process in FEEDS.items():
        for day in rng.sample(USAGE_DAYS, 8):
            hours = [
                hour
                for hour in range(24)
                for _ in range(rng.choice([0, 1, 1, 1, 1, 2, 1, 1, 1, 1, 1, 9]))
            ]
            lines = [(hour, _generate_usage_text(rng, day, hour)) for hour in hours]
            for index, (hour, line) in enumerate(lines + lines[:3]):
                delay = rng.choice(
                    [HOUR / 2] * 5
                    + [
                        2 * HOUR,
                        2 * HOUR - MICROSECOND,
                        -MICROSECOND,
                        -3 * DAY,
                        2 * DAY,
                    ]
                )
                arrived_at = datetime(day.year, day.month, day.day, hour) + delay
                key = {
                    "process": process,
                    "feed": feed,
                    "file_date": day,
                    "line_no": 3 * index,
                }
                rows.append(key | {"line": line, "arrived_at": arrived_at})
    return [rows[0] | {"arrived_at": SENTINEL_TIMESTAMP}, *rows[1:]]


def _generate_uploads(rng: random.Random, usage_rows: list[dict]) -> list[dict]:
    lines_by_file: dict[tuple, list[str]] = {
        ("nova_compute", "only_uploaded", date(2024, 2, 2)): ["x"]
    }
    for row in usage_rows:
        lines_by_file.setdefault(
            (row["process"], row["feed"], row["file_date"]), []
        ).append(row["line"])
    rows = []
    for (process, feed, day), lines in lines_by_file.items():
        day_end = datetime(day.year, day.month, day.day) + DAY
        delays = [
            -MICROSECOND,
            0 * HOUR,
            2 * HOUR,
            2 * HOUR + MICROSECOND,
            6 * HOUR + SECOND / 2,
            7 * HOUR,
            3 * DAY,
        ]
        for delay in rng.sample(delays, rng.randrange(1, 5)):
            content = rng.choice(["\n", "\r\n"]).join(lines)
            invalid_names = [
                f"{day:%Y%m%d}.txt\n",
                f"{day:%Y%m%d}_txt",
                "20240230.txt",
                "00000101.txt",
            ]
            rows.append(
                {
                    "process": rng.choice(
                        [f"consolidation_{process}"] * 9
                        + ["consolidation_trial", process]
                    ),
                    "feed": feed,
                    "file_name": rng.choice([f"{day:%Y%m%d}.txt"] * 20 + invalid_names),
                    "delivered_at": day_end + delay,
                    "content": rng.choice(
                        [
                            content,
                            f"{content}\n",
                            f"{content}\n\n",
                            content[:300],
                            "",
                            "\n",
                            "\r",
                            "a\r\r\n",
                        ]
                    ),
                }
            )
    return rows + rows[:10]


def _generate_file_listing(rng: random.Random) -> list[dict]:
    entries = dict.fromkeys(
        [
            "collectors",
            "upload",
            "logs",
            "logs/quiet",
            "upload/consolidation_nova_compute",
        ],
        True,
    )
    entries |= {
        "upload/consolidation_backups": False,
        "upload/consolidation_backups/under_a_file": True,
        "top": False,
    }
    entries |= {
        "upload/consolidation_nova_compute/stray.lock": False,
        "upload/consolidation_nova_compute/a b%41é": True,
    }
    entries |= {
        "upload2": True,
        "upload2/x": False,
        "upload/consolidation_nova_compute/a b%41é/.x:y ": False,
    }
    for feed, process in FEEDS.items():
        for directory in (
            f"collectors/{process}/{feed}",
            f"upload/consolidation_{process}/{feed}",
        ):
            if rng.random() < 0.85:
                entries[directory] = True
            entries |= {
                f"{directory}/{day:%Y%m%d}.txt": rng.random() < 0.1
                for day in rng.sample(USAGE_DAYS, 8)
            }
            entries |= {
                f"{directory}/archive": True,
                f"{directory}/archive/unlisted/20240202.txt": False,
            }
    return [
        {"path": path, "is_dir": is_dir}
        | {
            "size_bytes": rng.choice([0, 7, 4096]),
            "modified_at": NOW - rng.random() * DAY,
        }
        for path, is_dir in entries.items()
    ]


def _generate_provider_lines() -> list[dict]:
    names = [feed for feed in FEEDS if feed != "unlisted_nova"]
    lines = [
        json.dumps({"provider_name": name})
        for name in [*names, *names[:2], "s7_swift", "x_NOVA", "", "a/b_nova"]
    ]
    lines += [
        ' {"provider_name": 1, "provider_name": "silent_NORTH_nova"}\t',
        '{"provider_name": "a_nova", "provider_name": null}',
        '{"provider_name": "b_nova"} junk',
        '{"provider_name": "c_nova"}{"provider_name": "c_nova"}',
        '{"provider_name": "c_nova"},{"provider_name": "c_nova"}',
        '],"items":[{"provider_name":"c_nova"}',
        '{}],"items":[{},{"provider_name":"c_nova"}',
        '[{"provider_name": "d_nova"}]',
        "{'provider_name': 'e_nova'}",
        '{"inner": {"provider_name": "f_nova"}, "Provider_Name": "f_nova"}',
        '{"provider_name": ["g_nova"]}',
        '{"provider_name": 4110}',
        '{"provider_name": "h_nova"',
        *('"i_nova"', "null", "{}", "", " \t"),
    ]
    return [{"line_no": 2 * index, "line": line} for index, line in enumerate(lines)]


def _generate_job_files() -> list[dict]:
    active_jobs_xml = "".join(
        f'<j:Job id="{job}" active="true"/>' for job in JOBS if job != "idle"
    )
    documents = [
        f'<j:Jobs xmlns:j="urn:example:jobs">{active_jobs_xml}<j:Job active="true"/><Job id="plain" active="true"/></j:Jobs>',
        '<Any xmlns="urn:example:jobs"><Job id="load" active="false"/><Job id="idle" active="True"/><Job id=""/></Any>',
        '<Jobs xmlns="urn:example:jobs"><Set><Job id="deep" active="true"/></Set><!-- <Job id="gone"/> --></Jobs>',
        '<Jobs xmlns="urn:example:other"><Job id="foreign" active="true"/></Jobs>',
        '<Jobs xmlns="urn:example:jobs"><Job id="junk" active="true"/></Jobs>junk',
        *("<j:Jobs/>", "", "\n"),
    ]
    return [
        {"path": f"jobfiles/{index}.xml", "xml": xml}
        for index, xml in enumerate(documents)
    ]


def _job_logs(rng: random.Random) -> list[dict]:
    messages = [
        '<message type="INFO" time="t">Read 12 records</message>',
        '<message type="WARNING">Slow  by 3 s</message>',
        '<message type="error">lower case</message><message>no type</message>',
        '<x:message xmlns:x="urn:x" type="ERROR">namespaced</x:message>',
        '<a><b><message type=" ERROR&#10;" time=""> Node 17\n\trefused ٣ </message></b></a>',
        '<message type="ERROR" time="t"><![CDATA[a <b>]]> &amp; c<!-- note -->d<message type="ERROR"/>tail</message>',
    ]

    def generate_log_xml() -> str:
        body = "".join(rng.choices(messages, [6, 2, 1, 1, 1, 1], k=rng.randrange(4)))
        declaration = '<?xml version="1.0" encoding="ISO-8859-1"?>'
        valid_xml = f'{declaration}<Log><Job name="Jöb &amp; 1%s">{body}</Job><Job name="2"/></Log>'
        edge_cases = [
            f"<Log><Job/>{body}</Log>",
            f'<message type="ERROR">{body}</message>',
            f"{valid_xml}x",
            valid_xml[:-3],
            "",
            " ",
        ]
        return rng.choice([valid_xml] * 14 + edge_cases)

    stale_cutoff = NOW - 600 * SECOND
    latest_mtimes = [
        stale_cutoff,
        stale_cutoff - MICROSECOND,
        NOW + SECOND,
        NOW - SECOND,
        stale_cutoff,
        NOW,
    ]
    rows = []
    for job, modified_at in zip(
        [job for job in JOBS if job not in ("quiet", "homeless")], latest_mtimes
    ):
        for log_number in rng.sample(range(1000), 90):
            rows.append(
                {
                    "path": f"logs/{job}/{log_number}.xml",
                    "job_id": job,
                    "modified_at": modified_at,
                    "xml": generate_log_xml(),
                }
            )
            modified_at -= rng.choice(
                [
                    0 * SECOND,
                    20 * SECOND,
                    300 * SECOND,
                    600 * SECOND,
                    600 * SECOND + MICROSECOND,
                    HOUR,
                ]
            )
    error_xml = f"<Log>{messages[4]}{messages[0]}{messages[5]}</Log>"
    return [
        *rows,
        {
            "path": "logs/load/ancient.xml",
            "job_id": "load",
            "modified_at": SENTINEL_TIMESTAMP,
            "xml": error_xml,
        },
        {
            "path": "logs/load/z.xml",
            "job_id": "load",
            "modified_at": stale_cutoff,
            "xml": error_xml,
        },
        {
            "path": "logs/relevé 1/z.xml",
            "job_id": "relevé 1",
            "modified_at": NOW + SECOND,
            "xml": "",
        },
    ]


def _generate_requests(rng: random.Random) -> list[dict]:
    valid_timestamps = [
        "202402282330",
        "202402290000",
        "202403010015",
        "202403041000",
        "202403100130",
        "202403100400",
    ]
    invalid_timestamps = [
        None,
        "",
        "202402300000",
        "202402012400",
        "202402010060",
        "000001010000",
        "202402010000\n",
        "２０２４０２０１００００",
    ]
    request_times = [
        NOW,
        datetime(2024, 3, 1),
        datetime(2024, 1, 1, 23, 59, 59),
        datetime(2023, 3, 31, 12),
    ]
    rows = [
        {
            "tool": rng.choice(
                ["delivery_audit", "usage_audit", "hour_range", "Hour_range"]
            ),
            "requested_at": rng.choice(request_times),
            "year_arg": rng.choice(
                [None, None, 2023, 2024, 1900, 1582, 1, 9999, 0, -1, 10000, 2**31 - 1]
            ),
            "month_arg": rng.choice(
                [
                    None,
                    "02",
                    "02",
                    "10",
                    "12",
                    "PREMON",
                    "CURMON",
                    "CURMON",
                    "2",
                    "13",
                    "02\n",
                ]
            ),
            "day_arg": rng.choice(
                [None, None, None, None, 1, 10, 29, 31, 0, -1, 2**31 - 1]
            ),
            "hours_arg": rng.choice(
                [None, "all_day", "up_to_now", "current_hour", "up_to_now", ""]
            ),
            "feed": rng.choice([*FEEDS, "unknown", None]),
            "start_text": rng.choice(valid_timestamps * 4 + invalid_timestamps),
            "end_text": rng.choice(valid_timestamps * 4 + invalid_timestamps),
        }
        for _ in range(900)
    ]
    ranges = [
        ("202101010030", "202403040000"),
        ("000101010000", "000101010100"),
        ("999912312200", "999912312359"),
    ]
    rows += [
        {
            "tool": "hour_range",
            "requested_at": NOW,
            "feed": "_nova",
            "start_text": start,
            "end_text": end,
        }
        for start, end in ranges
    ]
    return [row | {"request_id": request_id} for request_id, row in enumerate(rows)]


def _generate_config_docs() -> list[dict]:
    def make_block(block_type: str, go_live_dates: dict) -> dict:
        return {
            "type": block_type,
            "regions": [
                {"name": name, "date": day} for name, day in go_live_dates.items()
            ],
        }

    region_blocks = [
        make_block(
            "prod",
            {
                "NORTH_EAST": "2024-02-15",
                "S_UTH": "2024-02-29",
                "a.b(c": "2024-03-01",
                "ÅS😀": "2030-01-01",
            },
        ),
        make_block("non-prod", {"NORTH": None, "S_UTH": "not a date", "NOWHERE": None}),
        make_block("Prod", {"LAB": "2020-01-01"}),
        make_block("prod", {"ÅS😀": "2024-02-16", "EAST": "2024-02-28"}),
        make_block("prod", {}),
    ]
    groups = [
        {"name": "Job_failures", "members": ["former@corp.example"]},
        {
            "name": "Job_failures",
            "members": ["b@corp.example", "a@corp.example", "b@corp.example"],
        },
        {"name": "CSR_checker", "members": ["former@corp.example"]},
        {"name": "CSR_checker", "members": []},
        {"name": "mcs_checker", "members": ["wrong-case@corp.example"]},
    ]
    return config_docs(
        region_rules={"regions": region_blocks}, mail_groups={"groups": groups}
    )


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    usage_rows = _generate_usage_lines(rng)
    return _billing(rng) | {
        "usage_lines": usage_rows,
        "upload_files": _generate_uploads(rng, usage_rows),
        "file_listing": _generate_file_listing(rng),
        "provider_lines": _generate_provider_lines(),
        "config_docs": _generate_config_docs(),
        "job_files": _generate_job_files(),
        "job_logs": _job_logs(rng),
        "run_requests": _generate_requests(rng),
    }
