"""Expected output schema (column names and types) for each query with an exact result."""

RESULT_COLUMNS = {
    "account_charge_forecast": """
        account_code string, active_days bigint, slope double, intercept double, forecast double""",
    "account_month_over_month": """
        year int, period int, account_code string, money decimal(28,4), previous_money decimal(28,4),
        change decimal(29,4), status string""",
    "account_rate_lists": """
        year int, period int, account_code string, usage_start_date date, usage_end_date date, num_rus bigint,
        rus string""",
    "account_rate_totals": """
        year int, period int, account_code string, rate_code string, rate_table string, row_count bigint,
        units decimal(28,5), money decimal(28,4), mean_rate decimal(18,8), effective_rate double""",
    "backfill_range_coverage": """
        request_id bigint, feed string, hour_count bigint, covered_hours bigint, first_missing timestamp_ntz""",
    "billing_integrity_checks": "load_tracking_uid bigint, detail_uid bigint, detail_line int, problem string",
    "billing_table_extract": """
        table_name string, load_tracking_uid bigint, row_count bigint, trimmed_rows bigint, money decimal(28,4)""",
    "chargeback_by_cost_center": """
        accounting_start_date date, account_code string, cost_center string, row_count bigint, money decimal(28,4)""",
    "collect_daily_files": """
        process string, feed string, file_date date, line_no bigint, line string, delivered_at timestamp_ntz""",
    "daily_delivery_audit": "process string, feed string, file_date date, scope string, kind string, path string",
    "daily_metered_usage": """
        file_date date, account_code string, rate_code string, units decimal(28,5), measure_count bigint""",
    "delivered_usage_charges": """
        route string, file_date date, account_code string, rate_code string, units decimal(28,5),
        price decimal(18,8), money decimal(38,4)""",
    "delivery_alert_digests": """
        process string, feed string, recipient string, finding_count bigint, sender string, subject string,
        body string""",
    "delivery_findings_merge": """
        process string, feed string, file_date date, first_seen timestamp_ntz, last_seen timestamp_ntz,
        runs_missing int, resolved_at timestamp_ntz""",
    "delivery_lateness": """
        process string, feed string, file_month date, file_count bigint, late_files bigint, resent_files bigint,
        mean_delay_s double, max_delay_s bigint""",
    "delivery_request_days": "request_id bigint, audit_date date, error string",
    "detail_identifier_columns": """
        load_tracking_uid bigint, detail_uid bigint, detail_line int, account_code string, server string,
        network_zone string, template_name string, cost_center string, other_count bigint""",
    "directory_tree_sizes": """
        path string, file_count bigint, empty_files bigint, total_bytes bigint, newest_file_at timestamp_ntz""",
    "double_metered_hours": """
        server string, file_date date, start_time string, feeds array<string>, record_count bigint""",
    "error_signatures": """
        signature string, error_count bigint, log_count bigint, job_count bigint, first_seen timestamp_ntz,
        last_seen timestamp_ntz""",
    "export_coverage": """
        account_code string, money decimal(28,4), export_rows bigint, status string, export_error decimal(38,4)""",
    "export_file_validation": "line string, copies bigint, field_count int, status string",
    "export_invoice_lines": """
        account_code string, item_no int, rate_code string, units decimal(28,5), rate decimal(18,8),
        money decimal(28,2), export_rows bigint, status string""",
    "feed_day_readiness": """
        process string, feed string, file_date date, file_status string, covered_hours int, bad_lines bigint,
        delivered boolean, ready boolean""",
    "feed_volume_anomalies": """
        process string, feed string, hour_start timestamp_ntz, record_count bigint, baseline double, score double""",
    "files_to_resend": """
        process string, feed string, file_date date, delivered_at timestamp_ntz, unsent_lines bigint,
        last_arrived_at timestamp_ntz""",
    "findings_history_append": """
        kind string, process string, feed string, file_date date, start_time string, line_no bigint, first_run int""",
    "hourly_spine": "request_id bigint, instant timestamp_ntz, error string",
    "hourly_usage_audit": "kind string, process string, feed string, file_date date, start_time string, line_no bigint",
    "installation_audit_report": """
        audit string, kind string, process string, feed string, file_date date, start_time string, line_no bigint,
        job_id string, path string, position int, message string, record string, missing_names array<string>,
        reason string""",
    "intraday_usage_audit": """
        mode string, kind string, process string, feed string, file_date date, start_time string, line_no bigint""",
    "job_daily_reliability": """
        job_id string, run_date date, run_count bigint, malformed_runs bigint, failed_runs bigint,
        error_count bigint, success_rate double""",
    "job_failure_alerts": """
        job_id string, recipient string, sender string, subject string, body string, error_count bigint""",
    "job_failure_episodes": """
        job_id string, first_path string, started_at timestamp_ntz, last_failed_at timestamp_ntz, run_count bigint,
        recovered_at timestamp_ntz, recovery_s bigint""",
    "job_log_freshness": """
        job_id string, definition_count bigint, active boolean, log_count bigint, newest_path string,
        newest_at timestamp_ntz, stale boolean""",
    "job_log_messages": """
        path string, position int, job_id string, job_name string, message_type string, message_time string,
        message_text string""",
    "job_log_triage": "kind string, job_id string, path string, position int, message string",
    "job_run_cadence": """
        job_id string, usual_minutes bigint, run_count bigint, skipped_runs bigint, longest_pause_minutes bigint,
        last_run_at timestamp_ntz, overdue boolean""",
    "last_detail_lines": "year int, period int, account_code string, detail_uid bigint, detail_line int",
    "late_billed_usage": """
        account_code string, usage_month date, late_rows bigint, max_lag bigint, late_money decimal(28,4),
        restated_money decimal(28,4)""",
    "line_identifier_lists": """
        load_tracking_uid bigint, detail_uid bigint, detail_line int, num_identifiers bigint, identifiers string""",
    "linked_account_groups": "account_code string, group_code string, group_size bigint",
    "lost_usage_estimate": """
        account_code string, rate_code string, server_hours bigint, lost_units decimal(28,5), unit_price double,
        lost_money double""",
    "malformed_input_quarantine": "source string, location string, line_no bigint, reason string, raw string",
    "metadata_gap_sources": """
        process string, feed string, server string, missing_name string, lacking_records bigint,
        total_records bigint, first_date date, last_date date""",
    "metered_vs_billed": """
        usage_date date, account_code string, rate_code string, metered_units decimal(28,5),
        billed_units decimal(28,5), difference decimal(29,5), status string""",
    "misdated_usage_records": """
        process string, feed string, file_date date, line_no bigint, start_date string, start_time string,
        wrong_date boolean, time_status string""",
    "mispriced_summaries": """
        load_tracking_uid bigint, year int, period int, account_code string, rate_code string,
        usage_start_date timestamp_ntz, money_value decimal(18,4), expected_money decimal(28,4),
        difference decimal(29,4)""",
    "missing_hour_causes": "process string, feed string, hour_start timestamp_ntz, log_count bigint, cause string",
    "month_end_backfill": """
        year int, period int, account_code string, detail_uid bigint, load_tracking_uid bigint,
        usage_start_date date, usage_end_date date, detail_line int, num_rus bigint, rus string,
        num_identifiers bigint, identifiers string""",
    "month_end_close": "stage string, stage_no int, row_count bigint, status string",
    "month_end_export": "account_code string, detail_uid bigint, load_tracking_uid bigint, line string",
    "outage_intervals": """
        process string, feed string, first_hour timestamp_ntz, last_hour timestamp_ntz, hour_count bigint,
        start_text string, end_text string, ongoing boolean""",
    "parse_usage_records": """
        process string, feed string, file_date date, line_no bigint, fields array<string>, start_time string,
        parse_error string""",
    "provider_roster": "line_no bigint, provider_name string, status string, process string, is_repeat boolean",
    "rate_price_changes": """
        rate_code string, rate_table string, effective_date date, price decimal(18,8), previous_price decimal(18,8)""",
    "rate_totals_load_merge": """
        year int, period int, account_code string, rate_code string, rate_table string, row_count bigint,
        units decimal(28,5), money decimal(28,4), load_count bigint, last_load_uid bigint""",
    "recollection_plan": """
        feed string, first_hour timestamp_ntz, last_hour timestamp_ntz, hour_count bigint, start_text string,
        end_text string""",
    "redelivery_changes": """
        process string, feed string, file_name string, delivered_at timestamp_ntz, line string, change bigint""",
    "region_go_live_volumes": "region string, go_live date, lines_before bigint, lines_since bigint",
    "region_outage_hours": "region string, hour_start timestamp_ntz, feed_count bigint, silent_feeds bigint",
    "reposted_loads": """
        load_tracking_uid bigint, row_count bigint, reposted_rows bigint, reposted_money decimal(28,4),
        original_load_uid bigint""",
    "reroute_after_go_live": "process string, feed string, file_date date, line_no bigint, region string, line string",
    "revenue_rollup": """
        level string, year int, period int, rate_table string, rate_code string, row_count bigint,
        money decimal(28,4), account_count bigint""",
    "route_conflicts": "process string, feed string, reason string, line_count bigint, first_date date, last_date date",
    "scheduled_audit_run": """
        audit string, finding_count bigint, kinds array<string>, failed boolean, recipients array<string>""",
    "server_account_history": "server string, valid_from date, account_code string, valid_to date, days_seen bigint",
    "server_billing_gaps": """
        server string, matched_days bigint, unbilled_days bigint, unmetered_days bigint, first_gap_date date""",
    "server_hour_gap_fill": """
        process string, feed string, server string, missing_hour timestamp_ntz, last_seen timestamp_ntz,
        next_seen timestamp_ntz, account_code string""",
    "split_usage_records": "process string, feed string, file_date date, line_no bigint, route string, line string",
    "stored_query_export": "line string",
    "stream_collect_files": """
        process string, feed string, file_date date, delivered_at timestamp_ntz, line_count bigint,
        line_bytes bigint""",
    "stream_drop_resent_lines": """
        process string, feed string, file_date date, line string, first_arrived_at timestamp_ntz""",
    "stream_job_errors": "path string, position int, job_id string, kind string, message string",
    "stream_missing_hours": "process string, feed string, hour_start timestamp_ntz",
    "stream_month_to_date_charges": """
        year int, period int, account_code string, usage_date date, money decimal(28,4), money_to_date decimal(38,4)""",
    "stream_record_quality": """
        process string, feed string, window_start timestamp_ntz, line_count bigint, malformed_count bigint,
        missing_metadata_count bigint""",
    "stream_route_records": "process string, feed string, file_date date, line_no bigint, route string, line string",
    "stream_stale_jobs": "job_id string, last_log_at timestamp_ntz, stale_at timestamp_ntz",
    "summary_detail_drilldown": """
        load_tracking_uid bigint, account_code string, rate_table string, usage_start_date timestamp_ntz,
        usage_end_date timestamp_ntz, money_value decimal(18,4), detail_load_uid bigint, detail_uid bigint,
        detail_line int, detail_money decimal(18,4)""",
    "summary_detail_reconciliation": """
        account_code string, rate_code string, accounting_start date, accounting_end date, usage_start date,
        usage_end date, status string, summary_rows bigint, detail_rows bigint, summary_units decimal(28,5),
        detail_units decimal(28,5), summary_money decimal(28,4), detail_money decimal(28,4)""",
    "top_accounts_per_rate": """
        year int, period int, rate_code string, place int, account_code string, money decimal(28,4), share double""",
    "unaudited_feeds": "process string, feed string, reason string, line_count bigint, first_date date, last_date date",
    "upload_reconciliation": """
        process string, feed string, file_date date, delivered_lines bigint, collector_lines bigint,
        missing_lines bigint, extra_lines bigint""",
    "usage_request_hours": "request_id bigint, start_time string, audit_date date, error string",
}
