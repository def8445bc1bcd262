"""Explicit schemas for the input tables. Schema inference is never used."""

LOG_SCHEMA = "log_offset bigint, log_partition int, topic string, log_time timestamp, msg_key binary, payload binary"
LOG_COLUMNS = ("log_offset", "log_partition", "topic", "log_time", "msg_key", "payload")

FLIGHT_REPORT_SCHEMA = (
    "flight bigint, timestamp_verbose timestamp, msg_type string, track string, received_at timestamp, "
    "altitude string, counter string, lon string, icao string, vr string, lat string, speed string"
)

# Text records numbered in arrival order.
NUMBERED_TEXT_SCHEMA = "arrival_no bigint, body string"

# Key-value records published by jobs.
RECORD_SCHEMA = "record_key string, record_json string"

TABLE_SCHEMAS = {
    "change_log": LOG_SCHEMA,
    "metric_log": LOG_SCHEMA,
    "flight_reports": FLIGHT_REPORT_SCHEMA,
    "student_json": NUMBERED_TEXT_SCHEMA,
    "student_lines": NUMBERED_TEXT_SCHEMA,
    "store_cells": "row_key string, cell_family string, qualifier string, written_at timestamp, cell_value string",
    "index_docs": "doc_id string, doc_json string",
    "index_failures": (
        "failure_id bigint, failed_at timestamp, doc_id string, log_partition int, log_offset bigint, "
        "attempt int, rest_status int, causes array<struct<kind:string,message:string>>"
    ),
    "group_offsets": "group_name string, topic string, log_partition int, next_offset bigint, committed_at timestamp",
    "table_routes": "source_table string, target_name string, key_columns string",
    "archive_rows": (
        "archive_id bigint, seq_no string, flagged boolean, risk_band tinyint, rule_count smallint, attempts int, "
        "bytes_read bigint, score float, exposure double, digest binary, remark string, booked_on date, "
        "checked_at timestamp, fee decimal(5,2), origin struct<branch:string,desk:int>, rule_codes array<int>, "
        "tallies map<string,int>, hops array<struct<branch:string,waits:array<int>>>"
    ),
}
