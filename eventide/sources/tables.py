"""Table sources: the Parquet tables the jobs read, with declared schemas.

Each reader selects only the columns a job needs so the Parquet scan prunes
the rest, and leaves filters to Catalyst, which pushes them into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Declared schemas of the raw inputs, as their collectors write them.
SCHEMAS = {
    "sensor_readings": "reading_id bigint, sensor_id string, time_stamp bigint, "
                       "temperature double, feed string, received_at timestamp",
    "sensor_topic": "msg_partition int, msg_offset bigint, msg_time timestamp, payload binary",
    "text_lines": "line_id bigint, file_name string, line_no bigint, value string",
    "click_log": "seq bigint, user_id string, event_time string, event_type string, "
                 "page_id string, received_at timestamp",
    "browse_log": "seq bigint, user_id string, event_time string, event_type string, "
                  "product_id string, product_price string, received_at timestamp",
    "login_events": "seq bigint, user_id string, ip string, state string, "
                    "timestamp bigint, received_at timestamp",
    "order_events": "seq bigint, order_id string, event_type string, event_time bigint, "
                    "received_at timestamp",
    "tick_lines": "seq bigint, value string, received_at timestamp",
    "code_lines": "seq bigint, value string, received_at timestamp",
}


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` inside the folder ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str,
               columns: list[str] | None = None) -> DataFrame:
    """Read table ``name`` from ``data_dir``, optionally only some columns."""
    df = spark.read.parquet(table_path(data_dir, name))
    return df.select(*columns) if columns else df
