"""File sources: CSV tables with declared schemas, text lines and folder streams."""

from __future__ import annotations

import os
import tempfile
from eventide.sources.files import  read_lines

SENSOR_LINES = ["sensor_1,1547718199,35.80018327300259",
                "sensor_6,1547718199,15.402984393403084",
                "sensor_7,1547718199,6.720945201171228",
                "sensor_10,1547718199,38.101067604893444"]


def _write(folder: str, name: str, lines: list[str], end: str = "\n") -> str:
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as handle:
        handle.write(end.join(lines))
    return path


def test_lines_keep_carriage_returns_and_blank_lines(spark):
    folder = tempfile.mkdtemp(prefix="eventide-lines-")
    _write(folder, "words.txt", ["how are you", "hello world\r", "", "spark"])
    assert [r.value for r in read_lines(spark, folder).collect()] == \
        ["how are you", "hello world\r", "", "spark"]


def _messages(spark, first: int, last: int):
    # Made-up payloads; partition 1 gets every other offset only.
    return spark.range(first, last).selectExpr(
        "CAST(id % 2 AS INT) AS msg_partition", "id AS msg_offset", "timestamp_seconds(id) AS msg_time",
        "CAST(CAST(id AS STRING) AS BINARY) AS payload")
