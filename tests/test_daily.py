"""The daily activity table: nightly loads, late events and repeated loads."""

from __future__ import annotations

import datetime
import tempfile

import pytest

from eventide.plans import daily
from eventide.sources.tables import SCHEMAS, table_path

from compare import assert_same_rows

EVENTS = "log string, user_id string, event_time string, what string, item string, price string, day int"


@pytest.mark.parametrize("folder,con", [("sf_dir", "duck"), ("odd_dir", "duck_odd")])
def test_nightly_loads_equal_one_load(spark, request, folder, con):
    assert_same_rows(daily.daily_activity_table(spark, request.getfixturevalue(folder)),
                     request.getfixturevalue(con).sql(daily.DAILY_ACTIVITY_TABLE_SQL))


def test_only_days_with_new_events_are_restated(spark):
    folder = tempfile.mkdtemp(prefix="eventide-daily-")
    first, second = datetime.date(2024, 3, 1), datetime.date(2024, 3, 2)
    # Made-up events; the second load repeats one of the first and brings a late one.
    monday = spark.createDataFrame([("clicks", "u", "1", "click", "p", None, 10), ("logins", "v", "2", "fail", None, None, 11)], EVENTS)
    tuesday = spark.createDataFrame([("clicks", "u", "1", "click", "p", None, 10), ("clicks", "w", "3", "click", "p", None, 10)], EVENTS)
    assert daily.load_arrivals(monday, first, folder) == [10, 11]
    assert daily.load_arrivals(tuesday, second, folder) == [10]
    table = sorted(map(tuple, daily.activity_days(spark, folder).collect()))
    assert [r[1:] for r in table] == [(2, 0, 0, 0, 2, second), (0, 0, 1, 0, 1, first)]
    assert daily.load_arrivals(tuesday, second, folder) == [10]
    assert sorted(map(tuple, daily.activity_days(spark, folder).collect())) == table


def test_empty_logs_give_an_empty_table(spark):
    folder = tempfile.mkdtemp(prefix="eventide-daily-")
    for table, *_ in daily.LOGS.values():
        spark.createDataFrame([], SCHEMAS[table]).write.parquet(table_path(folder, table))
    empty = daily.daily_activity_table(spark, folder)
    assert empty.count() == 0 and empty.columns[0] == "day"
