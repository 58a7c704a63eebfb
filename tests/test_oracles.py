"""Each job against its SQL statement of the same result, run by DuckDB."""

from __future__ import annotations

import pytest

from eventide.plans import  sensors


@pytest.mark.parametrize("folder,con", [("sf_dir", "duck"), ("odd_dir", "duck_odd")])
def test_sensor_anomalies_match_sql_within_rounding(spark, request, folder, con):
    folder, con = request.getfixturevalue(folder), request.getfixturevalue(con)
    got = {r.reading_id: r for r in sensors.sensor_anomalies(spark, folder).collect()}
    expected = con.sql(sensors.SENSOR_ANOMALIES_SQL).fetchall()
    assert len(got) == len(expected) > 0
    for row in expected:
        assert tuple(got[row[0]])[:5] == row[:5]
        assert tuple(got[row[0]])[5:] == pytest.approx(row[5:], rel=1e-6, abs=1e-6)
