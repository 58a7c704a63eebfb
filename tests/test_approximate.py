"""Queries without an exact SQL statement: estimates within their stated bounds."""

from __future__ import annotations

import pytest

from eventide.plans import sensors


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_quantiles_bracket_their_rank(spark, request, folder):
    data = request.getfixturevalue(folder)
    con = request.getfixturevalue("duck" if folder == "sf_dir" else "duck_odd")
    values = {}
    for sensor, t in con.sql("SELECT sensor_id, temperature FROM sensor_readings "
                             "WHERE temperature IS NOT NULL AND NOT isnan(temperature)").fetchall():
        values.setdefault(sensor, []).append(t)
    rows = sensors.approx_sensor_quantiles(spark, data).collect()
    assert {r.sensor_id for r in rows} == set(values)
    for r in rows:
        vs = values[r.sensor_id]
        n = len(vs)
        assert r.usable_count == n
        for q, v in ((0.5, r.p50), (0.95, r.p95)):
            assert v in vs
            at_most = sum(1 for x in vs if x <= v)
            below = sum(1 for x in vs if x < v)
            assert below - 0.01 * n <= q * n <= at_most + 0.01 * n


def test_records_print_one_line_each(capsys):
    from eventide.sinks import _print_rows
    _print_rows([("SensorReading(s,1,2.0)",), ("x", None)])
    assert capsys.readouterr().out == "SensorReading(s,1,2.0)\nx,null\n"
