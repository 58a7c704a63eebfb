"""Physical plans: no Cartesian products, Python only where text is rendered, pruned scans."""

from __future__ import annotations

import pytest

from eventide.plans import  sensors

# Jobs that render doubles as text run the rendering in an Arrow-batched UDF.
RENDERING = {sensors.jump_alert_text, sensors.sensor_feed_join}


def _plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


def test_sensor_filter_reaches_the_scan(spark, sf_dir, capsys):
    df = sensors.readings(spark, sf_dir).where("feed = 'a'").select("reading_id")
    plan = _plan(df, capsys)
    assert "PushedFilters: [IsNotNull(feed), EqualTo(feed,a)]" in plan
