"""Parsing of landed payloads, including malformed ones.

All bodies below are made up for the tests; they imitate the shapes the
sources send, including broken ones.
"""

import datetime as dt

from panelkit.plans import ingest
from panelkit.sources.stage import StageStore
from panelkit.sources.tables import INDICATORS_SCHEMA, MAP_RESPONSES_SCHEMA, RESPONSES_SCHEMA

T0 = dt.datetime(2026, 1, 1)
META = '{"page":1,"pages":1,"per_page":100,"total":3}'


def rec(date, value, area="AR1", name="Alpha"):
    v = "null" if value is None else value
    return f'{{"indicator":{{"id":"X","value":"X"}},"country":{{"id":"{area}","value":"{name}"}},"date":"{date}","value":{v}}}'


def responses(spark, rows):
    return spark.createDataFrame([(i, a, c, T0, s, b) for i, (a, c, s, b) in enumerate(rows)], RESPONSES_SCHEMA)


def test_side_ingest_counts_what_it_skips(spark, tmp_path):
    bodies = [(200, '{"data": {"Alpha": {"2020": 1, "2021": "n/a", "1999": 2}, "Beta": null, "Gamma": 4}}'), (200, '{"data": {"Alpha": {"2020": "3"}}}'),
              (500, "<html>"), (200, ""), (200, "[]"), (200, '{"data": {}}')]
    spark.createDataFrame([(i, "M", T0, s, b) for i, (s, b) in enumerate(bodies)], MAP_RESPONSES_SCHEMA).write.parquet(str(tmp_path / "map_responses.parquet"))
    spark.createDataFrame([("M", "Policy Rate", "side", "none", "percent", True), ("N", "Public Debt", "side", "none", "percent", True)],
                          INDICATORS_SCHEMA).write.parquet(str(tmp_path / "indicators.parquet"))
    store = StageStore(spark, str(tmp_path / "stages"))
    rows = ingest.ingest_side_panel(spark, str(tmp_path), store).collect()
    assert [(r.country, r.year, r.policy_rate, r.public_debt) for r in rows] == [("Alpha", 2020, 2.0, None)]
    assert sorted(map(tuple, store.read("side_skipped").collect())) == [("M", 3, 4), ("N", 0, 0)]
    assert store.read("side_long").count() == 2
