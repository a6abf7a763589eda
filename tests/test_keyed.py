"""The stored table of current observations and the live board, on observations made up for the tests."""

import datetime as dt
import random

from panelkit.sources.observations import observation_table
from panelkit.sources.tables import OBSERVATIONS_SCHEMA
from panelkit.streaming.board import BOARD, board_table, update_board

JAN = dt.datetime(2026, 1, 1)


def report(area, year, value, day, indicator="I", metric="GDP"):
    return (area, f"Area {area}", indicator, metric, year, value, JAN + dt.timedelta(days=day))


def frame(spark, rows):
    return spark.createDataFrame(rows, OBSERVATIONS_SCHEMA)


def contents(df):
    return sorted(map(repr, df.collect()))


def test_latest_report_counts_and_a_second_call_adds_nothing(spark, tmp_path):
    load = frame(spark, [report("A", 2000, 1.0, 0), report("A", 2000, 2.0, 9), report("A", 2000, float("nan"), 9), report("A", 2001, None, 0),
                         report("A", 2001, 5.0, 0), report("B", 2000, None, 0)])
    table = observation_table(spark, str(tmp_path))
    assert table.read().count() == 0 and len(table.apply(load)) == 2
    assert sorted((r.area_code, r.year, r.value) for r in table.read().collect()) == [("A", 2000, 2.0), ("A", 2001, 5.0), ("B", 2000, None)]
    before = table.commit()
    assert table.apply(load) == [] and table.commit() == before
    assert observation_table(spark, str(tmp_path)).read().count() == 3


def test_a_small_load_leaves_most_files_untouched(spark, tmp_path):
    table = observation_table(spark, str(tmp_path), parts=16)
    table.apply(frame(spark, [report(f"A{i}", 2000, float(i), 0) for i in range(200)]))
    before = table.commit().folders["rows"]
    assert len(table.apply(frame(spark, [report("A7", 2000, 70.0, 1), report("A7", 2001, 71.0, 1), report("A8", 2000, 80.0, -1)]))) == 1
    after = table.commit().folders["rows"]
    assert len(before) == 16 and sum(before[part] != after[part] for part in before) == 1
    assert {r.area_code: r.value for r in table.read().where("year = 2000").collect()} == {f"A{i}": 70.0 if i == 7 else float(i) for i in range(200)}


def test_a_numbered_load_is_applied_once(spark, tmp_path):
    table = observation_table(spark, str(tmp_path))
    assert table.apply(frame(spark, [report("A", 2000, 1.0, 0)]), "s", 4)
    assert not table.apply(frame(spark, [report("A", 2000, 2.0, 1)]), "s", 4)
    assert table.apply(frame(spark, [report("A", 2000, 2.0, 1)]), "s", 5)
    assert not table.apply(frame(spark, []), "s", 6) and table.commit().loads == {"s": 6}


def test_board_takes_a_value_back(spark, tmp_path):
    table = board_table(spark, str(tmp_path), ["GDP"])
    table.apply(frame(spark, [report("A", 2019, 1.0, 0), report("A", 2021, 4.0, 0), report("B", 2021, 7.0, 0), report("B", 2030, 7.0, 0), report("C", 2021, 7.0, 0, metric="gdp")]))
    row = lambda r: (r.area_code, r.year, r.value, r.previous_year, r.previous_value, r.change)
    assert sorted(map(row, table.read(BOARD).collect())) == [("A", 2021, 4.0, 2019, 1.0, 3.0), ("B", 2021, 7.0, None, None, None)]
    table.apply(frame(spark, [report("A", 2021, None, 1), report("B", 2021, float("inf"), 1)]))
    assert list(map(row, table.read(BOARD).collect())) == [("A", 2019, 1.0, None, None, None)]


def test_any_order_and_batching_gives_the_same_board(spark, tmp_path):
    rng = random.Random(2)
    rows = [report(rng.choice("ABCDE"), rng.randrange(2015, 2024), rng.choice((None, float("nan"), 1.0, 2.0, 3.0)), rng.randrange(6), rng.choice("IJ"))
            for _ in range(400)]
    boards = []
    for run, batches in enumerate((1, 4)):
        rng.shuffle(rows)
        source, table = tmp_path / f"in{run}", board_table(spark, str(tmp_path / f"out{run}"), ["GDP"])
        for k in range(batches):
            frame(spark, rows[k::batches]).coalesce(1).write.parquet(f"{source}/{k}")
            board = update_board(table, f"{source}/*", str(tmp_path / f"progress{run}"), 1)
        loads = table.commit()
        assert contents(update_board(table, f"{source}/*", str(tmp_path / f"progress{run}"), 1)) == contents(board) and table.commit() == loads
        boards.append(contents(board))
    assert boards[0] == boards[1] and len(boards[0]) == 10
