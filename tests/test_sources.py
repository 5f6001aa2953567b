"""Delimited-text readers on hand-written files with awkward lines."""

from __future__ import annotations

import datetime
import os

from fleetlens.sources.files import read_csv_declared, read_csv_inferred, write_csv
from fleetlens.sources.schemas import GEOLOCATION_SCHEMA

# Made-up observations for the test: a quoted comma, kept white space, non-ASCII letters, a
# field that is not a number, a short line and an empty field.
LINES = [
    "h1,h2,h3,h4,h5,h6,h7,h8,h9,h10,h11,h12",
    'A1,A1,normal,32.5,-97.25,"Port, North",Tessaly,55,0,0,1,2013-01-01T00:00:01.5',
    "A2, A2 ,overspeed,33.0,-98.0,Zürich ,Ó'Neill,fast,1,0,2,2013-01-02T03:04:05",
    "A3,A3,lane departure,,-99.0",
    "A4,A4,normal,34.0,-99.5,Ash,S1,60,0,1,4,2013-02-03T00:00:00.123456",
]


def test_declared_reader_by_position(spark, scratch_dir):
    path = os.path.join(scratch_dir, "geo.csv")
    with open(path, "w", encoding="utf-8") as handle:
        handle.write("\n".join(LINES) + "\n")
    rows = sorted(read_csv_declared(spark, path, GEOLOCATION_SCHEMA).collect(), key=lambda r: r.truckid)
    assert len(rows) == 4
    first, second, short, last = rows
    assert first.city == "Port, North" and first.event_seq == 1
    assert first.event_time == datetime.datetime(2013, 1, 1, 0, 0, 1, 500000)
    assert second.driverid == " A2 " and second.city == "Zürich " and second.state == "Ó'Neill"
    assert second.velocity is None and second.event_ind == 1
    assert short.event == "lane departure" and short.latitude is None and short.longitude == -99.0
    assert short.city is None and short.event_seq is None and short.event_time is None
    assert last.event_time == datetime.datetime(2013, 2, 3, 0, 0, 0, 123456)


def test_written_csv_reads_back_with_inferred_types(spark, scratch_dir):
    df = spark.createDataFrame(
        [("A1", 3, 2.5, " padded "), ("A2", None, None, None)], "driverid string, miles int, mpg double, note string"
    )
    path = os.path.join(scratch_dir, "out")
    write_csv(df, path, ["note", "driverid", "miles", "mpg"])
    back = read_csv_inferred(spark, path)
    assert back.columns == ["note", "driverid", "miles", "mpg"]
    assert dict(back.dtypes)["miles"] == "int" and dict(back.dtypes)["mpg"] == "double"
    got = sorted(back.collect(), key=lambda r: r.driverid)
    assert got[0].note == " padded " and got[0].miles == 3 and got[0].mpg == 2.5
    assert got[1].miles is None and got[1].note is None


def test_empty_text_and_null_survive_a_round_trip(spark, scratch_dir):
    rows = [("", 1), (None, 2), (" ", None), ('a "b", c', 4)]
    frame = spark.createDataFrame(rows, "name string, n int")
    write_csv(frame, f"{scratch_dir}/csv")
    for back in (
        read_csv_declared(spark, f"{scratch_dir}/csv", frame.schema),
        read_csv_inferred(spark, f"{scratch_dir}/csv"),
    ):
        assert {tuple(r) for r in back.collect()} == set(rows)
