"""Station CSVs keep identifiers as text; id files, previews and per-country stacking."""

from __future__ import annotations

import os

from hydroframe.operators.tables import preview, union_countries
from hydroframe.sources.stations import read_id_list_file, read_station_csv, scan_id_list


def test_station_csv_keeps_leading_zeros(spark, scratch):
    path = os.path.join(scratch, "exclusions.csv")
    with open(path, "w") as f:
        # Made-up exclusion list rows for the test.
        f.write("country,station_id,missing,reason\nUSA,01234567,dv,No discharge values available\n"
                "CAN,01AA002,iv,Regulated reach\n")
    typed = read_station_csv(spark, path, "country string, station_id string, missing string, reason string")
    plain = read_station_csv(spark, path)
    assert [r.station_id for r in typed.collect()] == ["01234567", "01AA002"]
    assert [r.station_id for r in plain.collect()] == ["01234567", "01AA002"]


def test_id_list_file_lines(spark, scratch):
    path = os.path.join(scratch, "ids.txt")
    with open(path, "w") as f:
        f.write("USA_01234567 \nCAN_01AA002\t\n\n01234567\r\n")
    ids = scan_id_list(read_id_list_file(spark, path, "allow"))
    assert sorted(r.station_id for r in ids.collect()) == ["01234567", "01AA002"]


def test_preview_and_union(spark):
    a = spark.createDataFrame([(f"{i:08d}",) for i in range(9, 0, -1)], "station_id string")
    b = spark.createDataFrame([("01AA002",)], "station_id string")
    both = union_countries({"USA": a, "CAN": b})
    assert both.count() == 10 and both.where("country = 'CAN'").count() == 1
    assert [r.station_id for r in preview(both, ["station_id"]).collect()] == \
        ["00000001", "00000002", "00000003", "00000004", "00000005"]
