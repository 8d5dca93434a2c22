"""The file catalog built from a real folder listing (paths only, contents never read)."""

from __future__ import annotations

import os

from hydroframe.sources.catalog import classify_source_files, file_catalog, list_files


def test_listing_to_catalog(spark, scratch):
    names = [
        "basin_data/USA_01234567/forcing/lumped/USA_01234567_lumped_ERA5_1990.nc",
        "basin_data/USA_01234567/forcing/lumped/USA_01234567_lumped_daymet_1990.nc.tmp",
        "basin_data/USA_01234567/forcing/lumped/USA_01234567_lumped_era5_1990.nc",
        "basin_data/USA_01234567/observations/USA_01234567_daily_flow_observations.nc",
        "basin_data/CAN_01AA002/forcing/lumped/CAN_01AA002_lumped_RDRS_v2.1_hru2_1991.nc",
        "basin_data/CAN_01AA002/.DS_Store",
        "notes/readme.txt",
    ]
    for n in names:
        path = os.path.join(scratch, n)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as f:
            f.write(b"\x00")
    catalog = file_catalog(list_files(spark, scratch))
    rows = {r.path: (r.country, r.station_id, r.file_name, r.kind) for r in catalog.collect()}
    # Hidden files (.DS_Store) are not listed by Spark; files outside basin folders are not basins.
    assert set(rows) == set(names[:5])
    assert rows[names[3]] == ("USA", "01234567", "USA_01234567_daily_flow_observations.nc", "observations")
    sources = {r.file_name: r.source for r in classify_source_files(catalog).collect()}
    assert sources == {"USA_01234567_lumped_ERA5_1990.nc": "ERA5",
                       "CAN_01AA002_lumped_RDRS_v2.1_hru2_1991.nc": "RDRS"}
