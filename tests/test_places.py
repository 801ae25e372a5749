"""Tests that compare grid-based spatial searches and connected components with brute-force results."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from isohyet.cli import discover_jobs
from isohyet.operators.components import with_component
from tests.building import make_timestamp, reading, values, write_source
from tests.comparing import to_arrow_table, assert_same_rows, get_expected_result


@pytest.fixture(scope="module")
def crowded_source(tmp_path_factory) -> str:
    """Write dense station clusters with spreads from 10 m to 30 km, including many co-located stations."""
    rng, stations, rows = random.Random(7), [], []
    for latitude, longitude in [(14.5, 121), (-16, 180), (89.9, 0), (0, 0)]:
        for n in range(90):
            stddev_degrees = rng.choice([0, 0.0001, 0.02, 0.06, 0.3])
            station_id = f"{longitude}-{n}"
            stations.append(
                {
                    "station_id": station_id,
                    "latitude": min(rng.gauss(latitude, stddev_degrees), 90),
                    "longitude": (rng.gauss(longitude, stddev_degrees) + 180) % 360
                    - 180,
                }
            )
            for _ in range(4):
                weather = {
                    "temperature_avg": round(rng.gauss(28, 2), rng.choice([0, 3])),
                    "precipitation_rate": rng.choice([0, 5]),
                    "precipitation_total": rng.randrange(20),
                }
                rows.append(
                    reading(
                        make_timestamp("2023-07-01", rng.randrange(4 * 3600)),
                        station_id,
                        **weather,
                    )
                )
    return write_source(
        tmp_path_factory.mktemp("crowded"), stations=stations, measurements=rows
    )


@pytest.mark.parametrize(
    "job",
    [
        "nearest_stations",
        "station_networks",
        "neighbor_temperature_check",
        "rain_lead_stations",
        "rainfall_grid_map",
    ],
)
def test_spatial_jobs_handle_dense_clusters_poles_and_antimeridian(
    spark, crowded_source, overlapped, job
):
    result = overlapped(
        lambda job: to_arrow_table(discover_jobs()[job](spark, crowded_source))
    )
    assert_same_rows(result, get_expected_result(crowded_source, job))


def test_connected_components_span_multiple_arrow_batches(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    vertex_ids = random.Random(1).sample(range(-(10**12), 10**12), 1500)
    chain = vertex_ids[:1000]
    star = vertex_ids[1000:1490]
    isolated = vertex_ids[1490:]
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], leaf) for leaf in star),
        (chain[1], chain[0]),
    ]

    components_df = with_component(
        session.createDataFrame(
            [(vertex_id,) for vertex_id in vertex_ids], "vertex bigint"
        ),
        session.createDataFrame(edges, "a bigint, b bigint"),
    )
    vertices_by_component = defaultdict(list)
    for vertex, component in values(components_df, "vertex", "component"):
        vertices_by_component[component].append(vertex)
    assert sorted(vertices_by_component.values()) == sorted(
        [sorted(chain), sorted(star), *([v] for v in isolated)]
    )
