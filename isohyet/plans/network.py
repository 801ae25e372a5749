"""Jobs that monitor the health and topology of the station network."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isohyet.operators import (
    bias,
    coverage,
    neighbor_check,
    payloads,
    proximity,
    sensors,
    sketches,
)
from isohyet.operators.versions import OBSERVATION_KEY
from isohyet.sources.batch_store import BatchStore, Table
from isohyet.sources.landing import read_payloads
from isohyet.sources.tables import read_observations, read_table
from isohyet.workspace import cut_lineage, resolve_output_folder

REPORTING_SKETCHES = Table(
    "sketches",
    "obs_date date, last_id bigint, row_count bigint, stations binary, observations binary",
)


def latest_date_per_station(spark: SparkSession, source: str) -> DataFrame:
    """Find each station's latest observation and its lag, including stations that never reported."""
    stations = read_table(spark, source, "stations")
    return coverage.latest_dates(read_observations(spark, source), stations)


def station_outages(
    spark: SparkSession, source: str, *, max_gap_seconds: int = 1800
) -> DataFrame:
    """Find each station's reporting gaps longer than ``max_gap_seconds``."""
    return coverage.find_outages(read_observations(spark, source), max_gap_seconds)


def daily_completeness(spark: SparkSession, source: str) -> DataFrame:
    """Report the completeness of five-minute readings per station-day, including days with no data."""
    return coverage.daily_completeness(read_observations(spark, source))


def five_minute_grid(spark: SparkSession, source: str) -> DataFrame:
    """Resample each station's temperatures to five-minute intervals, filling short gaps."""
    return coverage.resample_temperatures(read_observations(spark, source))


def approx_reporting_counts(
    spark: SparkSession, source: str, *, output: str | None = None
) -> DataFrame:
    """Estimate distinct station and observation counts per day, per month and overall.

    All counts are derived from daily sketches stored in ``output``. Each run reads only the
    measurements loaded since the previous run and appends their sketches.
    """
    store = BatchStore(
        spark, resolve_output_folder(spark, output, "reporting"), REPORTING_SKETCHES
    )
    new_observations = read_observations(spark, source)
    last_processed_id = (
        None
        if store.is_empty()
        else store.read(REPORTING_SKETCHES).agg(F.max("last_id")).first()[0]
    )
    if last_processed_id is not None:
        new_observations = new_observations.where(F.col("id") > last_processed_id)
    store.commit(
        {REPORTING_SKETCHES: sketches.daily_reporting_sketches(new_observations)}
    )
    return sketches.reporting_counts(store.read(REPORTING_SKETCHES))


def stuck_sensor_runs(spark: SparkSession, source: str) -> DataFrame:
    """Find periods of at least two hours with constant temperature and humidity."""
    return sensors.find_stuck_runs(read_observations(spark, source))


def temperature_spikes(
    spark: SparkSession, source: str, *, threshold: float = 5
) -> DataFrame:
    """Flag temperature spikes relative to surrounding readings, regardless of provider QC status."""
    return sensors.temperature_spikes(read_observations(spark, source), threshold)


def clock_offset_audit(spark: SparkSession, source: str) -> DataFrame:
    """Find days on which a station's UTC offset differs from its usual offset."""
    return sensors.find_clock_offset_anomalies(read_observations(spark, source))


def station_location_history(spark: SparkSession, source: str) -> DataFrame:
    """Reconstruct each station's location history from the coordinates in its observations."""
    return sensors.location_history(read_observations(spark, source))


def snapshot_history_check(spark: SparkSession, source: str) -> DataFrame:
    """Reconcile each live poll's rainfall total with the immediately preceding stored measurement."""
    current = read_payloads(spark, source, "current_payloads")
    polls = payloads.current_observations(
        current, *OBSERVATION_KEY, "precipitation_total"
    )
    snapshots = cut_lineage(polls.dropna(subset=OBSERVATION_KEY))
    return sensors.check_snapshots(snapshots, read_observations(spark, source))


def nearest_stations(
    spark: SparkSession, source: str, *, count: int = 3, max_km: float = 25
) -> DataFrame:
    """Find each station's nearest neighbors for use as fallbacks and cross-checks."""
    return proximity.nearest_stations(_read_positions(spark, source), count, max_km)


def station_networks(
    spark: SparkSession, source: str, *, link_km: float = 5
) -> DataFrame:
    """Group stations into connected components, linking those within ``link_km`` of each other."""
    return proximity.station_networks(_read_positions(spark, source), link_km)


def neighbor_temperature_check(
    spark: SparkSession, source: str, *, max_km: float = 10
) -> DataFrame:
    """Compare each station's hourly temperature with its neighbors' to detect poorly sited stations."""
    observations = read_observations(spark, source)
    return neighbor_check.compare_with_neighbors(
        observations, _read_positions(spark, source), max_km
    )


def station_temperature_bias(spark: SparkSession, source: str) -> DataFrame:
    """Jointly estimate each station's temperature bias and its area's temperature."""
    return bias.estimate_station_bias(read_observations(spark, source))


def _read_positions(spark: SparkSession, source: str) -> DataFrame:
    return proximity.station_positions(read_table(spark, source, "stations"))
