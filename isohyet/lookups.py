"""Built-in Metro Manila lookup tables, used as a fallback when a source doesn't provide its own."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from isohyet import settings
from isohyet.schema import TABLE_SCHEMAS

MANILA_LOOKUPS = {
    # Maps station IDs to neighborhoods.
    "neighborhood_names": [
        ("IPARAAQU3", "Don Bosco Better Living, Paranaque City"),
        ("IPARAA10", "Merville-Sun Valley, Paranaque City"),
        ("IBULACAN2", "Pandi, Bulacan"),
        ("IMAKAT1", "Poblacion, Makati City"),
        ("IRIZBULA2", "Poblacion, Makati City"),
        ("IMETROMA22", "Alabang, Muntinlupa City"),
        ("IMUNTI6", "Tunasan, Muntinlupa City"),
    ],
    # Each month's normal daily low, high and mean temperature, in degrees Celsius.
    "monthly_normals": [
        (1, 23.9, 29.9, 26.9),
        (2, 24.3, 30.7, 27.5),
        (3, 25.3, 32.1, 28.7),
        (4, 26.7, 33.8, 30.3),
        (5, 27.0, 33.6, 30.3),
        (6, 26.5, 32.8, 29.7),
        (7, 25.9, 31.5, 28.7),
        (8, 25.9, 31.0, 28.5),
        (9, 25.7, 31.2, 28.4),
        (10, 25.7, 31.4, 28.6),
        (11, 25.3, 31.3, 28.3),
        (12, 24.6, 30.3, 27.4),
    ],
}


def get_builtin_lookup(spark: SparkSession, table_name: str) -> DataFrame | None:
    """Return the built-in lookup table, or None if it doesn't exist or isn't enabled for the session."""
    if table_name in MANILA_LOOKUPS and settings.MANILA_LOOKUPS.of(spark):
        return spark.createDataFrame(
            MANILA_LOOKUPS[table_name], TABLE_SCHEMAS[table_name]
        )
    return None
