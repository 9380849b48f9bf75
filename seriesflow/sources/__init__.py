"""Readers of the raw input tables, always with a declared schema."""

from seriesflow.sources.tables import (
    CATALOG_SCHEMA,
    LOADS_SCHEMA,
    OBSERVATIONS_SCHEMA,
    SMA_CONFIGS_SCHEMA,
    RawTables,
    read_table,
)
