"""Point-in-time queries over attribute histories, on Spark.

The top-level API covers the common workflow, from reading tables to storing snapshots. See the
subpackages for the rest: `operators`, `sources`, `stores`, `plans`, `jobs`, `streaming` and `models`.
"""

from backthen.history import Roles, bind_roles
from backthen.operators.calendar import Calendar
from backthen.operators.intervals import timeline, validity_intervals
from backthen.operators.lookup import asof, current, cutoff, min_distance, with_distance
from backthen.operators.requests import asof_join
from backthen.operators.series import snapshot_series
from backthen.operators.snapshots import snapshot
from backthen.session import build_session
from backthen.sources.tables import (
    Catalog,
    MissingTableError,
    ParquetFolder,
    read_histories,
)
from backthen.stores.stored_table import StoredTable

__all__ = [
    "Calendar",
    "Catalog",
    "MissingTableError",
    "ParquetFolder",
    "Roles",
    "StoredTable",
    "asof",
    "asof_join",
    "bind_roles",
    "build_session",
    "current",
    "cutoff",
    "min_distance",
    "read_histories",
    "snapshot",
    "snapshot_series",
    "timeline",
    "validity_intervals",
    "with_distance",
]
