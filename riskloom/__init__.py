"""Point-in-time merchant risk features on Spark.

The package turns raw extracts of a consumer-credit platform (stores, payments,
refunds, applications, scores, loans, instalments, freezes, complaints,
collections, investigations, performance) into per-store features at one or
many observation dates.  Everything is expressed with DataFrame operations so
Catalyst plans it and the work scales with the cluster.

Layout:
    sources/    table schemas, loading, standing filters and business vocabulary
    functions/  column-level helpers: window bounds, guarded division, distance,
                date and text cleaning
    operators/  entity-agnostic building blocks: as-of cut, bucketed daily
                rollups, per-entity flag rollups, spines and rolling extremes,
                peer deviation
    plans/      the feature queries, grouped by source family, and the feature
                matrix with backtest and incremental refresh
    sinks/      snapshot tables, report export, JSON export, JDBC write
    streaming/  the streaming daily inflow job
"""

from riskloom.session import build_session, work_dir

__all__ = ["build_session", "work_dir"]
