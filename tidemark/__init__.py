"""tidemark: an archive of gridded ocean surface-current observations on Spark.

Hourly velocity grids at several resolutions ("tiers") are loaded into a
partitioned Parquet archive, and whole tables of questions are answered at
once: nearest readings, hourly series, bounding-box snapshots, drift
trajectories, and coverage, staleness and data-quality reports.
"""

__all__ = ["schema", "session"]
