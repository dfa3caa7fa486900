"""visitwatch: Spark jobs that monitor store-visit attribution for location-based advertising.

The package is organised by role:

* ``sources``   -- table schemas, loading and input validation (Parquet, ORC, JDBC).
* ``functions`` -- column expressions shared by every job (business days, hour buckets,
  sales-channel labels, device classes).
* ``operators`` -- DataFrame-to-DataFrame operators: freshness probes, campaign delivery,
  true visits, attribution comparison, account cohorts, dashboard metrics and audits.
* ``plans``     -- jobs that bind tables in a folder to operators with their standard
  parameters, plus incremental publishing of daily tables and snapshots.
* ``streaming`` -- Structured Streaming versions of the running totals.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
