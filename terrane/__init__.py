"""terrane: governed, multi-tenant, multi-region data jobs on Spark.

The package places rows by region, isolates tenants, masks and tokenizes
personal data, keeps row history for point-in-time reads, streams filtered
changes to subscribers and aggregates across regions.  Every job is a
function from DataFrames to a DataFrame built from Spark's own operators, so
Catalyst plans, prunes and pushes down the work.

Layout:
    sources/    table schemas, region storage, lake reads and writes
    functions/  column expressions: masks, fakes, ciphers, address helpers
    operators/  DataFrame-to-DataFrame jobs grouped by concern
    streaming/  Structured Streaming versions of the change and log jobs
    plans/      ready-made jobs over a folder of tables, one per report
"""

from terrane.context import Context, ADMIN, PRIVILEGED_ROLES

__all__ = ["Context", "ADMIN", "PRIVILEGED_ROLES"]
