"""terroir: Spark jobs for housing and territorial open data.

Raw property sales, census, income and amenity cubes, rail stations and
boundaries are cleaned into Silver tables, aggregated into Gold tables of
per-commune indicators, and served as listings, rankings, national rollups,
buyer match scores, forecasts, written summaries and quality gates.  Every
operator takes and returns ``pyspark.sql.DataFrame`` objects and leaves the
physical plan to Catalyst.
"""

__version__ = "0.1.0"
