"""fenceline: geofencing and location enrichment as Spark DataFrame jobs.

Points arrive as longitude/latitude text; areas (plates, consume cycles) arrive as
one row per polygon vertex. The library parses coordinates into exact 1e-7 degree
integers, builds one fence row per area, indexes fences on a regular grid and
answers "which area contains this point" and "which area is this point in or
nearest to" with broadcast or shuffle equi-joins on grid cells. On top of those
lookups sit the enrichment jobs: tagging visits and devices with plates and
shopping areas, and backfilling plate and district fields of projects and of the
fact tables that refer to them.

Subpackages:

* ``functions`` - column expressions: coordinate parsing, edge and circle tests.
* ``operators`` - DataFrame to DataFrame operators: fences, spatial joins, lookups.
* ``sources`` - readers and writers: Parquet folders, catalog tables, JDBC.
* ``plans`` - the jobs and reports, each a function of ``(spark, source)``.
* ``streaming`` - Structured Streaming variants of the visit jobs.
"""

__version__ = "0.1.0"
