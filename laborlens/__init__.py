"""Workforce analytics on Spark.

Labor cost, hours and overtime, year-over-year comparison, hiring projections,
headcount and tenure reports, and a type-2 change history of HR roster snapshots,
all expressed as lazy DataFrame transformations.

Subpackages:

- ``sources``: declared schemas, table readers, cleaning, and the history stores.
- ``functions``: shared Column expressions (guarded ratio, growth, parsing, labels).
- ``operators``: DataFrame-to-DataFrame building blocks, one module per family.
- ``plans``: complete jobs, each a function of ``(spark, tables_dir)``.
- ``streaming``: Structured Streaming jobs.
"""

__version__ = "0.1.0"
