"""carecohort: chronic-care (hypertension and diabetes) cohort analytics on Apache Spark.

The package turns facility line lists into clinical tables, keeps an organisation
hierarchy of any depth, and computes monthly cohort indicators per organisation
unit with DataFrame code that Catalyst plans and Spark distributes.

Layout:

* ``functions``  column expressions (cleaning, dates, reading status)
* ``operators``  reusable DataFrame operators (month spine, carry-forward,
  running counts, keyed merges, transitive closure, roll-up)
* ``sources``    readers and writers (line lists, normalised CSVs, table store)
* ``plans``      the indicator, hierarchy, access and ingestion jobs
* ``streaming``  file-arrival ingestion with Structured Streaming
* ``jobs``       one ``(spark, tables_dir)`` entry point per job
"""

__version__ = "0.1.0"
