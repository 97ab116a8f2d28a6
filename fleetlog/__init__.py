"""fleetlog: Spark jobs that clean fleet service records and analyse the part log.

The package turns hand-entered service forms, master lists and part-usage exports
into clean work orders and a unit-level part log, and answers cost, tyre-life and
warranty questions on top of that log. Every job is a lazy DataFrame plan.

Layout:
    sources    reading and writing tables with declared schemas
    functions  column expressions (plates, money, dates, labels, draws)
    operators  DataFrame -> DataFrame building blocks
    plans      jobs that read the tables of a data folder and return results
    streaming  Structured Streaming versions of the ingest and tracking jobs
"""

__version__ = "0.1.0"
