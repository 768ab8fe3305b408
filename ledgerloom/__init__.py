"""ledgerloom: traceable retail sales reporting on Apache Spark.

The library turns messy retail order feeds (CSV landing files, JSON order
documents, change feeds) into clean tables and revenue reports whose numbers
can be traced back to the source rows.  Everything is expressed as Spark
DataFrame / SQL / Structured Streaming code so Catalyst and the adaptive
executor choose the physical plan.

Layout
------
``functions``  column expressions (timestamp parsing, labels, JSON paths)
``operators``  DataFrame -> DataFrame building blocks (dedup, rules, joins,
               aggregates, merges, reconciliation)
``sources``    table, CSV landing-file and JSON document readers and sinks
``plans``      the retail jobs composed from operators; each job takes the
               folder that holds the input tables
``streaming``  checkpointed file ingestion and change-feed consumption
"""

__version__ = "0.1.0"
