"""downfield: snapshot-based sports analytics on Apache Spark.

Raw feeds arrive as complete, dated Parquet snapshots. downfield lands them,
streams them into append-only bronze history, curates the newest snapshot of
each table into a clean table and a quarantine, builds a star schema with
game- and season-grain aggregates, and returns report datasets, all as Spark
DataFrames so every step is planned by Catalyst and runs on the cluster.

Packages:
    functions  column expressions: parsing, safe division, play predicates
    operators  generic table operators: snapshots, copy ranking, curation,
               lookups, rollups, scatter preparation
    sources    landing layout, season coverage, type pinning, table store
    streaming  incremental bronze ingestion with lineage, schema evolution
               and rescue of mismatched values
    plans      the football tables, reports, refreshes and reconciliations
"""

__version__ = "0.1.0"
