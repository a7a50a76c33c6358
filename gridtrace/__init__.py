"""gridtrace: Spark analytics over the telemetry of a grid game.

A player walks a square map, collects gold and avoids enemies; a decision
maker (a greedy rule or a language model) picks each move.  Every game lands
one run row and one row per turn in append-only, versioned parquet ("bronze").
This package turns those logs into silver and gold tables, data-quality
checks, report datasets, model comparisons, experience summaries, grid
analytics over many maps at once and batch jobs over raw model responses.

Layout:
  sources/    table schemas, bronze readers and writers, landing of nested results
  functions/  reusable column expressions (variant key, moves, JSON blocks, text)
  operators/  DataFrame -> DataFrame building blocks, one module per domain
  plans/      whole jobs that chain operators and write tables, and the query catalog
  streaming/  Structured Streaming ingestion and incremental refresh
"""

__version__ = "0.1.0"
