"""tessera: composable Spark jobs for keyed summaries, text, graphs, recommendations,
regression and web-log streams.

Every job takes DataFrames (or a folder of Parquet tables) and returns a lazy DataFrame, so
Catalyst sees the whole plan: filters and column choices reach the scan, aggregates run
partially before the shuffle, and top-k runs as a per-partition limit.

Layout:
  sources/    readers for delimited text, plain text and raw line formats
  functions/  column expressions (word rules, log parsing, unit conversion, cosine)
  operators/  table operators built from those expressions (summaries, ranking, joins,
              graph search, similarity, upserts, model fitting)
  streaming/  Structured Streaming jobs over arriving web-log files
  plans/      named end-to-end jobs over a folder of tables
"""

__version__ = "0.1.0"
