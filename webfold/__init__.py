"""webfold: turn captured forum and marketplace pages into keyed entity tables on Spark.

The library reads tables (or file streams) of already captured web pages and
observation logs and produces clean, keyed entity tables: sites, pages, posts,
members and goods.  Every job is a DataFrame plan: extraction uses Spark's
regular-expression and higher-order functions, entity state is a mergeable
aggregate, and crawl planning is a set of joins and anti joins.  Nothing here
fetches pages.

Layout:
  sources/    readers for the capture and observation tables, with declared schemas
  functions/  Column expressions: ids, URL handling, text and number parsing, HTML helpers
  operators/  DataFrame -> DataFrame building blocks (extraction, fold, crawl planning, reports)
  plans/      runnable jobs: (spark, base_dir) -> DataFrame
  streaming/  Structured Streaming versions of the upsert and dedup jobs
"""

__version__ = "0.1.0"
