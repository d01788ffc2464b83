"""canopy: categorical profiling and ID3 classification trees on Spark DataFrames.

The package turns raw review feeds (or any table with categorical columns) into
binned feature tables, computes value counts, entropy and information gain, makes
repeatable hash-based train/test splits, grows multiway ID3 trees level by level
with one distributed aggregation per tree level, and scores, evaluates, exports
and stores the resulting models.

Layout:
    functions/  column expressions (integer parsing, UTF-16 length, bins, flags)
    sources/    table and text-file readers, line numbering, TSV splitting
    operators/  DataFrame -> DataFrame operators (features, stats, tree, scoring)
    plans/      end-to-end jobs over a data folder, one function per query
    streaming/  Structured Streaming versions of ingest, counting and scoring
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
