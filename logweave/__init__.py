"""logweave: web-log, clickstream and friend-graph analytics on Spark DataFrames.

Raw text (access-log lines, tab-separated click events, friend adjacency
bags, keyed cell writes) is parsed with native Spark expressions into typed
DataFrames; the analytics jobs are DataFrame -> DataFrame functions that
Catalyst plans as a whole.

Layout:
    sources    readers and parsers (text lines -> typed tables)
    functions  column expressions shared by the parsers and jobs
    operators  the analytics jobs, each a DataFrame -> DataFrame function
    sinks      writers (Parquet results, delimited part files, tables)
    plans      end-to-end jobs of (spark, data_dir[, out_dir]) that read the
               raw tables, run an operator and save the result
    streaming  Structured Streaming versions of the ingest and rollup jobs
"""

__version__ = "0.1.0"
