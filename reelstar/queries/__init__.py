"""Named jobs that run on a dataset directory. Each takes `(spark, data_dir)` and returns a DataFrame.

They apply the library's operators to the tables in `reelstar.sources.dataset`. Any files they write go
to shared scratch space and are kept for the lifetime of the application.
"""
