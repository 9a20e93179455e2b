"""Jobs and reports exposed as functions that take ``(spark, data_dir)`` and return a DataFrame.

``data_dir`` holds the Parquet extracts described in ``sources.datasets`` and is read-only. Jobs
that write data run in a new warehouse in the scratch folder and read their results from there.

Where a result can be expressed exactly, a ``..._SQL`` constant next to the function provides an
unoptimized DuckDB reference query over the same extracts. The tests compare the two.
"""
