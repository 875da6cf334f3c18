"""Reports, implemented as DataFrame transformations.

Each report has a ``(spark, data_dir)`` entry point that runs it over a whole data directory, and an
equivalent DuckDB query in the package's ``sql`` folder that the tests use as a reference.
"""
