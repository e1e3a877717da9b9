"""Jobs and reports, organised by domain.

Most have two forms: a fully parameterised DataFrame transformation, and a query function that
takes ``(spark, data_dir)`` and runs it on the tables in a data directory. Each domain's ``sql``
module provides equivalent DuckDB queries to validate the results independently.
"""
