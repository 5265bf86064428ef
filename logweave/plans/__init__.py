"""End-to-end jobs, one module per domain.

Functions named after a report take ``(spark, tables_dir)``, read the raw
tables of that folder and return the report as a DataFrame.  The building
blocks they compose take and return DataFrames and run no actions, so they
also apply to streaming input where Spark allows it.
"""
