"""Whole jobs: each reads a folder of tables and runs a chain of operators.

Every job function takes ``(spark, tables_dir)`` plus optional settings and
returns a DataFrame. Jobs that must leave files behind (tables, result JSON,
tickets) write them into a new folder under the session's shared folder (or
``out_dir``) and return what they wrote, read back.
"""
