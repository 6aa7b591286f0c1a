"""End-to-end jobs, composed of sources, operators and models.

Functions named ``run_*`` take input and output paths and write their results. The other public
functions are named queries: they take a SparkSession and the directory containing the feed tables, and return
a DataFrame. Each ``*_sql`` module is an independent DuckDB SQL reference implementation of its sibling module.
"""
