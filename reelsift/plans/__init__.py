"""Batch jobs for the audience study.

Each job takes a SparkSession and the directory containing the input tables, and returns a
DataFrame. Jobs that also write tables or reports accept an `output_dir`, which defaults to a new
directory under `spark.checkpoint.dir`. The `*_sql` modules contain independent reference queries
in DuckDB SQL, which the tests use to validate job output.
"""
