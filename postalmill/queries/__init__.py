"""Entry points for all jobs and reports: `query(spark, data_dir) -> DataFrame`.

Queries never modify the input folder. Those that write data use their own tables in `work_dir`,
which defaults to a new folder under `spark.checkpoint.dir`. Each working table is initialized from
the input table of the same name. Reuse a `work_dir` to continue from its current state or to
report on it.
"""
