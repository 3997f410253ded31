"""Plans over a data folder: (spark, data_dir) -> DataFrame entry points, batch jobs and SQL statements of report results."""
