"""The named jobs; each is a function of ``(spark, data_dir)`` returning a DataFrame."""
