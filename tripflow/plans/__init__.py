"""Jobs: compositions of operators over the raw tables of a data folder.

Every public job takes ``(spark, data_dir)`` and returns a DataFrame.
"""
