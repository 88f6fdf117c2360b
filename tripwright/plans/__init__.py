"""Jobs over one data folder: each takes (spark, data_dir) and returns a DataFrame.

Each module keeps, beside a job, the plain SQL that states the same result
over the source tables, used by the tests as an independent check.
"""
