"""Jobs over a folder of tables: each takes (spark, data_dir) and returns a DataFrame.

``data_dir`` holds one ``<table>.parquet`` per table (subscriber_extract,
extract_lines, model_runs, model_scores). Jobs that write (tables, models,
streaming progress) put their output under the session's checkpoint folder.
Where a job's result can be stated in plain SQL, the SQL sits next to it as a
constant and the tests run it in DuckDB against the same files.
"""
