"""Named jobs over a folder of warehouse tables: each takes (spark, data_dir) and
returns a DataFrame. Where a job's result can be stated in SQL, the SQL sits
beside it as a constant, used by the tests as an independent check."""
