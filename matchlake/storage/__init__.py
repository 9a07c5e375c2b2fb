"""Table storage: the Parquet lake and scratch space in the cluster's shared directory."""
