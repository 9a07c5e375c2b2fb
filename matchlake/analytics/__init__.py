"""Reports and models on cleaned tables. Each takes DataFrames and returns one, independent of storage location."""
