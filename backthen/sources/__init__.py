"""Data sources for histories: Parquet directories, the catalog, databases, text files and dumps."""
