"""Writers for catalog tables, versioned Parquet tables and named text files."""
