"""Jobs that load, publish and expose the Parquet data lake."""
