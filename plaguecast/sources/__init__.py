"""Reading, typing, validating and writing source tables and datasets."""
