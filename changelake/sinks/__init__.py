"""Writers for the lake, source databases and intermediate results."""
