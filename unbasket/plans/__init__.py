"""The table plan: output tables and columns derived from the metadata before any records are read."""
