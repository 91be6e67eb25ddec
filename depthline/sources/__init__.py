"""Data sources and sinks: landed files, input tables and the tracker's store."""
