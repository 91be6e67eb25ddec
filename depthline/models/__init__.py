"""Models fitted to ticks and rollups."""
