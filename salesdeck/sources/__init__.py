"""Reading source tables with declared schemas, and publishing results as committed snapshots."""
