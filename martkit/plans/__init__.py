"""The arrivals jobs: lake, temperature snapshots, dimensions, facts, loads, checks and reports."""
