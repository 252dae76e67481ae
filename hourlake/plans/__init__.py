"""End-to-end jobs: the per-query entry points, publishing and the refresh run."""
