"""End-to-end jobs: each reads a dataset folder and returns its result DataFrame."""
