"""End-to-end jobs: read the input tables of a data folder, run operators, write and return results."""
