"""End-to-end jobs that read the source tables of a data folder and return result tables."""
