"""End-to-end jobs: loads, merges, repairs and reports over a data folder."""
