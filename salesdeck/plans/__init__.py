"""Datasets, KPIs, analyses, data quality, merges and the scheduled refresh."""
