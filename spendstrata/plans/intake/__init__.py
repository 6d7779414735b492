"""Data ingestion and validation ahead of modelling."""
