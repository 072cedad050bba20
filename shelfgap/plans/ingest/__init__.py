"""Ingestion jobs for deliveries of the daily export."""
