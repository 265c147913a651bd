"""Ingestion, validation and maintenance of service and client logs."""
