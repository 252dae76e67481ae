"""Streaming jobs: the ingestion stages kept up to date as payloads land."""
