"""Structured Streaming jobs: the ad-click stream, log ingestion and token counts."""
