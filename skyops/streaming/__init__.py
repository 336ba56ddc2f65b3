"""Structured Streaming jobs: metric maxima, window alerts, scale signals,
message relay, routing and capture, activity alerts, incremental ingestion."""
