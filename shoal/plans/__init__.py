"""End-to-end jobs: ingest, product generation, reprocessing, export, summaries."""
