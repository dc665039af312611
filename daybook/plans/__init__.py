"""Jobs over a run date's extracts: ingest, reports, current-state tables, quality, exports, the daily run."""
