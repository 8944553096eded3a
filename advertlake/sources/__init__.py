"""Table scans, HTML extraction from stored pages, CSV import and export, and sinks."""
