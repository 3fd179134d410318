"""Data sources and sinks: API response pages, history exports, CSV files and the table store."""
