"""Data sources and sinks: tables, CSV files, topics and the model store."""
