"""Data sources and sinks: datasets, tables, message brokers and databases."""
