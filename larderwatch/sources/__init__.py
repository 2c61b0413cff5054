"""Data sources and sinks: table folders, landing files, the store, the alert portal and SQL databases."""
