"""Data sources and sinks: tables, message logs, stream outputs, the point store and export formats."""
