"""Data sources and sinks: delimited files, input tables and the tenants' warehouse."""
