"""Read-only checks, audits and analyses. Each takes DataFrames or an ``ImportBatch``."""
