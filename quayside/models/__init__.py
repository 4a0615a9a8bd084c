"""Lightweight statistical models of genome metrics, fitted by aggregating over all rows."""
