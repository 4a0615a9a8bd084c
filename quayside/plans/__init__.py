"""The import pipeline: route events, validate files, merge rows and write audit records."""
