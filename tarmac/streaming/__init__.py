"""Structured Streaming versions of the statistics: flight files are read
as they land and airport-day results are kept current in a table."""
