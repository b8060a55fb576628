"""Scans and sinks: typed table reads, stored pages, partitioned writes."""
