"""Readers and writers for input tables, the published archive, file listings, reports and the catalog."""
