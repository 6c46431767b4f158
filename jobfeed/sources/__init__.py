"""Readers and writers: raw feed tables, saved pages, JSON lines, sheets and the catalog."""
