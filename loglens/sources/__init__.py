"""Readers and writers: line deliveries, the cell store, the keyed table, the report."""
