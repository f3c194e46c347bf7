"""Readers and writers: raw tables, landing batches, lake zones and warehouse tables."""
