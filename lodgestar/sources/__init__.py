"""Readers and writers: the raw extract, staging and the warehouse tables."""
