"""Readers and writers for text formats, binned datasets, models and persistent job state."""
