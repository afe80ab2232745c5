"""Readers and writers: line lists, normalised CSV files and the versioned table store."""
