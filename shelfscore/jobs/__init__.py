"""Batch entry points. Each job reads input paths, publishes to an output directory and returns the stored result."""
