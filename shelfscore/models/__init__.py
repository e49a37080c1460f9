"""Models trained on ratings and metadata."""
