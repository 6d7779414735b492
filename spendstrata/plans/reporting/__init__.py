"""Report generation and the end-to-end segmentation pipeline."""
