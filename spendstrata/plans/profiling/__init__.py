"""Segment profiling: spend statistics, channel and region breakdowns, PCA projection and naming."""
