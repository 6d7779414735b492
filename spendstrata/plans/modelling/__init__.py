"""Feature preparation and the training, evaluation and selection of segmentation models."""
