"""Models for prediction, segmentation and effect estimation."""
