"""Models for recovery, waiting time, demand forecasting, segmentation and search recommendations."""
