"""Models for outcomes, fuel imputation, segmentation, call volume, anomalies and record linkage."""
