"""Forecasting, risk scoring and segmentation models trained on usage and payment data."""
