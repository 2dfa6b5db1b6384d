"""Scoring, forecasting and segmentation models built on Spark ML."""
