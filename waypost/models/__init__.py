"""Prediction and segmentation models. Models with a cutoff use only earlier events for both training and scoring."""
