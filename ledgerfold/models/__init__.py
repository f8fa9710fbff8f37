"""Spark ML training jobs. Each job publishes its model, predictions and evaluation metrics together."""
