"""Prediction, recommendation and clustering models trained on the warehouse tables with Spark."""
