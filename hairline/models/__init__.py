"""Classifiers: scoring, distributed training, the model registry and run tracking."""
