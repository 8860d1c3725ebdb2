"""Batch jobs that connect operators to their inputs and outputs and are safe to rerun after an interruption."""
