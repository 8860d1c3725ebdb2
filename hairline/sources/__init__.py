"""Readers and writers for input tables, image directories, manifests, reports and mutable tables."""
