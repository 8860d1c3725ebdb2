"""Test data builders and simple, unoptimized reference implementations."""
