"""Readers and writers for the ratings workload."""
