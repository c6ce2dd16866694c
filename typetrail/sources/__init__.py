"""Readers and writers for the raw zone, the quarantine and the curated tables."""
