"""Batch ``DataFrame -> DataFrame`` operators over events, metrics, page views and rules."""
