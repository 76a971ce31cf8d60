"""Schemas, readers and writers for the subscriber and loan tables."""
