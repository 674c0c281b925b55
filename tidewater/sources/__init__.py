"""Readers and writers: landed JSON, JSON documents, named tables and synthetic data."""
