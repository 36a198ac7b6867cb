"""Readers: raw tables of a store, seed CSV files, landed payloads and requests."""
