"""Readers for the raw inputs, batch and streaming."""
