"""Readers with declared schemas, coefficient loading and product sinks."""
