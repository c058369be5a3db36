"""Scans of landed feeds and the sinks every layer writes through."""
