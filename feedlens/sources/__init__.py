"""Declared schemas, validated scans, SQL access and sinks."""
