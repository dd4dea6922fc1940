"""Declared schemas, table readers, validated loads and sinks."""
