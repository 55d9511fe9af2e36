"""Readers, parsers and writers for telemetry and job results."""
