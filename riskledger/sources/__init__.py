"""Readers, parsers, validators and sinks."""
