"""Structured Streaming forms of the two stateful operators and their runners."""
