"""Destinations the jobs write to, and readers that show what they hold."""
