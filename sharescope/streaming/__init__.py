"""Keeping findings current while inventory tables arrive as append-only streams."""
