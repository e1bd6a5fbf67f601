"""Readers and writers for slices, plans and feeds. Schemas are always declared, never inferred."""
