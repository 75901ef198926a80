"""Composite plans: batch building, loading, models and marts, reports,
history analyses and landing health."""
