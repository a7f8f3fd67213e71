"""Behavioural analytics: sessionization, basket analysis, identity resolution and store grouping."""
