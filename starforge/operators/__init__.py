"""Reusable DataFrame operators for dimensional modelling, independent of the shop domain.

Columns are passed by name and must be plain SQL identifiers.
"""
