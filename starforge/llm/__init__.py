"""Operators that turn a raw text corpus into training data. No other package imports this one."""
