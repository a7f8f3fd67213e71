"""Data quality tests for the warehouse and profiles for diagnosing source data issues."""
