"""Reports built on the sales mart and fact table.

Revenue is always in USD; local amounts are never summed across currencies.
"""
