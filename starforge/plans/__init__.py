"""Warehouse models as DataFrame plans: staging views, dimensions, facts and the data mart."""
