"""Reusable DataFrame transformations, independent of table storage.

Missing floats must be represented as null, as provided by the sources (see ``functions.numeric.nan_to_null``).
"""
