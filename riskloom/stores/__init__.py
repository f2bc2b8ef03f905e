"""Tables that persist across jobs: the online store, the model registry and the metric tables.

Each is stored in the output directory. The online store and the registry are seeded from the source
tables, if present. The source tables are never modified.
"""
