"""Table plans: bronze views, silver tables, the star schema, marts and reports.

Builders take DataFrames and return DataFrames; the ``retailstar.jobs`` module binds
them to source folders and the catalog.
"""
