"""DataFrame operators over inventory tables.

Each operator takes DataFrames (or an :class:`~vialtrack.sources.Inventory`)
and returns a DataFrame; none collects data.  The jobs in ``vialtrack.plans``
compose them.
"""
