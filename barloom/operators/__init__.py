"""DataFrame-to-DataFrame transformations.

Unless documented otherwise, each operator takes a *panel*: one row per ``symbol`` and ``date``,
with missing values represented only as null. Use ``bars.clean_bars`` to build one from raw rows.
"""
