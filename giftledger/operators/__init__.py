"""DataFrame → DataFrame operators of every stage.

``clean`` (deduplication and cleaning), ``star`` (dimensions and fact),
``enrich`` (joins to the dimensions), ``summaries``, ``compliance``,
``reports`` (dashboard datasets and the gift cube), ``names``, ``profile``
and ``quality`` (checks and the append-only log).
"""
