"""Graph algorithms built from joins and aggregations. Edges have ``src`` and ``dst`` columns; vertices have ``id``.

No step collects a vertex's neighbours in a single task: messages to a high-degree vertex are combined map-side, and
the joins that send its outgoing messages are structured so that Spark's skew join optimization can split them.
"""
