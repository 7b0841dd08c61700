"""Feature queries by source family, and the feature matrix built from them.

Each feature function takes a :class:`~riskloom.plans.context.Context` and
returns one row per anchor ``(store_id, as_of)``.  Functions that share a
source share its rollups through the context, so a matrix of hundreds of
features scans and shuffles each source only a few times.
"""
