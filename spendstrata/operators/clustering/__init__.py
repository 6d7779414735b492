"""Fit and evaluate clustering models in a few passes over cached rows.

``points`` caches the rows and runs passes over them, and ``cells`` and ``pieces`` aggregate them into
bounded-size summaries. ``kmeans``, ``ward``, ``mixture`` and ``grouped`` fit models; ``silhouette``,
``stability`` and ``sensitivity`` evaluate them; ``sweeps`` and ``selection`` compare segment counts and
select one.
"""
