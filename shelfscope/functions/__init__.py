"""Per-photo NumPy helpers.

These run inside Spark tasks (``mapInArrow`` and grouped ``applyInArrow``) on one
photo at a time; Spark partitions the photos and shuffles the interval and shape
rows they emit. None of them is a public operator on its own.
"""
