"""Shelf-photo auditing on Spark.

Shop owners photograph their shelves and upload the photos. This package turns a
table of stored photos into a table of audits: whether each photo shows a usable
shelf (flag 1), a shelf QR code (flag 2) or is abnormal (flag 3), where the shelf
is, and how much of it is empty. Masks, borders, shelf rectangles and verdicts are
ordinary DataFrames, produced by composable operators.

Layout:

- ``sources``: declared schemas and readers for the photo, upload, registry,
  shop and review tables.
- ``functions``: per-photo NumPy helpers that run inside Spark tasks (colour
  thresholds, edge filters, border following, rectangle fitting).
- ``operators``: DataFrame operators over photos, interval masks and shapes.
- ``plans``: whole jobs (the photo audit, upload audit, registry, reports).
- ``streaming``: Structured Streaming versions of the upload jobs.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
