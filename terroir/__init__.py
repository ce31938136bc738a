"""Spark-native enrichment and reporting of wine reviews.

Two overlapping review exports are conformed, validated and deduplicated into
clean reviews; their regions are geocoded from stored geocoder responses and
matched to the nearest solar radiation station; ranked score and price reports
and radiation reports are computed over the result. Every step is a lazy
DataFrame transformation, so Catalyst plans the whole job and it scales with
the cluster.

Layout:

- ``sources``: explicit schemas, table readers, CSV scan and sink.
- ``functions``: column expressions (conforming casts, rounding, place keys,
  coordinate extraction).
- ``operators``: reusable distributed operators (dense numbering, running
  totals, grouped profiles, nearest-neighbour matching, segmented tables).
- ``plans``: the domain jobs built from those pieces.
- ``streaming``: Structured Streaming versions of the ingest and enrich jobs.
- ``jobs``: one function per job taking ``(spark, tables_dir)``.
"""

__all__ = ["jobs"]
