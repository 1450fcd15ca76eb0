"""parcelflow: Spark jobs that prepare and profile real-estate listing and sales extracts.

The library is a set of ``DataFrame -> DataFrame`` functions built from Spark's own
expressions: drift-tolerant ingestion of monthly extracts and API pages, typing of raw
text, monthly mortgage-rate enrichment, rule-based quality flags and cleaning tiers,
profiling reports, market aggregates, keyed upserts and streaming maintenance jobs.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming", "session"]
