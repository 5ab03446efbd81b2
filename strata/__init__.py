"""strata: incremental, layered analytics on Spark.

Daily CSV extracts are landed, deduplicated, validated, typed and enriched
through Bronze and Silver tables, kept current with keyed upserts, modelled
as a star schema and queried with named measures. See README.md.
"""

__version__ = "0.1.0"
