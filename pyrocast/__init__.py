"""pyrocast: wildfire-risk analytics on Spark.

The package turns raw station weather, fire reports and commune lists into a
site-by-day panel, derives survival labels and weather features, imputes gaps
from neighbouring sites, finds spatial hot spots and fits Cox survival models
that give the probability of a fire within a horizon.

Layout:

- ``functions``: column expressions (codes, names, numbers, distances).
- ``sources``: readers and writers for untidy CSV, JSON, HTML and GeoJSON.
- ``operators``: DataFrame -> DataFrame building blocks.
- ``plans``: end-to-end jobs over a folder of tables.
- ``streaming``: incremental ingestion with Structured Streaming.
"""

__version__ = "0.1.0"
