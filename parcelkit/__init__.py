"""parcelkit: property-assessment analytics on Spark.

Loads a city's property roll, yearly assessment history, parcel shapes and the raw
API pages they come from; types and cleans them; derives value histograms, the
review map table, quality reports and a valuation model; and publishes chart
JSON, GeoJSON and vector map tiles. Every job is a composition of DataFrame
operations, so it scales with the cluster that runs it.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
