"""Monthly summaries and price-swing alerts for stock quotes, on Spark tables and streams."""

__version__ = "0.1.0"
