"""Monthly sales and tenure analytics for an estate agency, on Apache Spark."""
