"""General-purpose operators not built into Spark. Each documents how it handles data skew."""
