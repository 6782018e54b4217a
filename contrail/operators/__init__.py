"""Flight-data operators: layers, quality, KPIs, deduplication, dimensions and analytics."""
