"""contrail: a Spark-native pipeline for airline on-time performance data.

Landed flight files become a bronze table with row-level quality flags, a
silver table with derived and geocoded columns, and gold KPI tables per
airline, route, airport and delay cause; alongside them sit an airline
dimension kept as a type-2 history, a calendar dimension, incremental file
loads and data-quality reports.
"""

__version__ = "0.1.0"
