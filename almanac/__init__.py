"""almanac: Spark-native analytics for annual indicator panels.

A panel is many short yearly series, one per entity (country, region or
aggregate) and indicator. The package turns raw paged JSON indicator feeds,
yearly exchange-rate pages and bulk panel files into a clean wide panel, adds
growth KPIs, converts money measures to euros at the nearest annual rate and
produces reports, quality tables and exports. Every operator is a lazy
DataFrame -> DataFrame function, so Catalyst plans the whole job.
"""

__all__ = ["schemas", "tables"]
