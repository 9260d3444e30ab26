"""Composite plans: the feed-to-panel build, the report job, stored tables
and incremental refresh, each a chain of the operators."""
