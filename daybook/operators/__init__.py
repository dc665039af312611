"""Relational building blocks: positional typing, top-k, collapsed dimensions, versions, data quality."""
