"""Readers for the shop's tables and the stored pair table."""

from copurchase.sources.shop import (
    ShopTables,
    conform_catalog,
    conform_feed,
    conform_headers,
    conform_lines,
    conform_names,
    conform_stored_pairs,
)
from copurchase.sources.pair_table import PairTable

__all__ = [
    "PairTable",
    "ShopTables",
    "conform_catalog",
    "conform_feed",
    "conform_headers",
    "conform_lines",
    "conform_names",
    "conform_stored_pairs",
]
