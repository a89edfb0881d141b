"""Co-purchase analytics on Spark.

Finds which products are bought together: builds a pair table from order
history, keeps it current from a stream of order lines, ranks
recommendations for a whole catalog, and maintains the stored table
(backfill, prune, purge, compact, status). Every operator is a plain
function from DataFrames to DataFrames; only the jobs in ``plans`` and
``streaming`` read or write storage.
"""

from copurchase.operators.cleaning import clean_lines, first_lines, quarantine_lines, with_order_time
from copurchase.operators.pairs import basket_pairs, build_pairs, merge_pairs, order_range
from copurchase.operators.ranking import sellable_pairs, top_k

__all__ = [
    "basket_pairs",
    "build_pairs",
    "clean_lines",
    "first_lines",
    "merge_pairs",
    "order_range",
    "quarantine_lines",
    "sellable_pairs",
    "top_k",
    "with_order_time",
]
