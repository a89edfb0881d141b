"""Column expressions shared by the operators (all built-in Spark functions)."""

from copurchase.functions.keys import id_at_least_one, key_reject_reason, product_key_id
from copurchase.functions.ordering import RANKINGS, normalize_ranking, rank_keys, seeded_hash
from copurchase.functions.time import utc_day

__all__ = [
    "RANKINGS",
    "id_at_least_one",
    "key_reject_reason",
    "normalize_ranking",
    "product_key_id",
    "rank_keys",
    "seeded_hash",
    "utc_day",
]
