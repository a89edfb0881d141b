"""Every query that has a reference SQL statement beside it returns exactly
the rows DuckDB computes from the same tables (at sf0.01 and on the odd
tables, which hold nulls, repeated rows and repeated keys)."""

from __future__ import annotations

import importlib

import pytest

from tests.conftest import data_root
from tests.oracle import assert_same_rows

MODULES = ["build", "read", "maintain", "jobs", "logs", "capture", "stream", "decide"]


def _cases():
    cases = []
    for name in MODULES:
        module = importlib.import_module(f"copurchase.queries.{name}")
        for attr in sorted(vars(module)):
            if attr.endswith("_SQL") and hasattr(module, attr[:-4].lower()):
                cases.append(pytest.param(name, attr[:-4].lower(), id=f"{name}.{attr[:-4].lower()}"))
    return cases


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("module_name,query", _cases())
def test_query_matches_sql(spark, module_name, query, folder_name):
    folder = f"{data_root()}/{folder_name}"
    module = importlib.import_module(f"copurchase.queries.{module_name}")
    assert_same_rows(getattr(module, query)(spark, folder), folder, getattr(module, f"{query.upper()}_SQL"))
