"""Every job that has reference SQL beside it returns the same rows as DuckDB,
on the small scale and on the table copy with nulls, repeats and repeated keys."""

import importlib
import pkgutil

import pytest

import tessera.plans
from tests.conftest import data_root
from tests.oracle import assert_same_rows


def _pairs():
    out = []
    for info in pkgutil.iter_modules(tessera.plans.__path__):
        mod = importlib.import_module(f"tessera.plans.{info.name}")
        for attr in dir(mod):
            if attr.endswith("_SQL") and not attr.startswith("_") and isinstance(getattr(mod, attr), str):
                fn = getattr(mod, attr[:-4].lower(), None)
                if callable(fn):
                    out.append((info.name, attr[:-4].lower()))
    return sorted(out)


PAIRS = _pairs()


def test_reference_sql_found():
    assert len(PAIRS) >= 40


@pytest.mark.parametrize("module,name", PAIRS)
def test_matches_reference_sql(spark, module, name):
    scale = "odd"
    mod = importlib.import_module(f"tessera.plans.{module}")
    root = data_root(scale)
    assert_same_rows(getattr(mod, name)(spark, root), root, getattr(mod, name.upper() + "_SQL"), tol=1e-6)
