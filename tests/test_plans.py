"""Physical plans of every job: no row-at-a-time Python UDF anywhere (Python runs
only as Arrow-batched per-partition work, for the correlation sums and networks)."""

import importlib
import inspect
import pkgutil

import pytest

import tessera.plans
from tests.conftest import data_root


def _jobs():
    out = []
    for info in pkgutil.iter_modules(tessera.plans.__path__):
        mod = importlib.import_module(f"tessera.plans.{info.name}")
        for name, fn in vars(mod).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != mod.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            returns = str(inspect.signature(fn).return_annotation)
            if params[:2] == ["spark", "root"] and returns.endswith("DataFrame") and not name.startswith(
                    ("train_", "fit_")):
                out.append((info.name, name))
    return sorted(out)


JOBS = _jobs()


def test_jobs_found():
    assert len(JOBS) >= 100


@pytest.mark.parametrize("module,name", JOBS)
def test_no_row_at_a_time_python(spark, module, name):
    fn = getattr(importlib.import_module(f"tessera.plans.{module}"), name)
    result = fn(spark, data_root("sf0.001"))
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan
