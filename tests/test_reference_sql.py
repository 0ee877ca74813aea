"""Every table job that has a reference query (a ``<NAME>_SQL`` constant beside the
function ``<name>``) returns the same rows as DuckDB running that query."""

from __future__ import annotations

import importlib
import inspect

import pytest

from tests.compare import assert_same

MODULES = [
    "txsieve.plans.validation",
    "txsieve.plans.quality",
    "txsieve.plans.reporting",
    "txsieve.plans.loading",
    "txsieve.plans.analysis",
    "txsieve.plans.layers",
    "txsieve.plans.streams",
    "txsieve.plans.history",
    "txsieve.plans.tracing",
    "txsieve.plans.deliveries",
    "txsieve.plans.scoring",
]


def _pairs():
    out = []
    for name in MODULES:
        try:
            module = importlib.import_module(name)
        except ModuleNotFoundError:
            continue
        for fn_name, fn in inspect.getmembers(module, inspect.isfunction):
            sql = getattr(module, fn_name.upper() + "_SQL", None)
            if fn.__module__ == module.__name__ and not fn_name.startswith("_") and isinstance(sql, str):
                out.append(pytest.param(fn, sql, id=fn_name))
    return out


@pytest.mark.parametrize("job,sql", _pairs())
@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_job_matches_reference(spark, data_dir, job, sql, scale):
    root = f"{data_dir}/{scale}"
    assert_same(job(spark, root), sql, root)
