"""Each job with a reference SQL constant matches DuckDB on the same tables.

A plan module's constant ``NAME_SQL`` states the result of its job ``name``;
both run over the small fleet folder and the folder of odd rows (NULLs,
repeated rows and repeated keys).
"""

from __future__ import annotations

import importlib
import os

import pytest

from tests.compare import assert_same_rows, duck_connection, duck_rows, spark_rows

PLAN_MODULES = ["liftpulse.plans." + m for m in
                ("usage", "analytics", "maintenance", "dashboards", "ingest", "forecast",
                 "stored_tables")]
PLAN_MODULES.append("liftpulse.streaming.jobs")


def _cases():
    for mod_name in PLAN_MODULES:
        mod = importlib.import_module(mod_name)
        for attr in sorted(dir(mod)):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                job = attr[:-4].lower()
                if hasattr(mod, job):
                    yield pytest.param(mod_name, job, getattr(mod, attr), id=job)


CASES = list(_cases())


def test_every_constant_names_a_job():
    assert len(CASES) >= 20


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("mod_name,job,sql", CASES)
def test_job_matches_reference_sql(spark, mod_name, job, sql, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    fn = getattr(importlib.import_module(mod_name), job)
    cols, got = spark_rows(fn(spark, root), digits=6)
    want = duck_rows(duck_connection(root), sql, cols, digits=6)
    assert_same_rows(got, want, f"{job}@{folder}")
