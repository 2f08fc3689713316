import datetime as dt
import os
import tempfile

import pytest

from pagetrail.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", shuffle_partitions=8, app_name="pagetrail-tests")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="pagetrail-tests-"))
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="pagetrail-test-")


T0 = dt.datetime(2026, 3, 2, 0, 0, 0, tzinfo=dt.timezone.utc)


def manifest(spark, ids):
    rows = [(int(i), f"html-pages/{i}.html", T0) for i in ids]
    return spark.createDataFrame(rows, "page_id long, object_key string, listed_at timestamp")


def files(spark, objects):
    """objects: dict of key -> bytes or str."""
    rows = [(k, T0, v.encode("utf-8") if isinstance(v, str) else v) for k, v in objects.items()]
    return spark.createDataFrame(rows, "object_key string, updated_at timestamp, content binary")


def graph_files(spark, adjacency):
    """Page files whose links are exactly the given adjacency lists."""
    return files(spark, {f"html-pages/{src}.html": "".join(f'<a HREF="{d}.html">x</a>\n' for d in targets)
                         for src, targets in adjacency.items()})


def kept_plans(monkeypatch, module):
    """The plans of all tables that ``module`` stores from now on."""
    plans, keep = [], module.keep

    def noted(df, job):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return keep(df, job)
    monkeypatch.setattr(module, "keep", noted)
    return plans
