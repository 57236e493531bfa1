import os
from collections import namedtuple
from concurrent.futures import ThreadPoolExecutor
from functools import cache

import pytest

from strandline.align.index import Index
from strandline.plans import skew
from strandline.queries import catalog
from strandline.session import create_session
from strandline.sources.tables import table
from tests import planted
from tests.models.common import Dataset, table_to_rows
from tests.sample_data import SampleGenerator

Result = namedtuple("Result", "rows output")


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.default.parallelism": "4",
        "spark.driver.memory": "8g",
    }
    return create_session("local[*]", settings | {"spark.log.level": "ERROR"})


@pytest.fixture
def salting(monkeypatch):
    """Force salted joins by disabling lookup broadcasts and treating keys with only a few rows as hot."""
    for name, value in {
        "BROADCAST_ROWS": -1,
        "ROWS_PER_SALT": 3,
        "PROBED_ONE_IN": 1,
    }.items():
        monkeypatch.setattr(skew, name, value)


@pytest.fixture(scope="session")
def sample(tmp_path_factory):
    """Small generated tables that cover edge cases."""
    path = str(tmp_path_factory.mktemp("sample"))
    SampleGenerator(1).write(path)
    return Dataset(path)


@pytest.fixture(scope="session")
def service():
    """The service's tables at scale factor 0.01."""
    return Dataset(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def load(spark, sample):
    return lambda name: table(spark, sample.path, name)


@pytest.fixture(scope="session")
def index_path(load, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("index"))
    Index.of_reference(
        load("ref_contigs"), load("ref_tiles"), load("alt_placements"), path
    )
    return path


@pytest.fixture(scope="session")
def index(spark, index_path):
    return Index.load(spark, index_path)


@pytest.fixture(scope="session")
def planted_index(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("planted") / "an index")
    return Index.of_reference(
        *planted.create_reference_tables(spark, planted.GENOME), None, path
    )


@pytest.fixture(scope="session")
def run(request, spark, sample, tmp_path_factory):
    """Run a query, on the sample tables by default, and cache its result for the session.

    Query planning dominates on small data, so queries used by the selected tests are submitted to a thread pool up front.
    """
    with ThreadPoolExecutor(5) as pool:

        @cache
        def submit_query(name, data):
            query = catalog.all_queries()[name]
            output = tmp_path_factory.mktemp(name)
            arguments = [
                spark,
                data.path,
                *([str(output)] if catalog.writes_files(query) else []),
            ]
            return pool.submit(
                lambda: Result(table_to_rows(query(*arguments).toArrow()), output)
            )

        for item in request.session.items:
            if hasattr(item, "callspec") and "query" in item.callspec.params:
                submit_query(item.callspec.params["query"], sample)
        yield lambda name, data=sample: submit_query(name, data).result()
        pool.shutdown(cancel_futures=True)
