"""Every query that has a plain SQL statement must return exactly its rows."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from ridgecast import queries
from tests.rough_tables import write_dirty_tables
from tests.support import assert_same_rows, run_reference_sql


def get_queries_with_reference_sql():
    scripts = {script.stem for script in Path(queries.__file__).parent.glob("*/*.sql")}
    return [
        query for name, query in queries.get_query_registry().items() if name in scripts
    ]


@pytest.fixture(scope="module")
def outcomes(request, spark, data_dir, tmp_path_factory):
    """Both results of each selected query. They run side by side, as one alone leaves most cores idle."""
    folder = write_dirty_tables(data_dir, tmp_path_factory.mktemp("rough"))
    selected = [
        item.callspec.params["query"]
        for item in request.session.items
        if item.module is request.module
    ]

    def both(query):
        return query(spark, folder).toArrow(), run_reference_sql(query.__name__, folder)

    with ThreadPoolExecutor(4) as pool:
        yield {query: pool.submit(both, query) for query in selected}


@pytest.mark.parametrize("query", get_queries_with_reference_sql())
def test_query_matches_its_sql(outcomes, query):
    actual, expected = outcomes[query].result()
    assert len(expected) > 0
    assert_same_rows(actual, expected)
