"""Check that each analysis with an equivalent query in a ``*_sql`` module returns the same rows."""

import importlib
import importlib.util
from concurrent.futures import ThreadPoolExecutor

import pytest

from haulbook.cli import get_analyses
from tests.support import assert_matches_sql


def discover_sql_equivalents():
    equivalents = {}
    for name, analysis in get_analyses().items():
        sql_module_name = f"{analysis.__module__}_sql"
        if importlib.util.find_spec(sql_module_name):
            if query := getattr(
                importlib.import_module(sql_module_name), name.upper(), None
            ):
                equivalents[name] = analysis, query
    return equivalents


SQL_EQUIVALENTS = discover_sql_equivalents()
END_TO_END_ANALYSES = [
    name
    for name, (analysis, _) in SQL_EQUIVALENTS.items()
    if ".stages." not in analysis.__module__
]
CASES = [
    *[("dirty", name) for name in SQL_EQUIVALENTS],
    *[
        (dataset, name)
        for dataset in ("sample", "empty")
        for name in END_TO_END_ANALYSES
    ],
]


@pytest.fixture(scope="module")
def comparisons(request, spark, data_root, dirty_dir, empty_dir):
    """Run the selected cases concurrently, since a single case would leave most cores idle."""
    data_dirs = {"dirty": dirty_dir, "sample": data_root / "sf0.01", "empty": empty_dir}

    def compare(tables, name):
        analysis, query = SQL_EQUIVALENTS[name]
        return assert_matches_sql(
            analysis(spark, data_dirs[tables]), data_dirs[tables], query
        )

    selected = [item for item in request.session.items if item.module is request.module]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {item.name: pool.submit(compare, **item.callspec.params) for item in selected}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("tables", "name"), CASES)
def test_analysis_matches_sql_equivalent(request, comparisons, tables, name):
    row_count = comparisons[request.node.name].result()
    assert row_count > 0 or tables == "empty", f"{name} was compared on no rows"
