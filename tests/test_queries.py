"""Compare named queries with their reference SQL, and approximate queries with exact results."""

import inspect
from bisect import bisect_left, bisect_right
from concurrent.futures import ThreadPoolExecutor
from itertools import product
from operator import itemgetter

import pytest

from chatgauge.plans import chat, chat_sql, live, live_sql, reports, reports_sql
from chatgauge.plans.catalog import named_queries, sql_for
from tests.compare import assert_matches_sql, run_sql, sorted_rows

QUERIES = named_queries()
EXACT_QUERIES = [name for name in QUERIES if sql_for(name)]
REPLAYED_QUERIES = [
    name
    for name in EXACT_QUERIES
    if "deliveries" in inspect.signature(QUERIES[name]).parameters
]
CASES = [*product(EXACT_QUERIES, ["sample", "awkward"]), *product(QUERIES, ["empty"])]


def check(spark, name: str, kind: str, folder: str) -> None:
    # Replay the edge-case dataset in more batches than usual; results must not depend on batching.
    options = (
        {"deliveries": 5} if kind == "awkward" and name in REPLAYED_QUERIES else {}
    )
    result_df = QUERIES[name](spark, folder, **options)
    if name in EXACT_QUERIES:
        assert (
            assert_matches_sql(result_df, sql_for(name), folder) > 0 or kind == "empty"
        )
    elif name == "live_board_refresh":
        assert {(row.panel, row.staleness_s) for row in result_df.collect()} == {
            ("selection", None)
        }
    else:
        assert result_df.collect() == []


@pytest.fixture(scope="module")
def checks(request, spark):
    """Run the selected cases concurrently, since a single small query leaves most cores idle."""
    tests = request.session.items
    selected_params = [
        test.callspec.params for test in tests if "checks" in test.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        (name, kind): pool.submit(
            check, spark, name, kind, str(request.getfixturevalue(kind))
        )
        for name, kind in map(itemgetter("name", "kind"), selected_params)
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("name", "kind"), CASES)
def test_query_matches_reference_sql(checks, name, kind):
    checks[name, kind].result()


@pytest.mark.parametrize(
    ("query", "exact_sql"),
    [
        (live.live_chatters_stream, live_sql.EXACT_LIVE_CHATTERS),
        (chat.reach_estimates, chat_sql.EXACT_REACH),
    ],
    ids=["live", "stored"],
)
def test_chatter_estimates_are_within_five_percent(spark, capture, query, exact_sql):
    estimated_rows = sorted_rows(query(spark, capture).toArrow())
    exact_rows = sorted_rows(run_sql(exact_sql, capture))
    assert exact_rows
    assert [row[:-1] for row in estimated_rows] == [row[:-1] for row in exact_rows]
    for (*_, estimate), (*_, exact_count) in zip(estimated_rows, exact_rows):
        assert abs(estimate - exact_count) <= max(2, 0.05 * exact_count)


def test_engagement_percentiles_are_within_rank_error_tolerance(spark, capture):
    by_game = run_sql(reports_sql.ENGAGEMENT_BY_GAME_SQL, capture).to_pydict()
    engagements = dict(zip(by_game["game"], by_game["engagements"]))
    rows = reports.engagement_percentiles(spark, capture).collect()
    assert {row.game: row.points for row in rows} == {
        game: len(v) for game, v in engagements.items()
    }
    for game, num_points, *estimates in rows:
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank = bisect_left(engagements[game], estimate) + 1
            ranks = range(min_rank, bisect_right(engagements[game], estimate) + 1)
            assert (
                min(abs(rank - quantile * num_points) for rank in ranks)
                <= 0.005 * num_points + 1
            )
