"""Tests for shortest conversion paths against breadth-first search, on synthetic graphs and quotes."""

from __future__ import annotations

import math
import random
from decimal import Decimal
from itertools import pairwise

from closebook.operators.paths import find_paths_to
from tests.compare import assert_rows_equal
from tests.made_up import create_df, march, make_records


def first_shortest_path(edges, source, target):
    paths, visited = [[source]], set()
    while paths and not any(path[-1] == target for path in paths):
        visited |= {path[-1] for path in paths}
        paths = [
            [*path, dst]
            for path in paths
            for src, dst in edges
            if src == path[-1] and dst not in visited
        ]
    return min((path for path in paths if path[-1] == target), default=None)


def test_paths_match_breadth_first_search_from_every_node(spark):
    rng = random.Random(0)
    nodes = ["G", "a", "B", "é", "AB", "A", "Z", "b", "C", "D", "E", "F"]
    graphs = [
        {
            (rng.choice(nodes), rng.choice(nodes)): rng.uniform(0.5, 2)
            for _ in range(size)
        }
        for size in range(40)
    ]
    graphs.append(dict.fromkeys(pairwise(reversed(nodes)), 2.0))
    expected = [
        (graph_id, node, path, math.prod(edges[edge] for edge in pairwise(path)))
        for graph_id, edges in enumerate(graphs)
        for node in nodes[1:]
        if (path := first_shortest_path(edges, node, "G"))
    ]
    rows = [
        (n, *edge, factor)
        for n, edges in enumerate(graphs)
        for edge, factor in edges.items()
    ]
    edges_df = create_df(
        spark, "graph int, node string, neighbour string, factor double", *rows
    )
    assert_rows_equal(find_paths_to(edges_df, ["graph"], "G"), expected)


def test_cross_rate_valuation_matches_expected_values(report):
    pairs = [
        "btc/USD",
        "USD/EUR",
        "ETH/BTC",
        "ETH/EUR",
        "BTC/ETH",
        "NEW/ETH",
        "FAR/OFF",
        "SOL/USD",
    ]
    listings = [
        (n, pair, "V", *pair.split("/"), "SPOT") for n, pair in enumerate(pairs)
    ]
    listings.append((20, "btc/USD", "W", "BTC", "usd", "SPOT"))
    listings.append((21, "SOL/USD", "V", "SOL", "USD", "SWAP"))
    listing_columns = "id symbol endpoint symbol_root currency_quote instrument_type"
    close_prices = [*zip(pairs, [90.0, 0.5, 0.1, 4.0, 20.0, 3.0, 1.0, 7.0], "VVVVVVVV")]
    close_prices += [("btc/USD", 110.0, "W"), ("btc/USD", 0.0, "W")]
    marks = make_records(
        "symbol price endpoint",
        *close_prices,
        mark_date=march(1),
        source="venue",
        mark_id=0,
    )
    balances = make_records(
        "date_utc currency balance",
        *(
            (march(1), currency, Decimal(2))
            for currency in ("NEW", "NEW", "FAR", "USD")
        ),
        (march(2), "NEW", Decimal(1)),
        account="A",
        seconds_from_00utc=0,
    )
    valuation_df = report(
        "cross_rate_valuation",
        instruments=make_records(listing_columns, *listings),
        daily_marks=marks,
        eod_balances=balances,
        account_config=[{"account": "A", "asset_label": "A"}],
    )
    assert_rows_equal(
        valuation_df,
        [
            (march(1), "BTC", ["BTC", "USD"], 100.0, None, None),
            (march(1), "EUR", ["EUR", "USD"], 2.0, None, None),
            (march(1), "ETH", ["ETH", "BTC", "USD"], 10.0, None, None),
            (march(1), "NEW", ["NEW", "ETH", "BTC", "USD"], 30.0, Decimal(4), 120.0),
            (march(1), "FAR", None, None, Decimal(2), None),
            (march(2), "NEW", None, None, Decimal(1), None),
        ],
    )
