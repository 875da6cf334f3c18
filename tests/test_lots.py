"""Test realized P&L on skewed synthetic data, where most trades fall within one hour."""

from __future__ import annotations

import random
from collections import deque

from closebook.plans.trading.lots import realized_pnl
from tests.compare import assert_rows_equal
from tests.made_up import at, march, make_records, table

COLUMNS = "tid trade_date fill_time side last_fill_quantity last_fill_price"


def replay_fifo_trades(trades: list[tuple]) -> list[tuple]:
    """Compute daily closed quantity, realized P&L, position and cost from a FIFO contract queue."""
    open_lots, daily_totals = deque(), {}
    for _, day, _, side, quantity, price in trades:
        sign, (closed_quantity, pnl, *_) = -1 if side == "S" else 1, daily_totals.get(
            day, (0.0, 0.0)
        )
        for _ in range(quantity):
            if open_lots and open_lots[0][0] != sign:
                closed_quantity = closed_quantity + 1
                pnl = pnl + sign * (open_lots.popleft()[1] - price)
            else:
                open_lots.append((sign, price))
        position = sum(lot_sign for lot_sign, _ in open_lots)
        cost = sum(lot_sign * lot_price for lot_sign, lot_price in open_lots)
        daily_totals[day] = closed_quantity, pnl, float(position), float(cost)
    return [(day, *totals) for day, totals in daily_totals.items()]


def test_closes_lots_in_fifo_order_when_one_timestamp_spans_partitions(
    spark, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng, trades = random.Random(5), []
    for tid, day in enumerate([4] * 20 + [5] * 400 + [6] * 20):
        trade = rng.choice("BS"), rng.randint(1, 9), rng.randint(360, 440) / 4
        trades.append((tid, march(day), at(day, "09:30"), *trade))
    common_fields = {"market": "futures", "account": "A", "symbol": "X", "feed": "live"}
    fills = table(
        spark, "fills", *make_records(COLUMNS, *reversed(trades), **common_fields)
    )
    assert_rows_equal(
        realized_pnl(fills).drop("market", "account", "symbol"),
        replay_fifo_trades(trades),
    )
