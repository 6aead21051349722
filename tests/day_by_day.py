"""A plain-Python, day-by-day model of the end-of-day chain, for comparison.

It walks each position and account through the trading calendar with the
recurrences themselves (Q[t] = Q[t-1] * s + q, cash[t] = cash[t-1] + ...),
rather than the closed-form window expressions the engine uses.  Only for
small tables.
"""

from __future__ import annotations

import bisect
import collections
import math

import pandas as pd


def resolve_prices(archive: pd.DataFrame, pins: pd.DataFrame) -> pd.DataFrame:
    a = archive.dropna(subset=["tradeday", "ticker", "modified"])
    newest = a.groupby(["tradeday", "ticker"])["modified"].transform("max")
    latest = a[a["modified"] == newest]
    parts = [latest]
    for rule in pins.itertuples():
        t = parts[0]
        parts[0] = t[~((t["ticker"] == rule.ticker) & (t["tradeday"] <= rule.through_day))]
        mask = ((archive["ticker"] == rule.ticker) & (archive["modified"] >= rule.modified_from)
                & (archive["modified"] <= rule.modified_to))
        parts.append(archive[mask])
    out = pd.concat(parts, ignore_index=True)
    return out.drop(columns=["modified"])


def _side(action):
    if action is None or (isinstance(action, float) and math.isnan(action)):
        return None
    s = str(action).strip().upper()
    return s if s in ("BUY", "SELL") else None


def valid_trades(trades: pd.DataFrame) -> pd.DataFrame:
    side = trades["action"].map(_side)
    ok = (side.notna() & trades["price"].notna() & trades["quantity"].notna()
          & (trades["quantity"] > 0) & (trades["price"] >= 0))
    out = trades[ok].copy()
    out["side"] = side[ok]
    return out


def run(archive, pins, trades, flows):
    """Return dict of frames: prices, ledger, pnl, holdings, cash, nav, attr, attr_booked."""
    prices = resolve_prices(archive, pins)
    cal = sorted(prices["tradeday"].dropna().unique())
    last = cal[-1]

    def book(day):
        if day > last:
            return None
        return cal[bisect.bisect_left(cal, day)]

    per_day = {}
    for r in prices.itertuples():
        s = 1.0 if pd.isna(r.split) else r.split
        d = 0.0 if pd.isna(r.dividend) else r.dividend
        c = None if pd.isna(r.close) else r.close
        per_day[(r.ticker, r.tradeday)] = (s, d, c)

    # ticker marks: F over price days, close carried forward and split-adjusted
    marks = {}
    by_ticker = collections.defaultdict(list)
    for (t, day) in per_day:
        by_ticker[t].append(day)
    for t, days in by_ticker.items():
        start = cal.index(min(days))
        f, close_u, f_u = 1.0, None, None
        for day in cal[start:]:
            if (t, day) in per_day:
                s, d, c = per_day[(t, day)]
                f *= s
                if c is not None:
                    close_u, f_u = c, f
            marks[(t, day)] = None if close_u is None else close_u * f_u / f

    vt = valid_trades(trades)
    vt = vt.assign(booked=vt["tradeday"].map(book)).dropna(subset=["booked"])
    net = collections.defaultdict(lambda: [0.0, 0.0, 0])
    for r in vt.itertuples():
        q = r.quantity if r.side == "BUY" else -r.quantity
        e = net[(r.account, r.ticker, r.booked)]
        e[0] += q
        e[1] += q * r.price
        e[2] += 1
    starts = {}
    for (acc, t, day) in net:
        starts[(acc, t)] = min(day, starts.get((acc, t), day))

    ledger = []
    for (acc, t), first in starts.items():
        qty, mv, cum_cost = 0.0, 0.0, 0.0
        for day in cal[cal.index(first):]:
            s, d, _ = per_day.get((t, day), (1.0, 0.0, None))
            q, c, n = net.get((acc, t, day), (0.0, 0.0, 0))
            prev_q, prev_mv = qty, mv
            qty = prev_q * s + q
            if abs(qty) < 1e-9:  # float dust left by a full exit counts as zero shares
                qty = 0.0
            cum_cost += c
            mark = marks.get((t, day))
            mv = qty * mark if mark is not None else cum_cost
            div = prev_q * s * d
            ledger.append(dict(account=acc, ticker=t, tradeday=day, quantity=qty,
                               market_value=mv, cost=c, dividend_cash=div, prev_quantity=prev_q,
                               prev_market_value=prev_mv, n_trades=n, mark=mark,
                               pnl=mv - prev_mv - c + div))
    led = pd.DataFrame(ledger)
    keep = (led["prev_quantity"].abs() >= 1e-6) | (led["prev_market_value"] != 0) | (led["n_trades"] > 0)
    pnl = led[keep][["tradeday", "account", "ticker", "pnl"]].copy()
    pnl["pnl"] = pnl["pnl"].round(6) + 0.0
    holdings = led[led["quantity"].abs() >= 1e-6]

    fl = flows.assign(booked=flows["tradeday"].map(book)).dropna(subset=["booked"])
    booked_flow = fl.groupby(["account", "booked"])["amount"].sum(min_count=0).to_dict()
    acc_start = {}
    for (acc, _t), day in starts.items():
        acc_start[acc] = min(day, acc_start.get(acc, day))
    for (acc, day) in booked_flow:
        acc_start[acc] = min(day, acc_start.get(acc, day))
    led_acc = led.groupby(["account", "tradeday"])[["dividend_cash", "cost"]].sum()
    cash_rows = []
    for acc, first in acc_start.items():
        cash = 0.0
        for day in cal[cal.index(first):]:
            flow = booked_flow.get((acc, day), 0.0)
            if (acc, day) in led_acc.index:
                div, cost = led_acc.loc[(acc, day)]
            else:
                div, cost = 0.0, 0.0
            cash += flow + div - cost
            cash_rows.append(dict(account=acc, tradeday=day, flow=flow, cash=cash))
    cash_df = pd.DataFrame(cash_rows)

    funded = set(flows["account"].dropna())
    eq = holdings[holdings["account"].isin(funded)]
    nav = pd.concat([
        pd.DataFrame(dict(tradeday=eq["tradeday"], account=eq["account"], type="equity",
                          ticker=eq["ticker"], nav=eq["market_value"])),
        pd.DataFrame(dict(tradeday=cash_df["tradeday"], account=cash_df["account"], type="cash",
                          ticker=None, nav=cash_df["cash"]))[cash_df["account"].isin(funded)],
    ], ignore_index=True)
    acct = nav.groupby(["account", "tradeday"])["nav"].sum().reset_index().sort_values(
        ["account", "tradeday"])
    acct["prev_nav"] = acct.groupby("account")["nav"].shift(1).fillna(0.0)
    prev = acct.set_index(["account", "tradeday"])["prev_nav"].to_dict()
    raw_flow = flows.dropna(subset=["amount"]).groupby(["account", "tradeday"])["amount"].sum().to_dict()

    def attr_of(amounts):
        out = []
        for r in pnl[pnl["account"].isin(funded)].itertuples():
            p = prev.get((r.account, r.tradeday))
            a = amounts.get((r.account, r.tradeday), 0.0)
            denom = None if p is None else p + a
            out.append(dict(tradeday=r.tradeday, account=r.account, ticker=r.ticker,
                            attr=None if not denom else r.pnl / denom))
        return pd.DataFrame(out)

    return dict(prices=prices, ledger=led, pnl=pnl, holdings=holdings, cash=cash_df, nav=nav,
                account_nav=acct, attr=attr_of(raw_flow), attr_booked=attr_of(booked_flow))
