"""Unified menu names, revenue changes and price changes against plain Python."""

from __future__ import annotations

import re
import unicodedata
from collections import Counter, defaultdict

import pytest

from saffron.operators.changes import SPAN, price_changes, revenue_changes
from saffron.operators.cleaning import clean_transactions
from saffron.operators.naming import menu_names, with_unified_names
from saffron.sources import read_order_lines
from tests.rows import line, lines_df, money


def test_spellings_and_notes_share_a_name(spark):
    # made-up item texts; the last letters of the first two differ in Unicode form only
    texts = ["Café", "Cafe\u0301", "café ", "CAFÉ", "CAFÉ", "Café - no ice (ticket note 7)", "Café - Cold", "CAFÉ -  cold - hot (ticket note 12)",
             "Tea - hot (ticket note 1)", "tea  - hot (ticket note 1)", "(ticket note 3)", "Café (ticket note 3)", "", None]
    tx = clean_transactions(lines_df(spark, [line(item_name=t, category=None) for t in texts]))
    got = {r.spelling: (r.unified, r.lines) for r in menu_names(tx).collect()}
    assert got == {
        "Café": ("CAFÉ", 1), "Cafe\u0301": ("CAFÉ", 1), "café ": ("CAFÉ", 1), "CAFÉ": ("CAFÉ", 2), "Café - no ice (ticket note 7)": ("CAFÉ", 1),
        "Café - Cold": ("Café - Cold", 1), "CAFÉ -  cold - hot (ticket note 12)": ("Café - Cold", 1),
        "Tea - hot (ticket note 1)": ("Tea - hot (ticket note 1)", 1), "tea  - hot (ticket note 1)": ("Tea - hot (ticket note 1)", 1),
        "(ticket note 3)": ("(ticket note 3)", 1), "Café (ticket note 3)": ("Café (ticket note 3)", 1), "": ("", 1)}
    assert Counter(r.Description for r in with_unified_names(tx, menu_names(tx)).collect())["CAFÉ"] == 6


@pytest.fixture(scope="module")
def sold(spark, small):
    """Clean transactions of the small tables, and their rows with names unified in Python."""
    tx = clean_transactions(read_order_lines(spark, small))
    rows = tx.collect()

    def plain(text):
        return text and " ".join(unicodedata.normalize("NFC", text).lower().split())

    unified = {}
    for field in ("Description", "Category"):
        lines = Counter(r[field] for r in rows if r[field] is not None)
        noted = {t for t in lines if field == "Description" and re.search(r"\(ticket note [0-9]+\)$", t)}
        names = {t: plain(t) for t in lines}
        for t in noted:
            names[t] = max((plain(b) for b in lines if b not in noted and plain(t).startswith(plain(b) + " - ")), key=len, default=plain(t))
        for t in lines:
            own = [s for s in lines if names[s] == names[t] and (s not in noted or names[s] == plain(s))]
            unified[field, t] = min(own, key=lambda s: (-lines[s], s))
    return tx, [(r, unified.get(("Description", r.Description)), unified.get(("Category", r.Category))) for r in rows]


def test_effects_add_up_to_the_change_of_revenue(sold):
    tx, rows = sold
    months = defaultdict(lambda: defaultdict(lambda: [0, 0]))
    for r, item, category in rows:
        cell = months[f"{r.date:%Y-%m}"][item, category]
        cell[0] += r.Quantity or 0
        cell[1] += r.line_revenue or 0
    got = {r.month: r for r in revenue_changes(tx).collect()}
    order = sorted(months)
    assert set(got) == set(order[1:])
    for before, now in zip(order, order[1:]):
        old, new, r = months[before], months[now], got[now]
        both = [p for p in new if p in old and old[p][0] > 0 and new[p][0] > 0]
        q0, q1 = (sum(side[p][0] for p in both) for side in (old, new))
        r0 = float(sum(old[p][1] for p in both))
        price = sum(float(new[p][1]) - float(old[p][1]) / old[p][0] * new[p][0] for p in both)
        moved = sum((new[p][0] - old[p][0]) * float(old[p][1]) / old[p][0] for p in both)
        volume = (q1 - q0) * r0 / q0 if q0 else 0.0
        assert (r.price_effect, r.volume_effect, r.mix_effect) == pytest.approx((price, volume, moved - volume), abs=1e-6)
        assert r.revenue == sum(v for _, v in new.values()) and r.previous_revenue == sum(v for _, v in old.values())
        assert r.price_effect + r.volume_effect + r.mix_effect + float(r.range_effect) == pytest.approx(float(r.revenue - r.previous_revenue), abs=1e-6)


def test_price_changes_and_the_days_around_them(sold):
    tx, rows = sold
    days = sorted({r.date for r, _, _ in rows})
    prices, totals = defaultdict(lambda: defaultdict(Counter)), defaultdict(Counter)
    for r, item, category in rows:
        if item is not None and category is not None:
            if r.Price and r.Price > 0:
                prices[item, category][r.date][r.Price] += 1
            totals[item, category][r.date, "units"] += r.Quantity or 0
            totals[item, category][r.date, "profit"] += r.profit or 0
    want = {}
    for pair, by_day in prices.items():
        usual = [(d, min(seen, key=lambda p: (-seen[p], p))) for d, seen in sorted(by_day.items())]
        for (_, old), (day, new) in zip(usual, usual[1:]):
            if old != new:
                at = days.index(day)
                spans = [days[at - SPAN : at] if at >= SPAN else [], days[at : at + SPAN]]
                means = [float(sum(totals[pair][d, what] for d in span)) / SPAN if len(span) == SPAN else None for what in ("units", "profit") for span in spans]
                want[(*pair, day)] = (old, new, *means)
    got = {(r.item, r.category, r.changed_on): (r.old_price, r.new_price, r.units_before, r.units_after, r.profit_before, r.profit_after)
           for r in price_changes(tx).collect()}
    assert set(got) == set(want) and want
    for key, row in want.items():
        assert got[key][:2] == row[:2] and got[key][2:] == pytest.approx(row[2:], abs=1e-9)


def test_no_sales_no_changes(spark):
    tx = clean_transactions(lines_df(spark, []))
    assert revenue_changes(tx).collect() == price_changes(tx).collect() == menu_names(tx).collect() == []


def test_one_product_with_a_new_price(spark):
    rows = [line(quantity=2, gross_sales=money(10)), line(sale_date="01/03/2023", quantity=3, gross_sales=money(18)),
            line(sale_date="02/03/2023", item_name=None, quantity=None, gross_sales=money(4))]
    got = revenue_changes(clean_transactions(lines_df(spark, rows))).collect()
    assert [tuple(r) for r in got] == [("2023-03", money(22), money(10), 3.0, 5.0, 0.0, money(4))]
