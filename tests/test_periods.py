"""Returns charged to sales, country periods and rolling counts, against slow versions of them."""

import random
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tests.golden import golden_lines
from tillroll import jobs
from tillroll.operators import active, cube, history, net
from tillroll.operators.cleaning import clean_transactions


def slow_net(rows):
    """{line: (returned units, net amount)} by settling one return after another."""
    sales = {r[0]: r[4] for r in rows if r[7] is not None and r[4] > 0 and r[6] > 0}
    left = dict(sales)
    by_id = {r[0]: r for r in rows}
    returns = [r for r in rows if r[1].startswith("C") and r[4] < 0 and None not in (r[2], r[7])]
    for r in sorted(returns, key=lambda r: (r[5], r[0])):
        units = -r[4]
        fitting = [s for s in sales if by_id[s][2] == r[2] and by_id[s][7] == r[7] and by_id[s][5] <= r[5]]
        for s in sorted(fitting, key=lambda s: (by_id[s][5], s), reverse=True):
            taken = min(units, left[s])
            left[s], units = left[s] - taken, units - taken
    cents = lambda i: (left[i] * Decimal(str(by_id[i][6]))).quantize(Decimal("0.01"), ROUND_HALF_UP)
    return {i: (sales[i] - left[i], cents(i)) for i in sales}


@pytest.mark.parametrize("seed", range(3))
def test_returns_are_charged_to_the_latest_sales(spark, seed):
    rng = random.Random(seed)
    rows = []
    for i in range(400):
        back = rng.random() < 0.4
        rows.append((i, ("C" if back else "") + str(i), rng.choice(["A", "a", "B", None]), "x",
                     -rng.randrange(1, 9) if back else rng.randrange(0, 9), f"2010-01-{rng.randrange(1, 29):02d} 10:00:00",
                     rng.choice([0.0, 1.005, 2.5]), rng.choice([1, 1, 1, 2, None]), "France"))
    found = {r.line_id: (r.returned_units, r.net_amount) for r in net.net_sales(golden_lines(spark, rows, resend=[3, 5])).collect()}
    assert found == slow_net(rows) and any(units for units, _ in found.values())


@pytest.mark.parametrize("lake", ["sf0.001", "odd"])
def test_every_dated_sale_finds_one_version(spark, lake):
    folder = f"{data_dir()}/{lake}"
    fact = jobs.fact_orders(spark, folder)
    versions = jobs.customer_history(spark, folder)
    found = history.with_version(fact, versions)
    assert found.count() == fact.count() == found.select("order_line_id").distinct().count()
    assert found.where("invoice_datetime is not null and valid_from is null").count() == 0
    told = versions.agg(F.sum("lines"), F.sum("revenue")).first()
    assert tuple(told) == tuple(fact.where("invoice_datetime is not null").agg(F.count("*"), F.sum("total_amount")).first())


@pytest.mark.parametrize("months", [1, 12])
def test_rolling_counts_are_close_and_summaries_add_up(spark, months):
    raw = spark.read.parquet(f"{data_dir()}/sf0.01/invoice_lines.parquet")
    early = F.col("loaded_at") < F.lit("2010-11-01").cast("timestamp")
    parts = active.monthly_summaries(raw.where(early)).union(active.monthly_summaries(raw.where(~early)))
    found = {(r.year * 12 + r.month - 1, r.country_name): (r.customers, r.orders)
             for r in active.rolling_active(parts, months).collect()}
    members = defaultdict(lambda: (set(), set()))
    lines = clean_transactions(raw).where("invoice_datetime is not null").select(
        (F.year("invoice_datetime") * 12 + F.month("invoice_datetime") - 1).alias("m"), "country", "customer_id", "invoice_no")
    rows = lines.distinct().collect()
    last = max(r.m for r in rows)
    for r in rows:
        for end in range(r.m, min(r.m + months, last + 1)):
            for country in {r.country, None}:
                members[end, country][0].add(r.customer_id)
                members[end, country][1].update([r.invoice_no] if r.invoice_no else [])
    assert set(found) == set(members)
    for key, exact in members.items():
        assert all(abs(got - len(s)) <= 0.05 * len(s) for got, s in zip(found[key], exact)), key


def few_lines(spark):
    rows = [(i, f"{i // 3}", "AB"[i % 2], "x", 1 + i % 4, f"2010-0{1 + i % 3}-05 10:00:00", 2.5, i % 5, ["France", "Spain"][i % 4 // 2])
            for i in range(60)]
    return golden_lines(spark, rows)


def test_no_later_frame_is_computed_anew_for_every_line(spark):
    assert "unboundedfollowing" not in net.net_sales(few_lines(spark))._jdf.queryExecution().analyzed().toString().lower()


def test_cube_counts_each_value_once_without_a_common_task(spark):
    raw = few_lines(spark)
    found = cube.sales_cube(raw)
    assert "count(distinct" not in found._jdf.queryExecution().analyzed().toString().lower()
    total = found.where("not by_month and not by_country and not by_product").first()
    assert (total.lines, total.orders, total.customers) == (60, 20, 5)
    by_month = {r.month: (r.orders, r.customers) for r in found.where("by_month and not by_country and not by_product").collect()}
    assert by_month == {201001: (20, 5), 201002: (20, 5), 201003: (20, 5)}
