"""Reports without an exact SQL statement: approximate counts against exact ones, the country
predictor on held-out titles, and the demand forecast on held-out days."""

from __future__ import annotations

import dataclasses
import datetime as dt
import math
import os

import pytest

from tests.compare import duckdb_rows
from tests.conftest import data_root
from tidewell.jobs import restaurant as r_jobs
from tidewell.jobs import titles as t_jobs
from tidewell.plans import restaurant as r_plan
from tidewell.plans.restaurant import forecast
from tidewell.plans.titles import predict


def _close(approx: int, exact: int) -> bool:
    return abs(approx - exact) <= 1 if exact < 20 else abs(approx - exact) <= 0.05 * exact


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_approx_distinct_orders_per_day(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    _, exact = duckdb_rows(data_dir, "SELECT order_date, count(DISTINCT order_id) FROM order_details GROUP BY 1")
    got = {r.order_date: r.approx_orders for r in r_jobs.approx_distinct_orders_per_day(spark, data_dir).collect()}
    assert set(got) == {d for d, _ in exact}
    assert all(_close(got[d], n) for d, n in exact)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_approx_distinct_directors_per_country(spark, request, folder):
    from tidewell.plans import reference_sql
    data_dir = request.getfixturevalue(folder)
    imputed = reference_sql("titles", "title_countries_imputed").strip().rsplit("SELECT * FROM imputed", 1)[0]
    sql = imputed.split("\n", 1)[1] + """, named AS (SELECT * FROM directors WHERE lower(rtrim(director)) <> '')
    SELECT min(c.country), count(DISTINCT lower(rtrim(n.director))) FROM imputed c JOIN named n USING (show_id)
    GROUP BY lower(rtrim(c.country))"""
    _, exact = duckdb_rows(data_dir, sql)
    got = {r.country: r.approx_directors for r in t_jobs.approx_distinct_directors_per_country(spark, data_dir).collect()}
    assert set(got) == {c for c, _ in exact}
    assert all(_close(got[c], n) for c, n in exact)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_approx_order_spend_quantiles_rank_error(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    _, spends = duckdb_rows(data_dir, """
        WITH lines AS (SELECT DISTINCT * FROM order_details)
        SELECT date_trunc('month', min(l.order_date))::DATE, sum(m.price)
        FROM lines l LEFT JOIN menu_items m ON l.item_id = m.menu_item_id
        GROUP BY l.order_id HAVING sum(m.price) IS NOT NULL""")
    by_month = {}
    for month, spend in spends:
        by_month.setdefault(month, []).append(float(spend))
    got = r_jobs.approx_order_spend_quantiles(spark, data_dir).collect()
    assert {r.month for r in got} == set(by_month)
    for r in got:
        values = sorted(by_month[r.month])
        n = len(values)
        for q, v in ((0.5, float(r.median_spend)), (0.9, float(r.p90_spend))):
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1


def test_country_predictor_held_out(spark, sf001):
    titles = spark.read.parquet(os.path.join(sf001, "titles.parquet")).distinct()
    score = predict.evaluate_country_predictor(titles).collect()[0]
    assert score.test_titles > 100
    assert score.top1_hit_rate >= score.baseline_hit_rate - 0.02
    out = t_jobs.title_country_predictor(spark, sf001)
    missing = titles.where("country IS NULL").select("show_id").distinct().count()
    assert out.select("show_id").distinct().count() == missing
    assert out.where("rank = 1").count() == missing
    assert out.where("probability < 0 OR probability > 1").count() == 0


def test_demand_forecast_backtest_and_shape(spark, sf001):
    out = r_jobs.daily_demand_forecast(spark, sf001, horizon=7)
    categories = out.select("category").distinct().count()
    assert out.count() == 7 * categories
    assert out.where("forecast_items < 0 OR weeks_used <> 4").count() == 0
    lines = r_plan.order_lines(spark.read.parquet(os.path.join(sf001, "order_details.parquet")),
                               spark.read.parquet(os.path.join(sf001, "menu_items.parquet")))
    score = forecast.demand_forecast_backtest(lines).collect()[0]
    assert score.held_out_days == 7 * categories
    assert score.seasonal_mae <= score.last_day_mae * 1.25


def test_top_countries_match_plain_naive_bayes(spark):
    # Small made-up titles; three countries, so every rank of k=3 is filled.
    rows = [("a", "France", ["word=wine", "word=paris"]), ("b", "France", ["word=wine"]),
            ("c", "Japan", ["word=tokyo", "word=sushi"]), ("d", "Japan", ["word=sushi"]),
            ("e", "Brazil", ["word=samba"]), ("f", "Brazil,Japan", ["word=samba", "word=sushi"])]
    train = predict.training_rows(spark.createDataFrame(rows, "show_id string, country string, tokens array<string>"))
    titles = {"x": ["word=wine"], "y": ["word=sushi", "word=samba"], "z": [], "w": ["word=unseen", "word=wine", "word=wine"]}
    query = spark.createDataFrame(list(titles.items()), "show_id string, tokens array<string>")
    labelled = [(c.lower(), t) for _, countries, t in rows for c in countries.split(",")]
    known = {w for _, t in labelled for w in t}
    for smoothing in (0.01, 1.0):
        model = dataclasses.replace(predict.count_tokens(train), smoothing=smoothing)
        got = {(r.show_id, r.rank): (r.country, r.probability) for r in predict.top_countries(model, query, 3).collect()}
        assert len(got) == 3 * len(titles)
        for show_id, tokens in titles.items():
            score = {}
            for country in ("brazil", "france", "japan"):
                words = [w for c, t in labelled if c == country for w in t]
                score[country] = sum(c == country for c, _ in labelled) * math.prod(
                    (words.count(w) + smoothing) / (len(words) + smoothing * len(known)) for w in tokens if w in known)
            order = sorted(score, key=lambda c: (-round(score[c], 12), c))
            for rank, country in enumerate(order, start=1):
                assert got[show_id, rank][0] == country
                assert abs(got[show_id, rank][1] - score[country] / sum(score.values())) < 1e-9


def test_common_words_are_not_joined_to_their_counts(spark, monkeypatch):
    # Made-up titles: one word is in all of them, every name in one or two.
    rows = [(f"s{i}", ("France", "Japan", "Brazil,Japan")[i % 3], ["word=the", "word=the", f"cast={i % 20}"]) for i in range(30)]
    titles = spark.createDataFrame(rows, "show_id string, country string, tokens array<string>")
    found = []
    for common_counts, common in ((0, []), (10, ["word=the"]), (100_000, None)):
        monkeypatch.setattr(predict, "COMMON_COUNTS", common_counts)
        model = predict.count_tokens(predict.training_rows(titles))
        assert common is None or model.common == common
        assert model.rare.count() + len(model.common) == model.vocabulary == 21
        found.append([(r.show_id, r.rank, r.country, round(r.probability, 9))
                      for r in predict.top_countries(model, titles, 2).orderBy("show_id", "rank").collect()])
    assert len(found[0]) == 60 and found[0] == found[1] == found[2]


def test_country_predictor_learns_where_people_work(spark):
    titles = spark.read.parquet(os.path.join(data_root(), "sf0.1", "titles_regional.parquet")).distinct()
    score = predict.evaluate_country_predictor(titles).first()
    assert score.top1_hit_rate > 0.8 > score.baseline_hit_rate + 0.5


def test_demand_forecast_of_made_up_orders(spark):
    # A weekly pattern for one cuisine, one that ended early, and one that is ten days old.
    start = dt.date(2024, 1, 1)
    days = [start + dt.timedelta(n) for n in range(56)]
    rows = [("weekly", d) for d in days for _ in range(2 + 10 * (d.weekday() >= 5))]
    rows += [("ended", days[0])] + [("new", d) for d in days[-10:]]
    lines = spark.createDataFrame([(c, d, 1) for c, d in rows], "category string, order_date date, item_id long")
    found = {(r.category, r.forecast_date): r.forecast_items for r in forecast.daily_demand_forecast(lines).collect()}
    ahead = [days[-1] + dt.timedelta(n) for n in range(1, 8)]
    assert found == {(c, d): v for d in ahead for c, v in (("weekly", 2 + 10 * (d.weekday() >= 5)), ("ended", 0), ("new", 1))}
    score = forecast.demand_forecast_backtest(lines.where("category = 'weekly'")).first()
    assert score.seasonal_mae < score.last_day_mae


def test_demand_reports_never_sort_order_lines(spark, sf001, monkeypatch):
    plans = []
    stored = forecast.stored

    def noted(df, *name):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return stored(df, *name)

    monkeypatch.setattr(forecast, "stored", noted)
    monkeypatch.setattr(r_plan, "LINES_PER_TASK", 10_000)
    r_jobs.daily_demand_forecast(spark, sf001)
    plans.append(r_jobs.hourly_category_demand(spark, sf001)._jdf.queryExecution().executedPlan().toString())
    assert len(plans) == 2
    for plan in plans:
        of_lines = plan[plan.index("HashAggregate"):]  # from the sums per spelling down to the scan
        assert "Sort" not in of_lines and "ShuffledHashJoin" in of_lines and "REPARTITION_BY_NUM" in of_lines


def test_country_predictor_without_labelled_titles(spark, sf0001):
    titles = spark.read.parquet(os.path.join(sf0001, "titles.parquet"))
    assert t_jobs.predict.title_country_predictor(titles.where("country IS NULL")).count() == 0
