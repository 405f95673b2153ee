"""Approximate reports checked against exact answers computed here."""

from __future__ import annotations

import duckdb

from conftest import sf_dir
from martforge.plans.charges import approx_patients_per_code_month, charge_lag_quantiles


def test_approx_patients_within_ten_percent(spark):
    folder = sf_dir("sf0.01")
    got = {(r["prs_id"], r["month"]): (r["charges"], r["approx_patients"])
           for r in approx_patients_per_code_month(spark, folder).collect()}
    exact = duckdb.sql(f"""
        SELECT prs_id, date_trunc('month', proc_ts)::DATE AS month, count(*) AS n, count(DISTINCT pat_id) AS p
        FROM read_parquet('{folder}/charge.parquet') WHERE proc_ts IS NOT NULL GROUP BY ALL""").fetchall()
    assert len(got) == len(exact)
    for prs_id, month, n, p in exact:
        charges, approx = got[(prs_id, month)]
        assert charges == n
        assert abs(approx - p) <= 0.10 * p
        assert (approx == 0) == (p == 0)


def test_lag_quantiles_are_ranks_within_tolerance(spark):
    folder = sf_dir("sf0.01")
    lags = {}
    for year, lag in duckdb.sql(f"""
        SELECT year(proc_ts), (epoch_us(create_ts) - epoch_us(proc_ts)) / 3600000000.0
        FROM read_parquet('{folder}/charge.parquet')
        WHERE proc_ts IS NOT NULL AND create_ts IS NOT NULL""").fetchall():
        lags.setdefault(year, []).append(lag)
    rows = charge_lag_quantiles(spark, folder).collect()
    assert {r["year"] for r in rows} == set(lags)
    for r in rows:
        values = sorted(lags[r["year"]])
        n = len(values)
        assert r["charges"] == n
        for q, name in ((0.5, "p50_hours"), (0.9, "p90_hours"), (0.99, "p99_hours")):
            got = r[name]
            ranks = [i + 1 for i, v in enumerate(values) if abs(v - got) < 1e-9]
            assert ranks, f"{name} {got} is not a lag of year {r['year']}"
            assert any(abs(k - q * n) <= 0.01 * n + 1 for k in ranks), (r["year"], name)
