"""Model fits and approximate aggregates against brute-force computations on the sf0.01 tables.

The brute-force side reads the same rows through DuckDB and solves with NumPy:
least squares by ``lstsq``, logistic regression by Newton's method, ROC area by
comparing every positive with every negative, quantiles and distinct counts exactly.
"""

from __future__ import annotations

import numpy as np
import pytest

from quarry.plans import delivery, heart, retail, trees


def newton_logistic(x: np.ndarray, y: np.ndarray, iters: int = 50) -> np.ndarray:
    """Maximum-likelihood logistic coefficients (intercept first) by Newton's method."""
    a = np.column_stack([np.ones(len(x)), x])
    b = np.zeros(a.shape[1])
    for _ in range(iters):
        p = 1 / (1 + np.exp(-a @ b))
        g = a.T @ (y - p)
        h = a.T @ (a * (p * (1 - p))[:, None])
        b = b + np.linalg.solve(h, g)
    return b


def brute_auc(score: np.ndarray, label: np.ndarray) -> float:
    pos, neg = score[label == 1], score[label == 0]
    diff = pos[:, None] - neg[None, :]
    return float(((diff > 0).sum() + 0.5 * (diff == 0).sum()) / (len(pos) * len(neg)))


def test_linear_fit_matches_lstsq(spark, sf001, duck001):
    got = {r["term"]: r["estimate"] for r in trees.linreg_fit(spark, sf001).collect()}
    rows = duck001.execute("SELECT x1, x2, x3, treetype, y FROM tree_samples WHERE x1 IS NOT NULL AND x2 IS NOT NULL"
                           " AND x3 IS NOT NULL AND treetype IS NOT NULL AND y IS NOT NULL").fetchnumpy()
    a = np.column_stack([np.ones(len(rows["y"]))] + [rows[c] for c in ["x1", "x2", "x3", "treetype"]])
    coef, *_ = np.linalg.lstsq(a, rows["y"], rcond=None)
    assert got["intercept"] == pytest.approx(coef[0], abs=1e-9)
    for i, c in enumerate(["x1", "x2", "x3", "treetype"], start=1):
        assert got[c] == pytest.approx(coef[i], abs=1e-9)
    summary = trees.linreg_summary(spark, sf001).first()
    resid = rows["y"] - a @ coef
    assert summary["mse"] == pytest.approx(float(np.mean(resid ** 2)), rel=1e-9)
    assert summary["r2"] == pytest.approx(1 - float(np.sum(resid ** 2) / np.sum((rows["y"] - rows["y"].mean()) ** 2)),
                                          rel=1e-9)


def test_logistic_fit_matches_newton(spark, sf001, duck001):
    got = {r["term"]: r["estimate"] for r in heart.logreg_fit(spark, sf001).collect()}
    rec = duck001.execute(heart.HEART_RECORDS_SQL).fetchnumpy()
    b = newton_logistic(np.column_stack([rec["group"], rec["age"]]), rec["label"])
    assert [got["intercept"], got["group"], got["age"]] == pytest.approx(list(b), abs=1e-5)


def test_holdout_scores_and_auc_match_brute_force(spark, sf001, duck001):
    split = duck001.execute(f"SELECT r.*, s.is_train FROM ({heart.HEART_RECORDS_SQL}) r "
                            f"JOIN ({heart.SEEDED_SPLIT_SQL}) s USING (line_no)").fetchdf()
    train, test = split[split.is_train], split[~split.is_train]
    b = newton_logistic(train[["group", "age"]].to_numpy(), train["label"].to_numpy())
    margin = b[0] + b[1] * test["group"].to_numpy() + b[2] * test["age"].to_numpy()
    prob = 1 / (1 + np.exp(-margin))
    pred = (prob > 0.5).astype(float)
    scored = heart.logreg_predict(spark, sf001).toPandas().set_index("line_no").loc[test["line_no"]]
    assert np.allclose(scored["probability"].to_numpy(), prob, atol=1e-6)
    auc = heart.roc_auc(spark, sf001).first()
    label = test["label"].to_numpy()
    assert auc["n_pos"] == int((label == 1).sum()) and auc["n_neg"] == int((label == 0).sum())
    assert auc["auc_hard"] == pytest.approx(brute_auc(pred, label), abs=1e-9)
    assert auc["auc_score"] == pytest.approx(brute_auc(prob, label), abs=1e-6)


def test_indexed_holdout_matches_brute_force(spark, sf001, duck001):
    split = duck001.execute(f"SELECT r.*, s.is_train FROM ({heart.HEART_RECORDS_SQL}) r "
                            f"JOIN ({heart.SEEDED_SPLIT_SQL}) s USING (line_no)").fetchdf()
    counts = split["label"].value_counts()
    majority = sorted(counts.index, key=lambda v: (-counts[v], str(v)))[0]
    split["idx"] = (split["label"] != majority).astype(float)
    train, test = split[split.is_train], split[~split.is_train]
    b = newton_logistic(train[["group", "age"]].to_numpy(), train["idx"].to_numpy())
    got = heart.chd_logistic_holdout(spark, sf001).first()
    assert [got["intercept"], got["b_group"], got["b_age"]] == pytest.approx(list(b), abs=1e-5)
    prob = 1 / (1 + np.exp(-(b[0] + b[1] * test["group"] + b[2] * test["age"]).to_numpy()))
    assert (got["n_train"], got["n_test"]) == (len(train), len(test))
    assert got["auc_score"] == pytest.approx(brute_auc(prob, test["idx"].to_numpy()), abs=1e-6)


def test_holdout_fit_is_training_least_squares(spark, sf001, duck001):
    fit = delivery.holdout_fit(spark, sf001).first()
    rec = duck001.execute(f"""
        SELECT parcels, delivery_time FROM ({delivery.DELIVERY_RECORDS_SQL})
        WHERE (('0x' || substr(md5('5043:' || line_no), 1, 8))::UBIGINT % 100) < 70""").fetchnumpy()
    slope, intercept = np.polyfit(rec["parcels"], rec["delivery_time"], 1)
    assert (fit["slope"], fit["intercept"]) == pytest.approx((slope, intercept), abs=1e-9)


def test_approx_quantiles_within_rank_error(spark, sf001, duck001):
    got = {r["window_start"]: r for r in retail.approx_daily_spend_quantiles(spark, sf001).collect()}
    exact = duck001.execute(f"SELECT window_start, list(total_cost ORDER BY total_cost) AS v "
                            f"FROM ({retail.DAILY_SPEND_SQL}) WHERE total_cost IS NOT NULL GROUP BY 1").fetchall()
    assert len(got) == len(exact)
    for day, values in exact:
        row = got[day]
        n = len(values)
        assert row["n"] == n
        for q, name in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            ranks = [i + 1 for i, v in enumerate(values) if v == row[name]]
            assert ranks, (day, name)
            assert min(ranks) - 0.01 * n - 1 <= q * n <= max(ranks) + 0.01 * n + 1, (day, name)


def test_approx_distinct_customers_within_five_percent(spark, sf001, duck001):
    got = {r["window_start"]: r["customers"] for r in retail.approx_daily_distinct_customers(spark, sf001).collect()}
    exact = dict(duck001.execute(
        "SELECT date_trunc('day', invoice_date AT TIME ZONE 'UTC'), count(DISTINCT customer_id) "
        "FROM invoice_lines GROUP BY 1").fetchall())
    assert set(got) == set(exact)
    for day, n in exact.items():
        assert abs(got[day] - n) <= 0.05 * n, day
