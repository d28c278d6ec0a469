"""Nearest neighbours against a brute-force NumPy search."""

import numpy as np
import pytest
from tessera.plans import neighbors_jobs as nj
from tessera.plans.churn import labelled_customers, train_test
from tests.conftest import data_root


def brute_impute(rows, coords, targets, k=5):
    x = {r["CUST_ID"]: np.array([np.nan if r[c] is None else r[c] for c in coords], float) for r in rows}
    by_id = {r["CUST_ID"]: r for r in rows}
    total = len(coords)
    out = {}
    for r in rows:
        gaps = [t for t in targets if r[t] is None or np.isnan(r[t])]
        if not gaps:
            continue
        filled = {}
        for t in targets:
            if t not in gaps:
                filled[t] = r[t]
                continue
            cands = []
            for o in rows:
                if o["CUST_ID"] == r["CUST_ID"] or o["TENURE"] != r["TENURE"]:
                    continue
                if o[t] is None or np.isnan(o[t]):
                    continue
                a, b = x[r["CUST_ID"]], x[o["CUST_ID"]]
                m = ~np.isnan(a) & ~np.isnan(b)
                if not m.any():
                    continue
                cands.append((np.sqrt(total / m.sum() * np.sum((a[m] - b[m]) ** 2)), o["CUST_ID"]))
            cands.sort()
            if cands:
                filled[t] = float(np.mean([by_id[c][t] for _, c in cands[:k]]))
            else:
                vals = [o[t] for o in rows if o[t] is not None and not np.isnan(o[t])]
                filled[t] = float(np.mean(vals))
        out[r["CUST_ID"]] = filled
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_knn_impute_brute_force(spark, scale):
    root = data_root(scale)
    df = spark.read.parquet(f"{root}/card_usage.parquet")
    rows = [r.asDict() for r in df.collect()]
    want = brute_impute(rows, nj.usage_coordinates(df), nj.USAGE_TARGETS)
    got = {r["CUST_ID"]: r for r in nj.card_usage_knn_impute(spark, root).collect()}
    assert set(got) == set(want)
    for cid, fills in want.items():
        for t, v in fills.items():
            assert np.isclose(got[cid][t], v, rtol=1e-9), (cid, t)


def test_knn_classifier_matches_direct_search(spark, small):
    out = {r["clientnum"]: r for r in nj.churn_knn_classifier(spark, small).collect()}
    df, features = labelled_customers(spark, small)
    train, test = (part.select("clientnum", "attrition_flag", *features).toPandas().sort_values("clientnum") for part in train_test(df))
    known, asked = train[features].to_numpy(float), test[features].to_numpy(float)
    assert len(out) == len(test)
    for key, q in zip(test["clientnum"], asked, strict=True):
        nearest = np.argsort(((known - q)**2).sum(1), kind="stable")[:5]
        top = train["attrition_flag"].iloc[nearest].value_counts()
        assert (out[key]["prediction"], out[key]["n_agree"]) == (top.index[0], top.iloc[0])
