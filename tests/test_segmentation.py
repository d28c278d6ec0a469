import numpy as np

from tessera.plans.segmentation import card_segmentation_kmeans, usage_features


def test_kmeans_laws(spark, small):
    df = spark.read.parquet(f"{small}/card_usage.parquet")
    feats = usage_features(df)
    rows = {r["CUST_ID"]: r for r in df.collect()}
    out = card_segmentation_kmeans(spark, small).collect()
    clusters = {r["CUST_ID"]: r["cluster"] for r in out}
    complete = [c for c, r in rows.items() if all(r[f] is not None for f in feats)]
    assert set(clusters) == set(complete)
    assert set(clusters.values()) == set(range(7))
    x = np.array([[rows[c][f] for f in feats] for c in complete], float)
    lab = np.array([clusters[c] for c in complete])
    centres = np.array([x[lab == j].mean(axis=0) for j in range(7)])
    d = ((x[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)
    own = d[np.arange(len(x)), lab]
    assert np.all(own <= d.min(axis=1) * (1 + 1e-6) + 1e-9)
