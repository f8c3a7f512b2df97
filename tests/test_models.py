"""Model operators against independent NumPy computations and their stated laws."""

import numpy as np
import pandas as pd
from payscope.operators.segment import SEGMENT_FEATURES, assign_segments, fit_segments


def _closed_form(X, y, alpha):
    Xc = X - X.mean(axis=0)
    yc = y - y.mean()
    w = np.linalg.solve(Xc.T @ Xc + alpha * np.eye(X.shape[1]), Xc.T @ yc)
    b = y.mean() - X.mean(axis=0) @ w
    return X @ w + b


def test_segments_sit_at_nearest_mean_centre(spark):
    rng = np.random.default_rng(2)
    n = 300
    feats = pd.DataFrame(
        {
            "ORIGINAL_PROVIDER_NPI": [f"N{i}" for i in range(n)],
            "log_prov_mean_pmt": np.concatenate([rng.normal(m, 0.2, n // 3) for m in (3, 5, 7)]),
            "log_prov_total_lines": rng.normal(3, 1, n),
            "log_prov_hcpcs_diversity": rng.normal(2, 0.5, n),
            "prov_high_pmt_share": rng.uniform(0, 1, n),
        }
    )
    df = spark.createDataFrame(feats)
    model, stats, relabel = fit_segments(df, seeds=(42, 43, 44))
    seg = assign_segments(df, model, stats, relabel).toPandas().set_index("ORIGINAL_PROVIDER_NPI")["segment"]
    z = (feats[SEGMENT_FEATURES] - feats[SEGMENT_FEATURES].mean()) / feats[SEGMENT_FEATURES].std(ddof=0)
    z.index = feats["ORIGINAL_PROVIDER_NPI"]
    centres = z.groupby(seg).mean()
    d = ((z.to_numpy()[:, None, :] - centres.to_numpy()[None, :, :]) ** 2).sum(axis=2)
    nearest = centres.index.to_numpy()[d.argmin(axis=1)]
    assert (nearest == seg.loc[z.index].to_numpy()).all()
    assert list(centres["log_prov_mean_pmt"].sort_values().index) == ["0", "1", "2"]
