"""Row comparison shared by the test suites."""

import math

import numpy as np
import pandas as pd


def _prep(df):
    df = df.copy()
    floats, keys = [], []
    for c in df.columns:
        s = df[c]
        if pd.api.types.is_datetime64_any_dtype(s):
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            df[c] = s.astype("datetime64[us]").astype(str)
            keys.append(c)
        elif pd.api.types.is_float_dtype(s) and not all(
            (v != v) or float(v).is_integer() for v in s.dropna()
        ):
            df[c] = s.astype(float)
            floats.append(c)
        elif pd.api.types.is_float_dtype(s) or pd.api.types.is_integer_dtype(s):
            df[c] = s.map(lambda v: "null" if pd.isna(v) else str(int(v)))
            keys.append(c)
        else:
            df[c] = s.map(
                lambda v: "null" if v is None or v is pd.NA or (isinstance(v, float) and math.isnan(v)) else str(v)
            )
            keys.append(c)
    rounded = df[floats].round(4).astype(str) if floats else pd.DataFrame(index=df.index)
    order = df[keys].join(rounded)
    idx = order.sort_values(list(order.columns)).index
    return df.loc[idx].reset_index(drop=True), floats


def assert_same_rows(got: pd.DataFrame, expected: pd.DataFrame, rtol=1e-7, atol=1e-9):
    """Order-insensitive equality; floating-point columns within a tolerance."""
    assert list(got.columns) == list(expected.columns)
    assert len(got) == len(expected)
    a, fa = _prep(got)
    b, fb = _prep(expected)
    for c in a.columns:
        if c in fa or c in fb:
            x, y = a[c].astype(float).to_numpy(), b[c].astype(float).to_numpy()
            ok = np.isclose(x, y, rtol=rtol, atol=atol) | (np.isnan(x) & np.isnan(y))
        else:
            ok = (a[c].astype(str) == b[c].astype(str)).to_numpy()
        assert ok.all(), f"column {c} differs:\n{a[~ok].head()}\n{b[~ok].head()}"
