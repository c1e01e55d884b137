"""Tail probabilities of Student's t and Fisher's F distributions.

Both are shares of the area under ``sin(u)**p * cos(u)**q`` between 0 and a right angle.
The area is summed by Gauss-Legendre quadrature over panels around the curve's peak.
"""

from __future__ import annotations

import math

import numpy as np

_NODES, _WEIGHTS = np.polynomial.legendre.leggauss(24)
_PANELS = 240
#: Beyond this many widths from the peak the curve is below double precision.
_REACH = 45.0


def _area(p: float, q: float, low: float, high: float, log_top: float) -> float:
    """The area from ``low`` to ``high``, relative to the curve's height at its peak."""
    if high <= low:
        return 0.0
    edges = np.linspace(low, high, _PANELS + 1)
    half = (edges[1] - edges[0]) / 2
    u = (edges[:-1, None] + half) + half * _NODES
    with np.errstate(divide="ignore"):
        log_height = (p * np.log(np.sin(u)) if p else 0.0) + (q * np.log(np.cos(u)) if q else 0.0)
    return float((np.exp(log_height - log_top) * _WEIGHTS).sum() * half)


def _share_below(p: float, q: float, angle: float) -> float:
    """The share of the whole area that lies between 0 and ``angle``."""
    peak = math.atan2(math.sqrt(p), math.sqrt(q)) if p or q else math.pi / 4
    top = (p * math.log(math.sin(peak)) if p else 0.0) + (q * math.log(math.cos(peak)) if q else 0.0)
    width = 1 / math.sqrt(2 * (p + q) + 1)
    first, last = max(0.0, peak - _REACH * width), min(math.pi / 2, peak + _REACH * width)
    whole = _area(p, q, first, peak, top) + _area(p, q, peak, last, top)
    if angle <= peak:
        return _area(p, q, max(0.0, angle - _REACH * width), angle, top) / whole
    return 1.0 - _area(p, q, angle, min(math.pi / 2, angle + _REACH * width), top) / whole


def t_two_sided_p(t: float, df: float) -> float | None:
    """P(|T| >= |t|) for Student's t with ``df`` degrees of freedom."""
    if t is None or df <= 0 or math.isnan(t):
        return None
    return _share_below(df - 1, 0, math.atan2(math.sqrt(df), abs(t)))


def f_upper_p(f: float, df1: float, df2: float) -> float | None:
    """P(F >= f) for Fisher's F with ``df1`` and ``df2`` degrees of freedom."""
    if f is None or df1 <= 0 or df2 <= 0 or math.isnan(f):
        return None
    return _share_below(df2 - 1, df1 - 1, math.atan2(math.sqrt(df2), math.sqrt(df1 * max(f, 0.0))))
