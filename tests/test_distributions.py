"""Tail probabilities against closed forms and tabled values."""

import math

import pytest

from gridcast.functions.distributions import f_upper_p, t_two_sided_p


@pytest.mark.parametrize("t", [0.0, 0.3, 1.0, 12.7, 1e4])
def test_t_with_one_and_two_degrees_of_freedom(t):
    assert t_two_sided_p(t, 1) == pytest.approx(1 - 2 / math.pi * math.atan(t), rel=1e-7, abs=1e-12)
    assert t_two_sided_p(-t, 2) == pytest.approx(1 - t / math.sqrt(2 + t * t), rel=1e-7, abs=1e-12)


@pytest.mark.parametrize("t", [0.5, 1.96, 5.0])
def test_t_nears_the_normal_distribution(t):
    assert t_two_sided_p(t, 1e8) == pytest.approx(math.erfc(t / math.sqrt(2)), rel=1e-5)


@pytest.mark.parametrize("f, df2", [(0.2, 3), (1.0, 10), (4.0, 200), (9.0, 1e6)])
def test_f_with_two_degrees_of_freedom(f, df2):
    assert f_upper_p(f, 2, df2) == pytest.approx((1 + 2 * f / df2) ** (-df2 / 2), rel=1e-6)


def test_f_of_one_degree_is_t_squared():
    assert f_upper_p(2.5**2, 1, 17) == pytest.approx(t_two_sided_p(2.5, 17), rel=1e-9)
    assert f_upper_p(math.inf, 3, 9) == 0 and f_upper_p(0, 3, 9) == pytest.approx(1) and t_two_sided_p(math.nan, 3) is None
