"""Tests for settings and zone list validation."""

import math
from types import SimpleNamespace

import pytest

from hushroute import Mechanism, StopRule, Zones
from hushroute.bounded import broadcast_if_small, collect_bounded
from hushroute.session import get_shared_folder


def test_default_effective_epsilon_is_below_nominal():
    mechanism = Mechanism()
    assert mechanism.q == pytest.approx(1 / math.e)
    assert mechanism.effective_epsilon == pytest.approx(math.log(math.e - 1))


@pytest.mark.parametrize("epsilon, p", [(0.1, 0.5), (1.0, 0.5), (3.0, 0.75)])
def test_exact_rule_effective_epsilon_equals_nominal(epsilon, p):
    assert Mechanism(epsilon, p, "exact").effective_epsilon == pytest.approx(epsilon)


@pytest.mark.parametrize(
    "epsilon, p",
    [(0, 0.5), (-1e9, 0.5), (1e9, 0.5), (math.nan, 0.5), (1, 0), (1, 1), (1, math.nan)],
)
def test_rejects_invalid_bit_probabilities(epsilon, p):
    with pytest.raises(ValueError, match="strictly between"):
        Mechanism(epsilon, p)


def test_require_signal_rejects_equal_bit_probabilities():
    with pytest.raises(ValueError, match="nothing can be recovered"):
        Mechanism(math.log(2), 0.5).require_signal()


def test_stop_rules():
    assert StopRule().stops(step=1, change=0.00003, routes=25)
    assert not StopRule().stops(step=99, change=0.00004, routes=25)
    assert StopRule().stops(step=100, change=1, routes=25)
    assert StopRule(until="first_large_step").stops(step=1, change=0.001, routes=25)
    assert not StopRule(until="first_large_step").stops(step=1, change=0, routes=25)
    assert not StopRule.exactly(3).stops(step=2, change=0, routes=25)


@pytest.mark.parametrize(
    "settings", [{"max_steps": 0}, {"threshold": -1}, {"until": "bored"}]
)
def test_rejects_invalid_stop_rules(settings):
    with pytest.raises(ValueError):
        StopRule(**settings)


@pytest.mark.parametrize("count", [0, -1, 26])
def test_rejects_out_of_range_zone_count(count):
    with pytest.raises(ValueError, match="between 1 and 25"):
        Zones().first(count)


@pytest.mark.parametrize("codes", [(), ("a", "a"), ("a", ""), ("a", None)])
def test_rejects_invalid_zone_lists(codes):
    with pytest.raises(ValueError):
        Zones(codes)


def test_dataframe_over_row_limit_is_not_collected_or_broadcast(spark):
    df = spark.range(11)
    assert len(collect_bounded(df, 11, "table")) == 11
    assert broadcast_if_small(df, 11) is not df
    assert broadcast_if_small(df, 10) is df
    with pytest.raises(ValueError, match="more than 10 rows"):
        collect_bounded(df, 10, "table")


def test_shared_folder_requires_checkpoint_dir_on_a_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        sparkContext=spark_context, conf={"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert get_shared_folder(configured_session) == "hdfs:///shared"
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
