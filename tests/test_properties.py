"""Properties that must hold for any input, checked on generated tables."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tabforge.operators import encode as E
from tabforge.operators import quantiles as Q
from tabforge.operators import scale as N
from tabforge.operators import stats as S

# Generated rows: a category with nulls and look-alike text, and a measure with nulls.
rows = st.lists(
    st.tuples(
        st.one_of(st.none(), st.sampled_from(["a", "b", "b ", "c", "d e"])),
        st.one_of(st.none(), st.floats(-1e6, 1e6, allow_nan=False)),
    ),
    min_size=1,
    max_size=40,
)

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


def _df(spark, data, parts):
    indexed = [(i, k, x) for i, (k, x) in enumerate(data)]
    return spark.createDataFrame(indexed, "id bigint, k string, x double").repartition(parts)


@SETTINGS
@given(data=rows, parts=st.integers(1, 5))
def test_frequency_codes_are_one_to_one_and_layout_free(spark, data, parts):
    a = E.ordinal_by_frequency(_df(spark, data, parts), "k", null_safe=True)
    b = E.ordinal_by_frequency(_df(spark, data, 1), "k", null_safe=True)
    pairs = {(r.k, r.k_vc_ordinal) for r in a.collect()}
    assert len({k for k, _ in pairs}) == len(pairs) == len({c for _, c in pairs})
    assert sorted(c for _, c in pairs) == list(range(1, len(pairs) + 1))
    assert sorted(a.collect()) == sorted(b.collect())


@SETTINGS
@given(data=rows)
def test_full_indicator_set_sums_to_one(spark, data):
    out = E.onehot_sorted(_df(spark, data, 2), ["k"], drop_first=False, keep=["id"])
    ind = [c for c in out.columns if c != "id"]
    total = sum((F.col(f"`{c}`") for c in ind), F.lit(0.0))
    assert {r[0] for r in out.select(total).collect()} == {1.0}


@SETTINGS
@given(data=rows)
def test_minmax_in_unit_range(spark, data):
    got = [r[0] for r in N.scale_minmax(_df(spark, data, 3), ["x"], zero="one", in_place=True).collect()]
    vals = [v for v in got if v is not None]
    assert all(-1e-12 <= v <= 1 + 1e-12 for v in vals)


@SETTINGS
@given(data=rows, parts=st.integers(1, 5))
def test_quantiles_match_sorted_list(spark, data, parts):
    xs = sorted(x for _, x in data if x is not None)
    r = Q.quantiles(_df(spark, data, parts), ["x"], nearest=(0.25, 0.75), linear=(0.5,))["x"]
    assert r["n"] == len(xs)
    if xs:
        assert r[("nearest", 0.25)] == xs[Q.nearest_rank(len(xs), 0.25)]
        i, j, f = Q.linear_ranks(len(xs), 0.5)
        assert abs(r[("linear", 0.5)] - (xs[i] + (xs[j] - xs[i]) * f)) <= 1e-9 * max(1.0, abs(xs[j]))


@SETTINGS
@given(data=rows)
def test_value_counts_sum_to_rows(spark, data):
    vc = S.value_counts(_df(spark, data, 2), ["k"]).collect()
    assert sum(r.rows for r in vc) == len(data)
    assert sorted(r["rank"] for r in vc) == list(range(1, len(vc) + 1))
