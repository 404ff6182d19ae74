"""Properties on random small tables: fills keep present values, histograms count
every value once, and numbering does not depend on partitioning."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tessera.operators import stats
from tessera.operators.clean import fill_means
from tessera.operators.order import row_index

VALUES = st.lists(st.one_of(st.none(), st.floats(min_value=-1e6, max_value=1e6, allow_nan=False)), min_size=1,
                  max_size=40)
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(values=VALUES)
def test_fill_keeps_present_values(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id long, v double")
    got = {r.id: r.v for r in fill_means(df, ["v"]).collect()}
    present = [v for v in values if v is not None]
    for i, v in enumerate(values):
        if v is not None:
            assert got[i] == v
        elif present:
            assert abs(got[i] - sum(present) / len(present)) <= 1e-9 * max(1.0, abs(got[i]))
        else:
            assert got[i] is None


@SETTINGS
@given(values=VALUES, k=st.integers(min_value=1, max_value=20))
def test_histogram_counts_every_value(spark, values, k):
    df = spark.createDataFrame([(v,) for v in values], "v double")
    bins = stats.histogram(df, "v", k).collect()
    assert len(bins) == k and sum(b.n for b in bins) == sum(v is not None for v in values)


@SETTINGS
@given(keys=st.sets(st.integers(min_value=-10**9, max_value=10**9), min_size=1, max_size=60),
       parts=st.integers(min_value=1, max_value=7))
def test_row_index_ignores_partitioning(spark, keys, parts):
    df = spark.createDataFrame([(k,) for k in keys], "k long").repartition(parts)
    got = sorted((r.k, r.i) for r in row_index(df, ["k"], "i", partitions=parts).collect())
    assert got == [(k, i) for i, k in enumerate(sorted(keys))]
