import pyarrow as pa

from gapfold.llm.workers import make_arrow_udf, kept_in_worker


def test_worker_cache_is_evicted_when_another_udf_runs(spark):
    cached = kept_in_worker(list, "abc")
    assert kept_in_worker(list, "abc") is cached
    make_arrow_udf(spark, lambda values: values, "bigint").func(pa.array([1]))
    assert kept_in_worker(list, "abc") is not cached
