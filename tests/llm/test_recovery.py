"""Tests that results can be recomputed after executor loss.

Operators delete their scratch tables as early as possible. A result whose lineage still references
a deleted table would be correct at first and fail only when Spark recomputes a lost shuffle.
"""

from collections import Counter

import pytest

import corpus_pipeline
from aerotally.llm import queries

JOBS = [
    queries.url_verdicts,
    queries.quality_scores,
    queries.shard_layout,
    queries.repeated_substrings,
    queries.repeated_lines,
    queries.token_digests,
    queries.document_languages,
    queries.benchmark_overlap,
    queries.quality_verdicts,
    queries.near_duplicates,
    corpus_pipeline.run,
]


def drop_shuffle_outputs(spark) -> None:
    """Unregister all shuffle outputs, as the scheduler does when the only executor is lost."""
    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())


def get_persisted_rdd_ids(spark) -> set[int]:
    """Return the ids of RDDs that are cached or locally checkpointed on executors."""
    return set(spark.sparkContext._jsc.getPersistentRDDs())


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_result_is_unchanged_after_shuffle_loss(spark, small_sample, job):
    initial_rdd_ids = get_persisted_rdd_ids(spark)
    result_df = job(spark, small_sample)
    expected = Counter(map(repr, result_df.collect()))
    assert expected and get_persisted_rdd_ids(spark) <= initial_rdd_ids

    drop_shuffle_outputs(spark)
    assert Counter(map(repr, result_df.collect())) == expected
