"""Test that queries return correct results under repeated simulated executor loss."""

from concurrent.futures import ThreadPoolExecutor
from threading import Event

import pytest

from tests.comparing import assert_matches_sql
from tests.test_named_queries import QUERIES, REFERENCE_SQL

# Cap the number of failures; otherwise a slow machine might never complete a stage.
NUM_EXECUTOR_FAILURES = 10


@pytest.fixture
def losing_executors(spark):
    """Simulate executor loss by dropping all shuffle output and cached blocks every 0.5 seconds."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    stop_event = Event()

    def simulate_executor_loss():
        remaining_failures = NUM_EXECUTOR_FAILURES
        while remaining_failures and not stop_event.wait(0.5):
            if not spark.sparkContext.statusTracker().getActiveJobsIds():
                continue
            remaining_failures -= 1
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
            for rdd_id in list(spark._jsc.getPersistentRDDs().keySet()):
                spark_env.blockManager().removeRdd(rdd_id)

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(simulate_executor_loss)
        yield
        stop_event.set()
        future.result()


@pytest.mark.parametrize(
    "name", ["uploads_to_word_stats", "word_outcomes", "skill_adjusted_difficulty"]
)
def test_query_matches_sql_under_executor_loss(
    spark, awkward_dir, small_tasks, losing_executors, name
):
    assert_matches_sql(
        QUERIES[name](spark, awkward_dir), REFERENCE_SQL[name], awkward_dir
    )
