"""Tests that jobs return the same rows after repeated loss of shuffle output, simulating executor failure."""

import itertools
import threading
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pytest

import corpus_pipeline
from lapsewatch.llm.queries import archived_pages, chat_examples
from tests.support import assert_same_rows


@contextmanager
def losing_shuffle_output(spark):
    """Repeatedly unregister all shuffle output, backing off exponentially so every stage can eventually finish."""
    spark_env = spark._jsc.sc().env()
    stop_event = threading.Event()

    def drop_shuffle_output():
        for drop_count in itertools.count():
            if stop_event.wait(0.05 * 1.15**drop_count):
                return drop_count
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())

    with ThreadPoolExecutor(1) as pool:
        drop_count_future = pool.submit(drop_shuffle_output)
        try:
            yield
        finally:
            stop_event.set()
    assert drop_count_future.result() > 0


@pytest.mark.parametrize("job", [corpus_pipeline.run, archived_pages, chat_examples])
def test_shuffle_output_loss_does_not_change_results(spark, tiny_dir, as_if_large, job):
    with losing_shuffle_output(spark):
        recovered_rows = job(spark, tiny_dir).collect()
    assert_same_rows(job(spark, tiny_dir), recovered_rows)
