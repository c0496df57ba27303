"""Test that corpus jobs return the same rows when shuffle output is lost and recomputed."""

import threading
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError

import corpus_pipeline
from tests.llm.corpora import count_row_occurrences, get_sequence_lengths
from tiermill import scratch
from tiermill.llm.jobs import JOBS
from tiermill.session import run_concurrently


@contextmanager
def losing_shuffle_output(spark):
    """Simulate executor loss by unregistering one map output from each new shuffle."""
    shuffle_statuses = spark._jsc.sc().env().mapOutputTracker().shuffleStatuses()
    stop_event = threading.Event()
    affected_ids = set()

    def get_shuffle_ids():
        return set(map(int, shuffle_statuses.keys().mkString(" ").split()))

    def remove_map_outputs(existing_ids):
        while not stop_event.wait(0.02):
            for shuffle_id in get_shuffle_ids() - existing_ids - affected_ids:
                try:
                    shuffle_status = shuffle_statuses.apply(shuffle_id)
                except Py4JJavaError:
                    continue
                if map_status := shuffle_status.mapStatuses()[0]:
                    shuffle_status.removeMapOutput(0, map_status.location())
                    affected_ids.add(shuffle_id)

    thread = threading.Thread(target=remove_map_outputs, args=[get_shuffle_ids()])
    thread.start()
    try:
        yield affected_ids
    finally:
        stop_event.set()
        thread.join()


def test_results_are_unchanged_after_shuffle_output_loss(spark, sample_dir):
    jobs = {"pipeline": corpus_pipeline.run, **JOBS}

    def run_job(job):
        result_df = scratch.materialize(job(spark.newSession(), sample_dir), "result")
        if "sequence_id" not in result_df.columns:
            return count_row_occurrences(result_df)
        # Equal-length chunks may swap positions between runs.
        return count_row_occurrences(
            result_df.drop("sequence_id", "offset")
        ), get_sequence_lengths(result_df)

    expected = run_concurrently(spark, run_job, jobs.values())
    with losing_shuffle_output(spark) as affected_ids:
        actual = run_concurrently(spark, run_job, jobs.values())
    assert len(affected_ids) > 3 * len(jobs)
    assert [
        name
        for name, result, baseline in zip(jobs, actual, expected)
        if result != baseline
    ] == []
