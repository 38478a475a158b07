"""Fault injection helpers for testing crash recovery."""

from contextlib import contextmanager
from unittest.mock import patch

from nightledger.sources.files import HadoopPath

INJECTED_FAILURE_MESSAGE = "stopped by the test"


@contextmanager
def stops_at_every_rename():
    """Inject a failure before and after each rename, the commit point for journal entries and archived files."""
    original_move_to = HadoopPath.move_to
    attempted_targets = set()

    def failing_move_to(source, target):
        if str(target) in attempted_targets:
            original_move_to(source, target)
        attempted_targets.add(str(target))
        raise InterruptedError(INJECTED_FAILURE_MESSAGE)

    with patch.object(HadoopPath, "move_to", failing_move_to):
        yield


def run_with_injected_failures(job):
    """Retry ``job`` until it succeeds and return the number of injected failures."""
    with stops_at_every_rename():
        for failure_count in range(100):
            try:
                job()
                return failure_count
            except Exception as error:
                if INJECTED_FAILURE_MESSAGE not in str(error):
                    raise
    raise AssertionError("the job makes no progress")
