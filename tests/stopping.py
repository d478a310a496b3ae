"""Fault injection helper that simulates a job crash at a chosen point."""

from contextlib import contextmanager

import pytest

from crashgauge.sources import folders


@contextmanager
def stopped_before_finishing(path_part):
    """Inject and expect a failure after the first output matching ``path_part`` is written, but before its completion marker."""
    original_write_text = folders.write_text

    def write_or_fail(spark, path, text):
        if path_part in path and path.endswith(folders.FINISHED_MARKER):
            raise InterruptedError("stopped for the test")
        original_write_text(spark, path, text)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped for the test"
    ):
        patch.setattr(folders, "write_text", write_or_fail)
        yield
