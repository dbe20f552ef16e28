"""Fault injection for failing a job at a specific commit."""

from contextlib import contextmanager
from unittest.mock import patch

import pytest

from reelwright.filesystem import FileSystem


@contextmanager
def stopped_at(table_name: str, after_commit: bool = False):
    """Inject a failure just before or after the next commit to a folder table, and assert that the block raises."""
    original_publish = FileSystem.publish_text

    def publish_with_failure(fs, path, text):
        is_target_commit = f"/{table_name}/versions/" in path
        if after_commit or not is_target_commit:
            original_publish(fs, path, text)
        if is_target_commit:
            raise RuntimeError("stopped by the test")

    with patch.object(FileSystem, "publish_text", publish_with_failure), pytest.raises(
        Exception, match="by the test"
    ):
        yield
