"""Fault injection for interrupting a job at commit time."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

import pytest

from docketry.sources.folder import Folder


@contextmanager
def stopped_at(
    target: str, *, change_no: int = 1, just_after: bool = False
) -> Iterator[None]:
    """Inject a failure at commit number ``change_no`` to ``target`` and expect the block to raise.

    ``target`` is a table name or ``landing``. All files for that commit are written before the
    failure. With ``just_after``, the commit is also published before the failure is raised.
    """
    original_publish = Folder.publish
    commit_counter = count(1)

    def publish_or_fail(folder: Folder, draft: str, name: str) -> None:
        should_fail = (
            target in folder.path.split("/")[-2:] and next(commit_counter) == change_no
        )
        if just_after or not should_fail:
            original_publish(folder, draft, name)
        if should_fail:
            raise InterruptedError("stopped by the test")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Folder, "publish", publish_or_fail)
        with pytest.raises(Exception, match="stopped by the test"):
            yield
