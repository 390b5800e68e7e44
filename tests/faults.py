"""Fault injection helpers that make a job fail at a chosen point."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import DataFrame

INJECTED_FAILURE_MESSAGE = "the job died here on purpose"


@contextmanager
def dying(
    owner: type, method: str, when: Callable[..., bool], last_act=None
) -> Iterator[None]:
    """Inject a failure into the first ``method`` call matching ``when`` and assert the job fails.

    ``last_act(original, *args)`` runs just before the failure, to simulate partially completed work.
    """
    original = getattr(owner, method)

    def patched_method(*args, **kwargs):
        if not when(*args):
            return original(*args, **kwargs)
        if last_act:
            last_act(original, *args)
        raise RuntimeError(INJECTED_FAILURE_MESSAGE)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match=INJECTED_FAILURE_MESSAGE
    ):
        patch.setattr(owner, method, patched_method)
        yield


def with_failing_partition(df: DataFrame) -> DataFrame:
    """Return the DataFrame with an extra partition whose task fails."""
    failing_df = df.sparkSession.range(1).filter(
        f"assert_true(id < 0, '{INJECTED_FAILURE_MESSAGE}') IS NULL"
    )
    return df.unionByName(failing_df.select(), allowMissingColumns=True)
