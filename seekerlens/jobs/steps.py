"""Error handling that identifies which job step failed."""

from collections.abc import Iterator
from contextlib import contextmanager


class StepFailedError(RuntimeError):
    """Raised when a job step fails. `step` holds its name, and the original error is chained."""

    def __init__(self, step: str, cause: Exception):
        super().__init__(f"Step {step!r} failed: {cause}")
        self.step = step


@contextmanager
def step(name: str) -> Iterator[None]:
    """Wrap any exception raised in the block in a `StepFailedError` for step `name`."""
    try:
        yield
    except Exception as error:
        raise StepFailedError(name, error) from error
