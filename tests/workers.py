"""Check that tasks sent to Python workers can be deserialized without this library installed."""

from __future__ import annotations

import pickle
import subprocess
import sys
from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark.serializers import CloudPickleSerializer

_ISOLATED_WORKER_SCRIPT = """
import pickle, sys
from pyspark.core import broadcast

sys.modules["closebook"] = None
broadcast._from_id = str
for task in pickle.load(sys.stdin.buffer):
    pickle.loads(task)
"""


@contextmanager
def tasks_need_no_package() -> Iterator[None]:
    """Capture the tasks Spark serializes and unpickle them in a subprocess that cannot import closebook."""
    original_dumps = CloudPickleSerializer.dumps
    serialized_tasks = []

    def serialize_and_record(serializer: CloudPickleSerializer, task: object) -> bytes:
        serialized_tasks.append(pickled := original_dumps(serializer, task))
        return pickled

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(CloudPickleSerializer, "dumps", serialize_and_record)
        yield
    subprocess.run(
        [sys.executable, "-c", _ISOLATED_WORKER_SCRIPT],
        input=pickle.dumps(serialized_tasks),
        check=True,
    )
