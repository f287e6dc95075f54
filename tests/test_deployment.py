"""Tests that executors do not need the package installed, regardless of which module a job imports."""

import subprocess
import sys
from pathlib import Path

import tickloom

SERIALIZE_SCRIPT = """
import sys
from pyspark import cloudpickle
from tickloom.functions.times import timeframe_ms
sys.stdout.buffer.write(cloudpickle.dumps(timeframe_ms))
"""
DESERIALIZE_SCRIPT = """
import pickle, sys
sys.modules["tickloom"] = None
print(pickle.load(sys.stdin.buffer)("1m"))
"""


def test_pickled_function_runs_without_package_installed():
    payload = subprocess.check_output(
        [sys.executable, "-c", SERIALIZE_SCRIPT], cwd=Path(tickloom.__file__).parents[1]
    )
    assert (
        int(
            subprocess.check_output(
                [sys.executable, "-c", DESERIALIZE_SCRIPT], input=payload
            )
        )
        == 60_000
    )
