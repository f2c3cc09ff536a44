"""The package imports without a Spark session (no Spark calls at import time)."""

from __future__ import annotations

import os
import subprocess
import sys

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def test_import_without_session():
    code = (
        "import logrollup, logrollup.plans.queries, logrollup.plans.jobs, logrollup.streaming, "
        "logrollup.sinks, logrollup.sources, logrollup.functions, logrollup.operators, logrollup.__main__"
    )
    done = subprocess.run([sys.executable, "-c", code], env={**os.environ, "PYTHONPATH": ROOT}, capture_output=True, text=True, timeout=120)
    assert done.returncode == 0, done.stderr
