import os
import subprocess
import sys

from docket.jobs import JOBS


def test_every_job_is_listed():
    assert len(JOBS) == len(set(JOBS.values())) and all(callable(f) for f in JOBS.values())


def test_cli_runs_a_job(small_tables, scratch):
    out = os.path.join(scratch, "specs")
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = dict(os.environ, PYTHONPATH=repo)
    done = subprocess.run([sys.executable, "-m", "docket", "validate_field_specs", small_tables, out,
                           "--master", "local[2]"], env=env, cwd=scratch, capture_output=True, timeout=600)
    assert done.returncode == 0, done.stderr[-2000:]
    assert any(f.endswith(".parquet") for f in os.listdir(out))
