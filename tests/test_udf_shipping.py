"""Python code that runs inside tasks must not need the package installed on workers."""

import os
import subprocess
import sys
import tempfile
import textwrap

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))

SCRIPT = textwrap.dedent(f"""
    import sys
    sys.path.insert(0, {REPO!r})
    from pyspark.sql import SparkSession
    from folioscope.functions.text import name_key
    spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false")
             .config("spark.ui.showConsoleProgress", "false").getOrCreate())
    df = spark.createDataFrame([(" Bujía  Reforzado ",), (None,)], "s string")
    print(df.select(name_key("s")).collect())
""")


def test_name_key_runs_where_workers_cannot_import_the_package():
    workdir = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    out = subprocess.run([sys.executable, "-c", SCRIPT], cwd=workdir, env=env,
                         capture_output=True, text=True, timeout=600)
    assert out.returncode == 0, out.stderr[-2000:]
    assert "'bujia reforzado'" in out.stdout and "None" in out.stdout
