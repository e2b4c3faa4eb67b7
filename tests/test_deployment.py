"""The library works when Python workers cannot import it (nothing installed on executors)."""

import os
import subprocess
import sys
import tempfile
import textwrap

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def test_grouped_python_steps_need_no_install_on_workers():
    script = textwrap.dedent(f"""
        import sys
        sys.path.insert(0, {REPO!r})
        from pyspark.sql import SparkSession
        spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false")
                 .config("spark.ui.showConsoleProgress", "false").getOrCreate())
        from civicspark.plans import filings
        rows = filings.run_provider_footprints(spark, {os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")!r}).collect()
        print("rows", len(rows))
    """)
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    out = subprocess.run([sys.executable, "-c", script], cwd=tempfile.mkdtemp(prefix="deploy-"), env=env,
                         capture_output=True, text=True, timeout=600)
    assert out.returncode == 0, out.stderr[-2000:]
    assert "rows " in out.stdout and int(out.stdout.split("rows ")[1].split()[0]) > 0
