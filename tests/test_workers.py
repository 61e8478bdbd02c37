"""Functions run by Python workers must not need the package on the workers' path."""

import os
import subprocess
import sys
import textwrap

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def test_pandas_operators_run_when_workers_cannot_import_the_package(scratch_dir):
    script = textwrap.dedent(f"""
        import sys
        sys.path.insert(0, {REPO!r})
        from pyspark.sql import SparkSession
        from starlens.operators.cooccurrence import item_pair_counts
        from starlens.operators.sketches import frequent_items
        spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false")
                 .config("spark.sql.shuffle.partitions", "2").getOrCreate())
        words = spark.createDataFrame([("a",), ("b",), ("a",)], "w string")
        pairs = spark.createDataFrame([(1, 10), (1, 11), (2, 10), (2, 11)], "g long, i long")
        found = sorted(tuple(r) for r in frequent_items(words, "w", 5).collect())
        counted = [tuple(r) for r in item_pair_counts(pairs, "g", "i").collect()]
        print("RESULT", found, counted)
    """)
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    done = subprocess.run([sys.executable, "-c", script], cwd=scratch_dir, env=env, capture_output=True,
                          text=True, timeout=600)
    assert "RESULT [('a', 2), ('b', 1)] [(10, 11, 2)]" in done.stdout, done.stderr[-2000:]
