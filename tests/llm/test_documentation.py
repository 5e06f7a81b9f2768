"""Tests that the corpus operator documentation stays in sync with the code."""

import re
from pathlib import Path

from inningscast import llm


def test_readme_example_runs(spark, tiny_dir, model_path, tmp_path):
    readme = Path(llm.__file__).with_name("README.md").read_text()
    [example] = re.findall(r"```python\n(.*?)```", readme, re.DOTALL)
    paths = {"data_dir": tiny_dir, "output": str(tmp_path), "model_path": model_path}
    exec(example, {"spark": spark, **paths})
    assert (
        spark.read.parquet(str(tmp_path / "shards")).select("shard").distinct().count()
        == 8
    )
