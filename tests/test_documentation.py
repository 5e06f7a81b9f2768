"""Tests that the documentation stays in sync with the code."""

import inspect
import re
from pathlib import Path

from inningscast.queries.catalog import all_queries

ROOT = Path(__file__).parent.parent


def test_readme_example_runs(spark, sample_dir, tmp_path):
    [example] = re.findall(
        r"```python\n(.*?)```", (ROOT / "README.md").read_text(), re.DOTALL
    )
    exec(example, {"spark": spark, "data_dir": sample_dir, "job_dir": str(tmp_path)})


def test_every_query_is_listed_with_its_docstring_summary():
    documented = re.findall(
        r"\| `(\w+)` \| (.*) \|", (ROOT / "docs" / "queries.md").read_text()
    )
    summaries = {
        name: inspect.getdoc(query).split("\n")[0]
        for name, query in all_queries().items()
    }
    assert dict(documented) == summaries
