"""Test that the README example runs as written."""

import re
from pathlib import Path


def test_readme_example_runs(spark, sample_shop, tmp_path, capsys):
    [example] = re.findall(
        r"(?s)```python\n(.*?)```",
        (Path(__file__).parents[1] / "README.md").read_text(),
    )
    exec(example, {"spark": spark, "shop": sample_shop, "output": tmp_path})
    assert "hit_rank" in capsys.readouterr().out and list(
        tmp_path.glob("grid/*.parquet")
    )
