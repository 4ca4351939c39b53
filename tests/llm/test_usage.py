"""Test that the README example runs as written and the CLI lists the corpus jobs."""

import re
from importlib import resources
from pathlib import Path

from polyloom import cli


def test_readme_example_runs(spark, sample_shop, tmp_path, capsys):
    [example] = re.findall(
        r"(?s)```python\n(.*?)```",
        (resources.files("polyloom.llm") / "README.md").read_text(),
    )
    exec(
        example,
        {
            "spark": spark,
            "corpus": Path(sample_shop).with_name("sf0.001"),
            "output": tmp_path,
        },
    )
    assert "lost_tokens" in capsys.readouterr().out and list(
        tmp_path.glob("tokens/*.tokens")
    )


def test_cli_lists_all_jobs(capsys):
    cli.main(["list"], package="polyloom.llm")
    assert len(capsys.readouterr().out.splitlines()) == 13
