"""Tests for the command-line interface."""

import json
import re
from pathlib import Path

import pytest

from tests.books import header_row, row_xml, sheet, value_cell, build_workbook
from tests.compare import assert_rows_equal
from tests.samples import write_inputs
from tierwise.cli import main
from tierwise.queries.index import get_all_queries
from tierwise.sources.published import Published
from tierwise.sources.tables import VersionedTable


def test_list_prints_query_descriptions(capsys):
    assert main(["list"]) == 0
    assert "upgrade_candidates: The ten customers closest" in capsys.readouterr().out


def test_docs_match_query_docstrings():
    markdown = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    documented_queries = dict(
        re.findall(r"^\| `(\w+)` \| (.*) \|$", markdown, re.MULTILINE)
    )
    assert documented_queries == {
        name: query.__doc__ for name, query in get_all_queries().items()
    }


def test_loads_rules_from_file(spark, tmp_path):
    rules_path = tmp_path / "rules.json"
    rules_path.write_text(json.dumps({"tier_labels": ["Low", "High"]}))
    input_dir = write_inputs(tmp_path / "in", [{"wealth": 1.0}, {"wealth": 2.0}])
    assert main(["enrich", input_dir, str(tmp_path), "--rules", str(rules_path)]) == 0
    enriched_df = Published(spark, f"{tmp_path}/enriched").read()
    assert_rows_equal(enriched_df.select("tier_label"), [("Low",), ("High",)])
    assert (
        main(
            [
                "query",
                "tier_ladder",
                input_dir,
                f"{tmp_path}/ladder",
                "--rules",
                str(rules_path),
            ]
        )
        == 0
    )
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/ladder").select("tier_label"),
        [("Low",), ("High",)],
    )
    with pytest.raises(SystemExit, match="2"):
        main(["query", "null_profile", input_dir, "--rules", str(rules_path)])


def test_workbook_stream_applies_custom_header_mapping(spark, tmp_path, caplog):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.xlsx").write_bytes(
        build_workbook(sheet(header_row("Assets"), row_xml(2, value_cell(5))))
    )
    (tmp_path / "headers.json").write_text(json.dumps({"wealth": "Assets"}))
    dir_args = [f"{tmp_path}/in", str(tmp_path)]
    assert (
        main(
            ["stream", "workbooks", *dir_args, "--headers", f"{tmp_path}/headers.json"]
        )
        == 0
    )
    assert_rows_equal(
        VersionedTable(spark, f"{tmp_path}/arrived_rows").read().select("wealth"),
        [(5.0,)],
    )
    assert "tenure is absent" in caplog.text


def test_exports_query_result_as_xlsx(spark, awkward_dir, tmp_path):
    assert (
        main(["query", "sentinel_rows", awkward_dir, str(tmp_path), "--format", "xlsx"])
        == 0
    )
    assert list(tmp_path.glob("*.xlsx"))


def test_fails_when_directory_has_no_workbooks(spark, tmp_path, caplog):
    assert main(["workbooks", str(tmp_path), str(tmp_path / "out")]) == 1
    assert f"no .xlsx file in {tmp_path}" in caplog.text


def test_fails_when_input_table_is_missing(spark, tmp_path, caplog):
    assert main(["clean", str(tmp_path), str(tmp_path / "out")]) == 1
    assert f"no table portfolio_rows.parquet in {tmp_path}" in caplog.text


def test_lists_current_and_superseded_folders(spark, tmp_path, capsys):
    for _ in range(2):
        VersionedTable(spark, str(tmp_path)).replace(spark.range(1))
    assert main(["folders", str(tmp_path)]) == 0
    assert capsys.readouterr().out.splitlines() == [
        f"current\tfile:{tmp_path}/00000002-full",
        f"superseded\tfile:{tmp_path}/00000001-full",
    ]


@pytest.mark.parametrize(
    "arguments",
    [["stream", "crossings", "in", "out"], ["clean", "in", "out", "--rules", "absent"]],
)
def test_rejects_invalid_arguments(arguments):
    with pytest.raises(SystemExit, match="2"):
        main(arguments)
