"""The command that runs layer stages."""

from __future__ import annotations

import json

import pytest

from citylayers.__main__ import main, parse_arguments
from citylayers.plans.inputs import table_path


def reported(capsys) -> list[tuple]:
    lines = capsys.readouterr().out.splitlines()
    return [tuple(json.loads(line).values()) for line in lines if line.startswith("{")]


def test_each_command_works_from_what_is_stored(spark, small_dir, scratch_dir, capsys):
    options = ["--root", scratch_dir, "--exports", table_path(small_dir, "request_csv_lines")]
    main(["silver", *options])
    assert reported(capsys) == [("silver", "skipped", None)]
    single = []
    for stage in ("bronze", "silver", "gold"):
        main([stage, *options])
        single += reported(capsys)
    assert [row[:2] for row in single] == [("bronze", "written"), ("silver", "written"), ("gold", "written")]
    main(["all", *options])
    assert reported(capsys) == single


def test_arguments_name_stages_and_tables():
    stages, cfg = parse_arguments(["all", "--root", "/lake", "--exports", "/in", "--layout", "csv", "--format", "versioned"])
    assert stages == ["bronze", "silver", "gold"]
    assert (cfg.raw_exports, cfg.raw_layout, cfg.table_format, cfg.silver) == ("/in", "csv", "versioned", "/lake/silver/service_requests")
    with pytest.raises(SystemExit):
        parse_arguments(["platinum", "--root", "/lake"])
