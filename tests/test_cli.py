"""End-to-end tests for the command-line interface."""

import pytest
from tallyard.cli import main
from tallyard.streaming.articles import RANKING
from tallyard.streaming.target import StreamTarget
from tests.builders import make_dump_line, write_lines
from tests.comparing import collect_sorted_rows

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture
def dump(tmp_path):
    return write_lines(
        tmp_path / "dump/a.dat",
        make_dump_line("A", "Go Zig"),
        make_dump_line("B", "Zig"),
    )


@pytest.fixture
def export(tmp_path):
    # The last line is intentionally malformed.
    return write_lines(tmp_path / "export/a.csv", "1,1,,,0,Go", "2,2,,1,12", "1,3")


def test_rank_languages(spark, dump, tmp_path):
    output_path = f"{tmp_path}/ranking"
    assert (
        main(
            [
                "rank-languages",
                dump,
                "--languages",
                "Go",
                "Zig",
                "--output",
                output_path,
            ]
        )
        == 0
    )
    assert collect_sorted_rows(spark.read.parquet(output_path)) == [
        ("Go", 1, 1, 2),
        ("Zig", 2, 2, 1),
    ]


def test_dump_with_custom_offsets(spark, tmp_path):
    dump = write_lines(
        tmp_path / "dump/a.dat", "<page><title></title><text>Go Zig</text></page>"
    )
    options = ["--languages", "Zig", "--head", "13", "--tail", "14"]
    assert (
        main(["rank-languages", dump, *options, "--output", f"{tmp_path}/ranking"]) == 0
    )
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/ranking")) == [
        ("Zig", 1, 1, 1)
    ]
    assert main(["watch", "ranking", dump, f"{tmp_path}/job", *options]) == 0
    assert collect_sorted_rows(
        StreamTarget(f"{tmp_path}/job").store(spark).read(RANKING)
    ) == [("Zig", 1, 1)]
    assert (
        main(["load", "articles", dump, f"{tmp_path}/store", "--strict", *options[2:]])
        == 0
    )


def test_cluster_questions(export, capsys):
    args = ["cluster-questions", export, "--languages", "Go", "--clusters", "1"]
    assert main(args) == 0
    assert capsys.readouterr().out.splitlines()[-1].split() == [
        "12",
        "Go",
        "(100.0%)",
        "1",
    ]
    assert main([*args, "--check-only"]) == 0
    assert "malformed_line" in capsys.readouterr().out
    assert main([*args, "--strict"]) == 1
    assert "1 malformed lines" in capsys.readouterr().err


def test_time_use_report(tmp_path, capsys):
    header = "case_id,telfs,tesex,teage,t010101,t020101,t050101,t180501"
    input_dir = write_lines(tmp_path / "a.csv", header, "1,1,2,40,480,60,420,30")
    assert main(["time-use-report", input_dir, "--rules", "documented"]) == 0
    assert (
        capsys.readouterr().out.split()[-6:]
        == "working female active 8.0 7.5 1.0".split()
    )


def test_load(export, tmp_path, capsys):
    for expected in (
        "1 files, 3 lines, 1 quarantined\n",
        "0 files, 0 lines, 0 quarantined\n",
    ):
        assert main(["load", "postings", export, f"{tmp_path}/store"]) == 0
        assert capsys.readouterr().out == expected


def test_watch(spark, dump, tmp_path):
    target_path = f"{tmp_path}/job"
    options = ["--languages", "Zig", "--batch-bytes", "10"]
    assert main(["watch", "ranking", dump, target_path, *options]) == 0
    assert collect_sorted_rows(
        StreamTarget(target_path).store(spark).read(RANKING)
    ) == [("Zig", 2, 1)]


def test_missing_input_reports_error(tmp_path, capsys):
    assert main(["time-use-report", f"{tmp_path}/nowhere"]) == 1
    assert "the time-use data is missing" in capsys.readouterr().err


def test_existing_output_is_not_overwritten(dump, tmp_path, capsys):
    output_path = write_lines(tmp_path / "output/keep.txt", "keep")
    assert main(["rank-languages", dump, "--output", output_path]) == 1
    assert "already exists" in capsys.readouterr().err
    assert (tmp_path / "output/keep.txt").exists()
