"""Tests for the batch jobs on handwritten files. All input lines, including the malformed ones, are synthetic."""

import csv
import random
import re
from pathlib import Path

import pytest

from reelstar import cli
from reelstar.functions.text import LATIN_1
from reelstar.operators import ordering
from reelstar.operators.tables import create_literal_df
from reelstar.plans.staging import with_full_date
from reelstar.plans.star import build_fact_rows
from reelstar.schema import FACT_RATING
from reelstar.sources.block_files import (
    parse_first_records,
    parse_numbered_records,
    write_rating_files,
)
from reelstar.sources.text_files import LINE_SCHEMA, read_lines
from tests.support import collect_sorted_rows, list_visible_files, write_text

FIRST_FILE = ["1:", "10,5,2005-01-01", "20,3,2003-12-29", "", "30,4,2004-02-29"]
FIRST_FILE += ["2:", "10,4,2005-01-01", "20,4,2005-09-06", "3:"]
SECOND_FILE = [
    "50,2,2002-07-04",
    "4:",
    "10,1,2005-09-06",
    "10,2,2005-09-06",
    "40,5,2005-02-30",
]
SECOND_FILE += ["30,9,2004-02-29", "99:", "20,5,2005-09-06"]
TITLES = [
    "1,2003,Plain Title",
    "2,NULL,Commas, In, Title",
    '3,1999.0,The "Quoted" One',
    "4,2001,  Café Noir",
]
TITLES += ["5,2004", "6,,"]


def write_raw_files(
    directory: Path, first=FIRST_FILE, second=SECOND_FILE, titles=TITLES
):
    rating_paths = [
        write_text(directory / "z.txt", first),
        write_text(directory / "a.txt", second),
    ]
    return rating_paths, write_text(directory / "titles.csv", titles)


def read_exported_rows(export_dir: Path, table) -> list[list[str]]:
    """Read an export's data rows with Python's CSV reader, independently of Spark, and check each file's header."""
    rows = []
    for path in list_visible_files(export_dir / f"{table.name}.csv"):
        with path.open(encoding="utf-8", newline="") as file:
            header, *data_rows = csv.reader(file)
        assert header == table.export_columns
        rows += data_rows
    return rows


def test_record_limit_scans_further_when_leading_lines_have_too_few_records(
    spark, monkeypatch
):
    monkeypatch.setattr(ordering, "LINE_CHUNK_BITS", 2)
    texts = [
        "1:",
        *(text for customer in range(30) for text in [f"{customer},3,x", *[""] * 11]),
    ]
    lines_df = create_literal_df(
        spark, [(1, line_no, text) for line_no, text in enumerate(texts)], LINE_SCHEMA
    )
    first_records_df = parse_first_records(lines_df, 4).select(
        "seq", "movie_id", "customer_id"
    )
    assert collect_sorted_rows(first_records_df) == [
        (customer + 1, 1, customer) for customer in range(4)
    ]


def test_rating_files_keep_movie_blocks_intact_and_round_trip(spread_spark, tmp_path):
    facts = [
        (customer, 1 if customer % 3 else customer, 20050101 + customer % 9, 4)
        for customer in range(90)
    ]
    facts_df = create_literal_df(
        spread_spark, [*facts, (1, 777, 20050230, 1)], FACT_RATING.schema
    )
    write_rating_files(facts_df, str(tmp_path), files=2)
    paths = list(map(str, list_visible_files(tmp_path)))
    assert (tmp_path / "ratings_3.txt").read_text().count(":") == 1
    headers = [
        line
        for path in list_visible_files(tmp_path)
        for line in path.read_text().split()
        if ":" in line
    ]
    assert sorted(headers) == sorted({f"{movie}:" for _, movie, *_ in facts})
    parsed_df = build_fact_rows(
        with_full_date(parse_numbered_records(read_lines(spread_spark, paths, LATIN_1)))
    )
    assert collect_sorted_rows(FACT_RATING.typed(parsed_df)) == facts


def test_cli_runs_each_pipeline_step(spark, tmp_path, capsys, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda cores, settings: spark)
    rating_paths, titles_path = write_raw_files(
        tmp_path, second=["broken", "4:", "10,9,2005-01-01"]
    )
    etl_args = [
        "etl",
        "--ratings",
        *rating_paths,
        "--titles",
        titles_path,
        "--output",
        f"{tmp_path}/out",
    ]
    assert cli.main(etl_args) == 1
    assert "line 1 of ratings file 2" in capsys.readouterr().err

    assert cli.main([*etl_args, "--skip-malformed"]) == 0
    assert (
        cli.main(
            ["load", "--exports", f"{tmp_path}/out", "--warehouse", "catalog:from_cli"]
        )
        == 0
    )
    assert re.search(r"\|fact_rating *\|1 *\|.*\|range", capsys.readouterr().out)
    assert (
        cli.main(
            [
                "report",
                "--warehouse",
                "catalog:from_cli",
                "--output",
                f"{tmp_path}/reports",
            ]
        )
        == 0
    )
    assert spark.read.parquet(f"{tmp_path}/reports/top_movies").count() == 2
    assert cli.main(["list"]) == 0
    stdout = capsys.readouterr().out
    assert "Commas, In, Title" in stdout and "report_top_movies" in stdout
