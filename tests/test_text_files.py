import gzip

import pytest

from reelstar.functions.text import LATIN_1, UTF_8
from reelstar.operators.tables import create_literal_df
from reelstar.sources import filesystem
from reelstar.sources.text_files import (
    LINE_SCHEMA,
    read_folder,
    read_lines,
    write_files,
    write_parts,
)
from tests.support import collect_sorted_rows, list_visible_files, write_text

COLUMNS = ["file_no", "line_no", "line_text"]


def make_sample_lines(label, count):
    return [f"{label} é{number}" * (number % 5) for number in range(count)]


def enumerate_file_lines(files):
    return sorted(
        (file_no, i, text)
        for file_no, lines in files.items()
        for i, text in enumerate(lines, start=1)
    )


@pytest.mark.parametrize("session", ["spark", "spread_spark"])
def test_lines_follow_path_order_regardless_of_input_splits(request, session, tmp_path):
    files = {
        1: make_sample_lines("z", 200),
        2: [],
        3: ["x" * 2000, *make_sample_lines("a", 150)],
    }
    paths = [
        write_text(tmp_path / name, files[file_no])
        for file_no, name in [(1, "z z%20+é.txt"), (2, "m"), (3, "a/b")]
    ]
    lines_df = read_lines(request.getfixturevalue(session), paths, LATIN_1)
    assert collect_sorted_rows(lines_df.select(COLUMNS)) == enumerate_file_lines(files)


def test_line_numbers_are_stable_when_split_size_changes_between_actions(
    spark, tmp_path
):
    session = spark.newSession()
    lines = make_sample_lines("a", 300)
    lines_df = read_lines(session, [write_text(tmp_path / "a.txt", lines)], LATIN_1)
    session.conf.set("spark.sql.files.maxPartitionBytes", "700")
    assert collect_sorted_rows(lines_df.select(COLUMNS)) == enumerate_file_lines(
        {1: lines}
    )


def test_every_latin_1_character_is_decoded(spark, tmp_path):
    text = "".join(chr(code) for code in range(256) if chr(code) not in "\r\n")
    lines_df = read_lines(spark, {7: write_text(tmp_path / "all.txt", [text])}, LATIN_1)
    assert collect_sorted_rows(lines_df.select(COLUMNS)) == [(7, 1, text)]


def test_read_lines_handles_gzip_duplicate_paths_and_missing_trailing_newline(
    spark, tmp_path
):
    (tmp_path / "a.gz").write_bytes(gzip.compress(b"one\r\n\r\nthree"))
    lines_df = read_lines(spark, [str(tmp_path / "a.gz")] * 2, LATIN_1)
    assert collect_sorted_rows(lines_df.select(COLUMNS)) == enumerate_file_lines(
        {1: ["one", "", "three"], 2: ["one", "", "three"]}
    )


def test_folder_of_part_files_is_read_as_one_logical_file(spread_spark, tmp_path):
    for name, lines in {
        "f10/part-100000": ["c"],
        "f10/part-99999": ["a", "b"],
        "f9 +%": ["d"],
    }.items():
        write_text(tmp_path / name, lines)
    lines = read_folder(spread_spark, f"{tmp_path}/", UTF_8).select(
        "file_name", *COLUMNS
    )
    assert collect_sorted_rows(lines) == [
        ("f10", 2, 1, "a"),
        ("f10", 2, 2, "b"),
        ("f10", 2, 3, "c"),
        ("f9 +%", 1, 1, "d"),
    ]


def test_part_files_are_read_recursively(spark, tmp_path):
    for name, lines in {"b/1": ["second"], "a/deep/1": ["first"]}.items():
        write_text(tmp_path / name, lines)
    lines = read_lines(spark, [str(tmp_path)], UTF_8)
    assert collect_sorted_rows(lines.select(COLUMNS)) == [
        (1, 1, "first"),
        (1, 2, "second"),
    ]


def test_paths_are_not_expanded_as_globs(spark, tmp_path):
    path = write_text(tmp_path / "ratings[1].txt", ["line"])
    assert collect_sorted_rows(read_lines(spark, [path], UTF_8).select(COLUMNS)) == [
        (1, 1, "line")
    ]
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        read_lines(spark, [f"{tmp_path}/*.txt"], UTF_8)


def test_read_lines_rejects_files_spark_treats_as_hidden(spark, tmp_path):
    with pytest.raises(ValueError, match="skip"):
        read_lines(spark, [write_text(tmp_path / "_ratings.txt", ["line"])], UTF_8)


def test_read_lines_rejects_single_string_as_paths(spark):
    with pytest.raises(TypeError):
        read_lines(spark, "ratings.txt", LATIN_1)


def test_part_files_round_trip(spread_spark, tmp_path):
    rows = enumerate_file_lines(
        {-2: make_sample_lines("a", 5), 30: make_sample_lines("b", 100)}
    )
    paths = write_parts(
        create_literal_df(spread_spark, rows[::-1], LINE_SCHEMA), str(tmp_path), LATIN_1
    )
    assert len(list_visible_files(tmp_path / "file_no=30")) > 1
    assert (
        collect_sorted_rows(read_lines(spread_spark, paths, LATIN_1).select(COLUMNS))
        == rows
    )


def test_write_parts_preserves_line_order_with_constant_file_number(spark, tmp_path):
    unordered_df = spark.range(500).selectExpr(
        "0L AS file_no", "pmod(id * 7, 500) AS line_no"
    )
    paths = write_parts(
        unordered_df.selectExpr("*", "string(line_no) AS line_text"),
        str(tmp_path),
        UTF_8,
    )
    assert collect_sorted_rows(
        read_lines(spark, paths, UTF_8).select(COLUMNS)
    ) == enumerate_file_lines({0: map(str, range(500))})


def test_output_folder_is_read_back_in_file_number_order(spark, tmp_path):
    rows = [(file_no, 1, str(file_no)) for file_no in (-10, -2, 0, 9, 10)]
    write_parts(create_literal_df(spark, rows, LINE_SCHEMA), str(tmp_path), UTF_8)
    lines_df = read_folder(spark, str(tmp_path), UTF_8).select("file_no", "line_text")
    assert [text for _, text in collect_sorted_rows(lines_df)] == [
        "-10",
        "-2",
        "0",
        "9",
        "10",
    ]


def test_write_files_overwrites_existing_output(spread_spark, tmp_path):
    write_text(tmp_path / "out_9.txt", ["earlier"])
    files = {1: make_sample_lines("a", 100), 2: ["only"]}
    write_files(
        create_literal_df(spread_spark, enumerate_file_lines(files)[::-1], LINE_SCHEMA),
        str(tmp_path),
        "out_{}.txt",
        LATIN_1,
    )
    output_files = {
        path.name: path.read_text("latin-1").split("\n")[:-1]
        for path in list_visible_files(tmp_path)
    }
    assert output_files == {"out_1.txt": files[1], "out_2.txt": files[2]}


def test_write_files_accesses_part_files_only_on_executors(
    spread_spark, tmp_path, monkeypatch
):
    original_resolve = filesystem._resolve
    driver_paths = []
    monkeypatch.setattr(
        filesystem,
        "_resolve",
        lambda spark, path: driver_paths.append(path) or original_resolve(spark, path),
    )
    rows = enumerate_file_lines(
        {file_no: make_sample_lines("a", 30) for file_no in (-(2**40), 7)}
    )
    write_files(
        create_literal_df(spread_spark, rows, LINE_SCHEMA),
        f"{tmp_path}/a b",
        "out_{}.txt",
        LATIN_1,
    )
    assert len(list_visible_files(tmp_path / "a b")) == 2
    assert [path for path in driver_paths if "file_no=" in path or "out_" in path] == []


@pytest.mark.parametrize("session", ["spark", "spread_spark"])
def test_bom_bytes_are_preserved_as_latin_1_text(request, session, tmp_path):
    bom = "ï»¿"
    sample_lines = make_sample_lines("a", 200)
    file_contents = [
        f"{bom}1:\n2\n",
        f"{bom}1:\r\n2",
        "1:\r\n\r\n\r\n2\r\n",
        "a\rb\r\rc\r",
        bom + "\r\n".join(sample_lines),
    ]
    for file_no, text in enumerate(file_contents):
        (tmp_path / str(file_no)).write_bytes(text.encode("latin-1"))
    lines_df = read_folder(request.getfixturevalue(session), str(tmp_path), LATIN_1)
    assert collect_sorted_rows(lines_df.select(COLUMNS)) == enumerate_file_lines(
        dict(enumerate(map(str.splitlines, file_contents), start=1))
    )
