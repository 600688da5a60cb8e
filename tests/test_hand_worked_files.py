"""Tests that run queries on small input files and compare the output with manually computed results.

All input lines, including the malformed ones, are synthetic.
"""

from datetime import date

import pytest

from reelstar.queries.catalogue import discover_queries
from tests.support import assert_same_rows, collect_sorted_rows, write_dataset

FIRST_RATING_FILE_LINES = [
    "1:",
    "10,5,2005-01-01",
    " ",
    "20,x,2005-01-01",
    "20,9,2005-01-02",
    "two:",
    "30,4,2005-01-01",
    "3:",
]
SECOND_RATING_FILE_LINES = [
    "40,2,2004-12-31",
    " 001: ",
    "+10,3,2005-01-01\r",
    "20,4",
    "30,4,2005-02-30",
    "y,4,",
    "20,4,2005-01-02",
]
TITLE_LINES = [
    '1,2003,Café, "Noir"',
    "2,NULL, Padded ",
    "3,1999",
    "x,2000,No id",
    "1,2004,Again",
    "4,199900,Far",
    "5,,",
]

EXPORT_LINES = {
    "movie_csv": [
        "movie_id,year_of_release,title",
        '1,2003,"A, ""B"""',
        '2,,""',
        "1,2004,C",
        "3,40000,D",
        "4,2001,",
    ],
    "user_csv": ["customer_id", "10", "010", "", "30"],
    "date_csv": [
        "date_key,full_date,year,quarter,month,day,week_of_year",
        "20070906,2007-09-06,2007,3,9,6,36",
        "20070907,2007-09-31,2007,3,9,7,36",
    ],
    "fact_csv": [
        "customer_id,movie_id,date_key,rating_value",
        *[
            "10,1,20070906,9",
            "10,1,20070906.0,4\r",
            "10,1,20070906,5",
            "20,3,20070907,1",
            "10,2,20070906,3.5",
        ],
    ],
}

EXPECTED_ROWS = {
    "etl_row_reconciliation": [
        (1, 8, 1, 3, 2, 0, 0, 1, 0, 1),
        (2, 7, 0, 2, 1, 1, 1, 0, 1, 1),
    ],
    "read_rating_blocks": [
        (1, 1, 1, 10, 5, "2005-01-01"),
        (2, 1, 1, 20, 9, "2005-01-02"),
        (3, 2, None, 40, 2, "2004-12-31"),
        (4, 2, 1, 10, 3, "2005-01-01"),
        (5, 2, 1, 30, 4, "2005-02-30"),
        (6, 2, 1, 20, 4, "2005-01-02"),
    ],
    "quarantine_malformed_lines": [
        (1, 4, "bad_rating", 1, "20,x,2005-01-01"),
        (1, 6, "bad_header", 6, "two:"),
        (1, 7, "in_bad_block", 6, "30,4,2005-01-01"),
        (2, 4, "field_count", 2, "20,4"),
        (2, 6, "bad_customer", 2, "y,4,"),
    ],
    "rating_block_inventory": [
        (1, 1, 1, 2, 1, 1, 2),
        (1, 8, 3, 0, 0, 1, 1),
        (2, 2, 1, 3, 2, 2, 2),
    ],
    "etl_strict_run": [
        ("ratings", 1, 4, 1, True),
        ("ratings", 2, 4, 2, False),
        ("titles", 0, 4, 2, False),
    ],
    "build_dim_pelicula": [
        (1, 1, 2003, 'Café, "Noir"'),
        (2, 2, 1800, "Padded"),
        (3, 1, 2004, "Again"),
        (4, 4, 199900, "Far"),
        (5, 5, 1800, ""),
    ],
    "title_row_reconciliation": [(7, 1, 1, 1, 1, 3, 2)],
    "upsert_movie_catalog": [
        (1, 'Café, "Noir"', 2003, "updated"),
        (2, "Padded", 1800, "unchanged"),
        (5, "", 1800, "inserted"),
        (7, "Old", None, "untouched"),
    ],
    "load_movie_export": [(1, 'A, "B"', 2003), (2, "", None)],
    "load_fact_export": [(10, 1, 20070906, 4), (20, 3, 20070907, 1)],
    "warehouse_load": [
        ("Dimensión Película", 2, 3),
        ("Dimensión Usuario", 2, 2),
        ("Dimensión Fecha", 1, 1),
        ("Tabla Hechos Rating", 2, 3),
    ],
    "foreign_key_audit": [(20, 3, 20070907, 1, True, True, True)],
    "unused_dimension_rows": [("dim_pelicula", 2), ("dim_usuario", 30)],
    "export_flat_ratings": [
        (
            10,
            1,
            20050101,
            5,
            True,
            'Cafe, "Noir"',
            2003,
            date(2005, 1, 1),
            2005,
            1,
            1,
            1,
            53,
        ),
        (10, 9, 20050230, 3, False, *[None] * 8),
    ],
}


@pytest.fixture(scope="module")
def few_lines(tmp_path_factory):
    def build_line_rows(*files):
        return [
            (file_no, *numbered_line)
            for file_no, lines in enumerate(files, 1)
            for numbered_line in enumerate(lines, 1)
        ]

    tables = {
        "rating_lines": build_line_rows(
            FIRST_RATING_FILE_LINES, SECOND_RATING_FILE_LINES
        ),
        "title_lines": [
            (line_no, line.encode("latin-1"))
            for line_no, line in enumerate(TITLE_LINES, 1)
        ],
        "stored_movies": [
            (1, 'Cafe, "Noir"', 2003),
            (2, "Padded", 1800),
            (7, "Old", None),
        ],
        "stored_ratings": [(10, 1, 20050101, 5), (10, 9, 20050230, 3)],
        **{name: build_line_rows(lines) for name, lines in EXPORT_LINES.items()},
    }
    return write_dataset(tmp_path_factory.mktemp("few_lines"), tables)


@pytest.mark.parametrize("name", EXPECTED_ROWS)
def test_query_matches_manually_computed_rows(spark, few_lines, name):
    assert_same_rows(
        collect_sorted_rows(discover_queries()[name](spark, few_lines)),
        EXPECTED_ROWS[name],
    )
