"""A small edge-case dataset. All data is synthetic, including the malformed lines."""

import random
from datetime import date, timedelta

LOWEST, HIGHEST = -(2**63), 2**63 - 1

RATING_FILES = {
    -3: [
        "50,2,2002-07-04",
        "007:",
        "10,5,2005-01-01",
        "\xa0+11 , 03 ,2005-01-01\x85\r",
        "",
        " \t\x1c",
        "10,9,2004-02-29",
        "10,4,2004-02-29",
        "10,1,2004-02-29",
        "12,3,",
        "12,3, 2005-01-01",
        "12,3,2005-02-30",
        "12,3,0999-12-31",
        f"{HIGHEST},{HIGHEST},9999-12-31",
        f"{LOWEST},1,1000-01-01",
        "8:",
    ],
    2: ["", "\r"],
    10: [
        "x:",
        "10,5,2005-01-01",
        "not a record",
        f" {HIGHEST} :",
        f"{HIGHEST},5,2005-01-01",
        f"{HIGHEST + 1},5,2005-01-01",
        "1_0,5,2005-01-01",
        "\x0010,5,2005-01-01",
        "10,3.0,2005-01-01",
        "10,\xb2,2005-01-01",
        "10,5",
        "10,5,2005-01-01,",
        "1," * 3000,
        "10,5,2005-01-01:",
        "13,5,2005-01-01",
        "7::",
        ":",
        "7:",
        "10,2,2005-01-01",
        "14,2,2003-12-29",
    ],
    2**40: ["15,1,2005-01-01", "-4:", "15,1,2005-01-01"],
}

TITLES = [
    "7,2003,Plain",
    "007,1999,Second entry",
    "8,NULL,Commas, in, title",
    '9,1999.0,The "Quoted" One',
    "10, 2001,  Café Noir\xa0\r",
    "11,2004",
    "12,,",
    "x,2000,Bad id",
    "",
    "13,199900,Year too large",
    "13,32767,Year just fits",
    "14,1234567890,Ten digits",
    "15,2000," + "é" * 256,
    "16,2000," + "é" * 255,
    '17,2000,"',
    '18,2000,""',
    '19,2000,Back\\slash \\" end\\',
    '20,2000,Nul\x00 and\x85 "more"\x00',
    "21,2000,NULL",
    "22,2000," + '", ' * 1500,
    f"{HIGHEST},0001,#Hash",
    "-4,2000,Same",
]

MOVIE_CSV = [
    '"movie_id","year_of_release","title"',
    '1,2000,"Plain"\r',
    '1.0,2001,"Repeat"',
    '2,,""',
    "3,1800,NULL",
    '"4","1999","Quoted, numbers"',
    '5,2000,"Say ""hi"", \\"',
    '6,2000,Stray "quote"',
    '6,2000,"Open',
    '6,2000,"Closed" ',
    "6,2000,",
    "6,2000,a,b",
    '6,32768,"Year"',
    '6,NULL,"Year"',
    ' 6,2000,"Padded"',
    '7,-32768,"' + "\U0001f3ac" * 255 + '"',
    '8,2000,"' + "x" * 256 + '"',
    '9,2000,"' + '""' * 4000 + '"',
    '10,2000,"  spaced\u2028 "',
    "",
]

DATE_CSV = [
    "date_key,full_date,year,quarter,month,day,week_of_year",
    "20070906,2007-09-06,2007,3,9,6,36",
    "20070906.0,2007-09-07,2006,3,9,6,36",
    "-5,2007-09-06,-1,127,-128,6,36",
    "20070230,2007-02-30,2007,1,2,30,9",
    "20070101,2007-01-01,2007,1,1,1,128",
    "20070102,2007-01-02,2007,1,1,,1",
]

FACT_CSV = {
    1: [
        "1,1,20070906,5",
        "1,1,20070906,9",
        "1,1.0,20070906.0,4\r",
        "2,99,-5,+3",
        f"{HIGHEST},2,2147483647,1",
        "3,2,2147483648,1",
        "3,2,20070906,128",
        "3,2,20070906,3.5",
        "3,2,20070906,3.00",
        '"3",2,20070906,3',
        "3,2,20070906,3 ",
        "3,2,20070906",
        "\r",
    ],
    9: ["only a header"],
    10: ["", "01,1,20070906,2", "4,1,20070230,2"],
}

STORED_MOVIES = [
    (1, "Amélie", 2001),
    (2, "AMELIE  ", 1990),
    (3, "Ame\u0301lie", 1999),
    (4, " Amelie", None),
    (5, "Ame-lie", 1800),
    (6, "", 1890),
    (7, "Plain", None),
    (8, " ", 2000),
    (9, "NULL", 1985),
    (10, "null", 1985),
    (11, "\U0001f3ac" * 255, 2005),
    (12, "Straße", 1995),
    (13, "STRASSE", 1995),
    (14, "Amélie", 1960),
    (-4, "Same", 2000),
    (LOWEST, "Ёлка", 2003),
]

NONSTANDARD_DATES = [
    None,
    "",
    "2005-02-30",
    " 2005-01-01",
    "2005-1-1",
    "2005/01/01",
    "20050101",
    "01/02/2005",
]
NONSTANDARD_DATES += [
    "13/01/2005",
    "0000-00-00",
    "2005-01-01 00:00:00",
    "2005-01-1T",
    "２００５-01-01",
    "2005-01-01\n",
]
BOUNDARY_DATES = ["1000-01-30", "1582-10-10", "2004-02-29", "2003-12-29", "9999-12-01"]


def build_edge_case_tables() -> dict[str, list[tuple]]:
    return {
        "rating_lines": _build_line_table(RATING_FILES),
        "title_lines": [
            (7 * i - 20, text.encode("latin-1")) for i, text in enumerate(TITLES)
        ],
        "staged_ratings": _generate_staged_ratings(),
        "movie_csv": _build_line_table({1: MOVIE_CSV}),
        "user_csv": _build_line_table({0: ["customer_id", "1", "2"]}),
        "date_csv": _build_line_table({1: DATE_CSV}),
        "fact_csv": _build_line_table(FACT_CSV),
        "stored_ratings": _generate_stored_ratings(),
        "stored_movies": STORED_MOVIES,
        "probe_lines": _build_line_table(
            {
                1: [
                    "1",
                    "1:",
                    "1",
                    " 2\t",
                    "2",
                    "3,x",
                    "u4",
                    "x:",
                    "5",
                    "2:",
                    *map(str, range(9)),
                    "900:",
                    "901",
                ]
            }
        ),
        "qualifying_lines": _build_line_table(
            {
                1: ["1,a", "1:", "1,2005-01-01", " 1 ,", "777,x", "u4,x", "x:", "5,x"],
                5: ["888:", "2,x", "3", "2:"],
            }
        ),
    }


def _build_line_table(files: dict[int, list[str]]) -> list[tuple]:
    """Build one row per line. Line numbers start below zero and have wide gaps so that blocks span several chunks."""
    return [
        (file_no, 30_000 * i - 70_000, text)
        for file_no, lines in files.items()
        for i, text in enumerate(lines)
    ][::-1]


def _generate_staged_ratings() -> list[tuple]:
    rng = random.Random(1)
    customers = [LOWEST, HIGHEST, *range(28)]
    movies = [LOWEST, HIGHEST, *range(1, 23)]

    def random_date() -> date:
        return date(2003, 11, 1) + timedelta(rng.randrange(500))

    ratings = [
        (movie, customer, rng.randint(1, 5), random_date().isoformat())
        for customer in customers
        for movie in rng.choices(movies, k=36)
    ]
    ratings += [(1, 1, rng.randint(0, 6), "2004-06-01") for _ in range(500)]
    ratings += [(2, customer, 5, "2004-06-01") for customer in range(20)]
    ratings += [(30, customer, 4, "2004-07-01") for customer in range(12)]
    ratings += [(3, 40, 3, text) for text in NONSTANDARD_DATES + BOUNDARY_DATES]
    ratings += [
        (None, 41, 3, "2001-01-01"),
        (3, None, 3, "2001-01-02"),
        (3, 42, None, "2001-01-03"),
    ]
    ratings += [
        (900, 901, 2, "2004-01-01"),
        (900, 901, 3, "2004-01-31"),
        (900, 901, 4, "2004-03-02"),
    ]
    rng.shuffle(ratings)
    sequence_numbers = [LOWEST, *range(-5000, 1000 * (len(ratings) - 7), 1000), HIGHEST]
    return [
        (seq, random_date(), *rating)
        for seq, rating in zip(sequence_numbers, ratings, strict=True)
    ]


def _generate_stored_ratings() -> list[tuple]:
    rng = random.Random(2)
    date_keys = [
        20031229,
        20040229,
        20040601,
        20041001,
        20041231,
        20050101,
        20050102,
        20050110,
        20010505,
    ]
    date_keys += [
        20050229,
        20040000,
        20049999,
        20041301,
        19000229,
        0,
        -20040101,
        2**31 - 1,
        15821010,
    ]
    fact_keys = {
        (
            rng.choice([LOWEST, HIGHEST, *range(12)]),
            rng.choice([LOWEST, 1, 1, *range(18)]),
            rng.choice(date_keys),
        )
        for _ in range(700)
    }
    return [(*key, rng.randint(1, 5)) for key in sorted(fact_keys)]
