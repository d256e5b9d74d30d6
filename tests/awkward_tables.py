"""Small input tables full of edge-case values. All data is synthetic."""

import random
from datetime import date, datetime, timedelta

CUSTOMER_IDS = [None, 2442, 2**31, 2**63 - 1, -(2**63), -5, *range(45)]
MOVIE_IDS = [None, 999, 2**40, -3, *range(1, 10)]
RATINGS = [None, -1, 0, 6, *[1, 2, 3, 4, 5] * 5]
DAYS = [
    None,
    date(1969, 12, 31),
    date(2004, 2, 29),
    date(2006, 1, 31),
    date(2011, 12, 30),
]
PREDICTIONS = [
    None,
    float("nan"),
    float("inf"),
    float("-inf"),
    -2.0,
    1.0,
    2.5,
    3.75,
    5.0,
    9.0,
]

MOVIE_ROWS = [
    (1, 1999, "Twin"),
    (2, 2005, "Twin"),
    (3, None, "twin "),
    (4, 1890, None),
    (5, 1961, None),
    (6, 2003, ""),
    (7, 1988, 'The "Zinc" Ferry, Ulmozzock\'s Cut'),
    (8, 1990, "4e7"),
    (9, 1990, "\U0001f3ac"),
    (-3, 1975, "Ａ"),
    (2**40, 2001, "NULL"),
    (77, 2000, "Never rated"),
]

# Synthetic, deliberately malformed `customer,rating,date` lines.
DATA_LINES = [
    "101,4,2004-02-29",
    "101,4,2004-02-29",
    " +102 ,\t1 , 2005-01-03\t\r",
    "-7,5,2005-12-25,extra,fields",
    "9223372036854775807,2147483648,2005-02-30",
    "9223372036854775808,0000000000003,2005-1-3",
    '"103",3.0,2005-06-01 12:30',
    "١٢,6,0000-01-01",
    "104\x0b,1e0,2005-06-01 ",
    "105,9,2005-06-01",
    "106,2,",
    "note: resumed",
    "12:13:",
    ",,",
    ":",
    "",
    " \t\r",
]

# Synthetic, deliberately malformed title lines.
TITLE_LINES = [
    "7,1999,Salt, Sand, and Sea",
    "7,2001,Listed twice",
    "8,NULL,No Year\r",
    ' 9\t, +1988 , The "Quiet" Harbour \\ ',
    "12,1990,Café Nord",
    "13,1990,",
    "14,1990",
    "x,99999999999,NULL",
    " \t\r",
    "",
]


def build_edge_case_tables() -> dict[str, list[tuple]]:
    rng = random.Random(7)
    choice = rng.choice

    def random_timestamp() -> datetime:
        day = datetime(2006, choice([1, 2, 3]), choice([1, 2, 28]))
        return day + timedelta(
            minutes=15 * rng.randrange(9), microseconds=choice([0, 0, 1])
        )

    def random_prediction() -> float | None:
        return choice([choice(PREDICTIONS), rng.uniform(0, 6)])

    ratings = [
        (
            choice(MOVIE_IDS),
            choice(CUSTOMER_IDS),
            choice(RATINGS),
            choice(DAYS),
            choice([1, 2, 7]),
        )
        for _ in range(1500)
    ]
    ratings += [(1, 1, 5, DAYS[2], 1)] * 700 + [(None, None, None, None, 9)]
    ratings += [(1, 1000 + i, 3, date(2006, 2, 1), 1) for i in range(10)]
    feed = [
        (
            event_id,
            choice(MOVIE_IDS),
            choice(CUSTOMER_IDS[:9]),
            choice(RATINGS),
            choice([None, *[random_timestamp()] * 9]),
        )
        + (random_timestamp(),)
        for event_id in range(400)
    ]
    feed.append((400, 1, 1000, 1, datetime(2006, 2, 1), datetime(2006, 2, 2)))
    scores = [
        (
            choice(MOVIE_IDS),
            choice(CUSTOMER_IDS[:12]),
            choice(RATINGS),
            random_prediction(),
            choice(["a", "A", "b "]),
        )
        for _ in range(1500)
    ]
    scores += [(1, 1, None, 3.0, "idle"), *[(1, 5000, 2, 3.0, "constant")] * 2]
    block_files = {
        "a b+c%20.txt": [
            *DATA_LINES,
            "7:",
            *DATA_LINES,
            "8:",
            " 009: \r",
            *DATA_LINES,
            "14:",
        ],
        "_007": [
            "1,1,2001-01-01",
            "55:",
            "2,2,2002-02-02",
            "99999999999999999999:",
            "3,3,",
        ],
        "é:*.gz": [
            "12:",
            "4,4,2004-04-04",
            "14:",
            "5,5,2005-05-05",
            "12:",
            "6,1,2001-01-01",
        ],
    }
    csv_lines = [
        f"{movie_id},{line}" for movie_id in ("7", "", " x") for line in DATA_LINES
    ]
    return {
        "ratings": ratings,
        "movies": MOVIE_ROWS,
        "rating_lines": [
            (file_name, 10 * i - 50, line)
            for file_name, lines in block_files.items()
            for i, line in enumerate(lines)
        ][::-1],
        "title_lines": [
            (i, line.encode("latin-1")) for i, line in enumerate(TITLE_LINES)
        ][::-1],
        "rating_csv_lines": [
            (file_name, i, line)
            for file_name in ("001", "002")
            for i, line in enumerate(["movie,customer,stars,day", "\r", *csv_lines])
        ],
        "rating_feed": feed + feed[::7],
        "score_log": scores,
        "recommendation_requests": [
            (
                request_id,
                choice([31337, 1000, *CUSTOMER_IDS[:8]]),
                choice([None, -1, 0, 1, 3, 2**31 - 1]),
            )
            + (random_timestamp(),)
            for request_id in range(40)
        ],
    }
