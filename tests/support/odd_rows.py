"""Edge-case rows for every raw table. All rows, including the corrupt ones, are synthetic."""

import csv
import io
import json
from datetime import datetime

from tests.support.names import METADATA_COLUMNS

MONEY_TEXTS = [
    "$21.5 million",
    "US$ 1.5 Billion",
    "$3 millon",
    "$3\xa0million",
    "$12,345,678",
    "$10–12 million",
    ["$4 million", "(US)", 7, "$9 million"],
    "$5 million (re-release)",
    "$5 million (1998–99)",
    "$4[1] million",
    "$1,234.56",
    "$1.234",
    "$1.234.567",
    "$1,234 million",
    "$1,234,567 million",
    "$500",
    "£3 million",
    "$5. million",
    "$\xa07\u2009million",
    "$1,234\xa0million",
    "$٣ million",
    "$1 million\n2000-01",
    "$1 million\r2000-01",
    "$2 million-Plus",
    "",
    [],
    None,
    5000000,
    True,
    {"usd": "$1 million"},
]
DATE_TEXTS = [
    "July 18, 1990",
    "1990-07-18",
    "1990/07/18",
    ["March\xa015,\xa02001", "(", "2001-03-15", ")"],
    "July 1990",
    "18 July 1990",
    "july 18, 1990",
    "July 4, 1996",
    "July 04, 1996",
    "1996-07-04",
    "1989 (festival) July 18, 1990",
    "February 30, 1999",
    "February 29, 2000",
    "1999-13-15",
    "1999-00-15",
    "0000",
    "May 0, 2001",
    "0001-01-10",
    "June\xa013,\xa02009",
    "١٩٩٠",
    "1582-10-10",
    "1990507618",
    "1990😀07😀18",
    "1990\n07-18",
    "1990\r07,18",
    "123456",
    "TBA",
    "",
    None,
    1990,
]
DURATION_TEXTS = [
    "102 minutes",
    "102 min",
    "1 hour 42 minutes",
    "1h 42m",
    "2 hours",
    ["95 minutes", "110 minutes (extended)"],
    "90–95 minutes",
    "1 hour, 30 minutes",
    "1.5 hours",
    "102 Minutes",
    "unknown",
    "0 minutes",
    "88\xa0minutes",
    "90 minutes\n",
    "77\xa0minutes",
    " minutes",
    "99999999999999999999 m",
    "",
    [],
    None,
    95,
]


def make_title_id(number: int) -> str:
    return f"tt{9_000_000 + number}"


def page(number, **fields) -> dict:
    """Build a film infobox record. Underscores in `fields` keys become spaces, except in `imdb_link`."""
    defaults = {
        "url": f"u{number}",
        "title": f"Film {number}",
        "year": 2000,
        "Directed by": "Ann Ode",
    }
    overrides = {
        name.replace("_", " ") if name != "imdb_link" else name: value
        for name, value in fields.items()
    }
    return {
        **defaults,
        "imdb_link": f"https://titles.example/{make_title_id(number)}/",
        **overrides,
    }


def film(number, **fields) -> dict:
    """Build a metadata record with valid defaults, overridden by `fields`."""
    defaults = {
        "adult": "False",
        "id": str(7_000_000_000 + number),
        "imdb_id": make_title_id(number),
        "title": f"Film {number}",
        "budget": "0",
        "revenue": "0",
        "runtime": "0.0",
        "release_date": "2000-05-06",
        "video": "False",
        "genres": "[{'id': 1, 'name': 'Drama'}]",
        "overview": "A tale.",
        "vote_average": "6.5",
        "vote_count": "3",
    }
    return {**dict.fromkeys(METADATA_COLUMNS), **defaults, **fields}


def build_csv_body(*records, line_end="\n") -> str:
    """Serialize records as a metadata CSV with a header. Each record is a dict or a list of any number of fields."""
    buffer = io.StringIO()
    rows = [
        (
            [record[name] for name in METADATA_COLUMNS]
            if isinstance(record, dict)
            else record
        )
        for record in records
    ]
    csv.writer(buffer, lineterminator=line_end).writerows([METADATA_COLUMNS, *rows])
    return buffer.getvalue()


def _pick_cyclic(values, number):
    return values[number % len(values)]


def _build_infobox_texts() -> list[str]:
    pages = [
        page(
            number,
            Box_office=_pick_cyclic(MONEY_TEXTS, number),
            Budget=_pick_cyclic(MONEY_TEXTS, number + 1),
            Release_date=_pick_cyclic(DATE_TEXTS, number),
            Running_time=_pick_cyclic(DURATION_TEXTS, number),
        )
        for number in range(30)
    ]
    pages += [
        page(
            30,
            Director="Loser",
            Directed_by=None,
            Story_by="C",
            Screenplay_by=["B"],
            Released="1999",
            Length=None,
        ),
        page(
            31,
            Release_Date="2006-12-18",
            Release_date="1950",
            Length="1 h",
            Running_time="5 m",
            budget="$1 million",
        ),
        page(
            32,
            Arabic="",
            Hangul=None,
            French=["é", 1],
            Polish={"a": "b"},
            **{"McCune–Reischauer": "e\u0301"},
        ),
        page(33, Arabic=[], alt_titles="own", imdb_id="own", Language=[], title=""),
        page(
            34,
            Arabic=7,
            alt_titles=None,
            Language=["x"],
            title=" ",
            **{"": 1, "rec_pos": 2, "a.b`c": 3, "名": [4]},
        ),
        page(
            35,
            Language="x",
            title=None,
            url=None,
            Producer="P",
            Produced_by=["P"],
            Music_by=[None, ["q"], "M[1]"],
        ),
        page(
            36,
            Starring=[" A ", "A", "", "B[2]", "\xa0B\t", "[3]", "C"],
            Directed_by=["Ann Ode", "A", "Ann Ode "],
        ),
        page(37, Starring=["A", "C", "D"], Written_by="A", title=1917),
        page(38, Starring=["A", "C", "D", "E"], url="u37"),
        page(39, Starring="Loner", url=""),
        page(40, Starring=["E", "Ｆ", "😀"], url=""),
        page(36, url="u38"),
        *[page(36, title=f"Edit {edit % 2}") for edit in range(4)],
        page(41, imdb_link=f"{make_title_id(36)}5 {make_title_id(41)}"),
        page(42, **{"No. of episodes": None}),
        page(43, imdb_link=None, title="FILM 1 (Film)", year=2001),
        page(44, imdb_link="nm0000001", title="Fi\u0301lm 2x", url="u1"),
        page(45, imdb_link=7, title="Fi\u0301lm 29!", year=2000.0),
        page(46, imdb_link="TT9000046", title="x", year=1999),
        page(47, imdb_link="", title="?!", year=2000),
        page(48, imdb_link="", title="Film 3", year="2000"),
        page(49, imdb_link="", title="Film 3", year=2**63 - 1),
        page(50, Plot="word " * 6000, Release_date="December 18, 2006"),
    ]
    valid_json = json.dumps(page(60))
    return [
        *(
            json.dumps(fields, ensure_ascii=position % 2 == 0)
            for position, fields in enumerate(pages)
        ),
        json.dumps(page(51), indent=1).replace("\n", "\r\n"),
        json.dumps(page(52, Budget="$1 million"))[:-1]
        + ', "Budget": ["$2 million"], "title": null, "title": "Last"}',
        json.dumps(page(53)).replace("Directed by", "Directed\\u0020by"),
        valid_json[:-1],
        valid_json + " junk",
        valid_json + valid_json,
        f"{valid_json},{valid_json}",
        f"[{valid_json}]",
        json.dumps(valid_json),
        valid_json.replace('"', "'"),
        valid_json.replace("Film 60", "Film\n60"),
        valid_json.replace("2000", "NaN"),
        "",
        " ",
        "null",
        "[]",
        "{}",
        "7",
    ]


def _build_metadata_records() -> list[dict]:
    malformed_companies = (
        """[{'name': "O'Neil, Inc", 'id': 5}, {'name': 'Say "x"'}, {'name': 'unclosed"""
    )
    truncated_fields = dict.fromkeys(METADATA_COLUMNS[9:])
    continuation_row = dict(
        zip(
            METADATA_COLUMNS,
            [" the rest.", "1.5", "[]", "[]", "2001-02-03", "9", "80", "[]", None, "T"],
        )
    )
    return [
        *(
            film(number, release_date=f"{1990 + number % 12}-05-06")
            for number in range(30)
        ),
        film(
            30,
            budget=" +12 ",
            revenue="1e3",
            runtime=".5",
            popularity="3e-06",
            release_date=" 1953-08-14 ",
        ),
        film(
            31,
            budget=None,
            revenue="",
            runtime=None,
            release_date="1953-08-14",
            video="true",
            vote_average="0",
        ),
        film(
            32,
            title="",
            tagline="",
            release_date=None,
            video=None,
            genres=None,
            overview="   ",
        ),
        film(
            33,
            title=None,
            id=None,
            genres="[{'name': ''}, {'name': 'Drama'}, {'name': 'Drama'}, {'name': 'Noir'}]",
        ),
        film(
            34,
            title=" ",
            overview='Say "hi",\r\nthen\\\nleave.\r',
            tagline=" NA ",
            original_language="null",
        ),
        film(35, title=None, production_companies=malformed_companies),
        *(
            film(36, budget="100", revenue=f"10{i}", id=f"7000000{i % 2}36")
            for i in range(5)
        ),
        film(37, budget="10", revenue="10.5", genres="[]", video="True", id=" -5 "),
        film(
            38,
            budget="10",
            revenue="11",
            release_date="2009-12-31",
            genres="[{'name': 'Noir'}, {'name': 'Drama'}]",
        ),
        film(39, adult="True", budget="abc"),
        film(40, adult="false", id="1997-08-20"),
        film(42, adult=None),
        film(43, adult="False "),
        film(44, adult=""),
        film(45, imdb_id=None, title="X"),
        film(46, imdb_id="", title="xy", release_date="1998-01-01"),
        film(
            47,
            imdb_id=f"{make_title_id(1)} ",
            title="Film 1",
            release_date="2001-01-01",
        ),
        film(50, release_date="1964-12-31", budget="-3", overview="word " * 6000),
        film(50, release_date="1965-01-01"),
        *(film(number) for number in (51, 52, 53, 60, 70)),
        film(54, **truncated_fields),
        continuation_row,
        film(55, **truncated_fields),
        film(56, **truncated_fields, overview=None, adult="True"),
        continuation_row,
        continuation_row,
    ]


def _build_ratings() -> list[tuple]:
    movie_a, movie_b = 7_000_000_001, 7_000_000_036
    edge_case_ratings = [
        None,
        float("nan"),
        float("inf"),
        -1.0,
        0.0,
        0.25,
        3.7,
        10.0,
        1e-05,
    ]
    year_2100 = 4_102_444_800
    year_10000 = 253_402_300_800
    year_1 = -62_135_596_800
    edge_case_epochs = [
        None,
        -1,
        0,
        1,
        year_2100 - 1,
        year_2100,
        year_10000 - 1,
        year_10000,
        year_1 - 1,
        2**63 - 1,
    ]
    return [
        *((1, movie_a, rating, 1000) for rating in edge_case_ratings * 2),
        *(
            (2**40 + user, movie_b, 4.0, epoch)
            for user, epoch in enumerate(edge_case_epochs)
        ),
        *(
            (3, movie_a, rating, epoch)
            for rating, epoch in [(1.0, None), (2.0, 5), (4.5, 5), (5.0, 4)]
        ),
        *(
            (4, movie_a + step % 2, 3.0, 86_401 + 1800 * step + step // 3)
            for step in range(8)
        ),
        *((5, movie_b, 2.5, 10**9 + step**3) for step in range(300)),
        *(
            (10 + user, movie, 0.5, 10**9)
            for user in range(25)
            for movie in (-5, movie_a, movie_b)
        ),
        (None, movie_a, 4.0, 9),
        (4, None, 4.0, 86_402),
        (None, None, None, None),
        (None, None, None, None),
    ]


def _build_deliveries(*files) -> list[tuple]:
    """Build delivery rows from (month, body) pairs, assigning file IDs in descending order."""
    return [
        (2**40 - number, datetime(2020, month, 1), body)
        for number, (month, body) in enumerate(files)
    ]


def _build_infobox_files() -> list[tuple]:
    non_objects = [404, None, [page(71)], json.dumps(page(72)), "{}"]
    json_array = json.dumps(
        [page(70, Budget="€5"), *non_objects, {}, page(1), page(73)]
    )
    return _build_deliveries(
        (7, json_array),
        (7, json_array),
        (
            3,
            json.dumps(
                [
                    page(73, title="Earlier", Length="long", New_key=[1.5], Note="{"),
                    page(74),
                ],
                indent=2,
            ),
        ),
        (
            12,
            '[{"Budget": "$1 million", "Budget": 5, "Released": ["soon"], "Box office": []}]',
        ),
        (9, json.dumps([page(75), page(76, imdb_link=None)])),
        *(
            (1, body)
            for body in (
                json_array[:-1],
                json_array + "x",
                json_array + json_array,
                json.dumps(page(77)),
                "[]",
                "",
                "null",
            )
        ),
    )


def _build_metadata_files() -> list[tuple]:
    edge_case_record = film(
        73, overview='a "b",\r\nc\n\nd\\', tagline=" None ", title="NA", vote_count=None
    )
    return _build_deliveries(
        (
            8,
            build_csv_body(
                film(1, budget="5"),
                film(2, adult="True"),
                film(3, imdb_id="tt0000000"),
                film(74),
                film(4),
            ),
        ),
        (
            8,
            build_csv_body(
                film(1, budget="6"), film(1, budget="6", tagline="new"), film(1)
            ),
        ),
        (8, build_csv_body(film(5, adult="True", budget="x"))),
        (
            2,
            build_csv_body(
                edge_case_record,
                [],
                ["  "],
                [""],
                ["False", "short"],
                [*film(75).values(), "extra"],
                line_end="\r\n",
            ),
        ),
        (
            2,
            build_csv_body(
                film(4, adult="True"),
                film(80, adult="True"),
                film(6, title=None),
                film(7, id=None),
            ).strip(),
        ),
        (
            5,
            build_csv_body(
                film(
                    8,
                    budget="1.0",
                    revenue="1e999",
                    runtime="NaN",
                    popularity=" ",
                    id=str(2**63),
                )
            ),
        ),
        (
            5,
            build_csv_body(film(9, release_date="2001-02-30", vote_count="1d"))
            + "\r\n#x\r\n",
        ),
        (5, build_csv_body(film(10, release_date="2001-2-3"))),
        *((6, body) for body in ("", build_csv_body(), build_csv_body().strip())),
    )


def _build_rating_files() -> list[tuple]:
    header = "userId,movieId,rating,timestamp"
    lines = [
        "1,2,3.5,4",
        "1,2,3.5,4",
        "+1,-2,.5e1,004",
        ",,,",
        "",
        " ",
        header,
        "1,2,3",
        "1,2,3,4,",
        '"1",2,3,4',
        "1, 2,3,4",
        "1,2,NaN,4",
        "1,2,3d,4",
        "1.0,2,3,4",
        f"{2**63},2,3,4",
        f"{2**63 - 1},2,5.,4",
        "1,2\r,3,4",
        "#1,2,3,4",
    ]
    return _build_deliveries(
        (4, "\n".join([header, *lines])),
        (4, "\r\n".join([header, *lines, ""])),
        (1, "5,6,1.0,7\n8,9,2.0,10\r"),
        (2, "\n5,6,1.0,7\n"),
        (3, header),
        (3, ""),
    )


# Positions are negative and non-contiguous, so these rows sort first in any table they are appended to.
EDGE_CASE_ROWS = {
    "infoboxes": [
        (-(2**50) + position**5, text)
        for position, text in enumerate(_build_infobox_texts())
    ][::-1],
    "film_metadata": [
        {"row_pos": -(2**50) + position**5, **row}
        for position, row in enumerate(_build_metadata_records())
    ][::-1],
    "ratings": _build_ratings(),
    "infobox_files": _build_infobox_files(),
    "metadata_files": _build_metadata_files(),
    "rating_files": _build_rating_files(),
}
