"""Rows that probe the edges of every input table. All are made up for the tests, many broken on purpose."""

from datetime import datetime, timedelta
from itertools import count

MAX_INT = 2**31 - 1
MAX_LONG = 2**63 - 1
SKEWED_ID = 77
FIRST_ROW_ID = 10**12

THRESHOLD_PAIR = "abcdefghijklmnopqr", "abcdefghijklmnopqrstu"

STUDENT_LINES = [
    "1,Ann,1990",
    "2,Bo,1995",
    "3,Cy,1989",
    "4,Di,1999",
    "5,Ed,2001",
    "007,,+01995",
    '-8,"Fay\t\\,1991',
    "9,Twice,1999",
    "9,Twice,1999",
    "10,Old,1950",
    "10,Young,2000",
    "11,Gus,1999",
    "12,Hal,1999",
    f"{MAX_LONG},Max,{MAX_INT}",
    f"{-MAX_LONG - 1},Min,1990",
    "",
    " ",
    ",,",
    "id,name,byear",
    "13,Ida,1990,",
    "14;Jo;1990",
    " 15,Kim,1990",
    "16,Lu,1990 ",
    "17,Mo,19.5",
    "١٨,Ned,1990",
    f"{MAX_LONG + 1},Big,1990",
    f"19,Ola,{MAX_INT + 1}",
    "+,Pat,1990",
    "\ufeff20,Quin,1990",
    "21,Ro,1990\u2028",
]
SCORE_LINES = [
    "1,90,85,99",
    "2,90,80,99",
    "3,95,95,95",
    "5,81,81,81",
    "+7,081,+90,99,",
    "-8,999,90,90,late, by post,",
    "9,90,90,90",
    "10,90,90,90",
    "11,99,99,99",
    "11,1,1,1",
    "12,1,1,1",
    "12,99,99,99",
    f"{MAX_LONG},90,90,90",
    f"{-MAX_LONG - 1},90,90,90",
    "12,bad,1,1",
    "",
    "1,2,3",
    "x,1,2,3",
    "6,1,2,",
    "6,1e2,2,3",
    "6,1,2,3 ",
    *[f"{SKEWED_ID},{score},90,90" for score in range(100)],
]
X_TITLES = [
    THRESHOLD_PAIR[0],
    "abaca",
    "acaba",
    "aaa",
    "a",
    "",
    " \t ",
    "\x00 Padded_title_of_some_length\x1f",
    "Inner blank  title of some length",
    "\xa0No_break_space_stays_here",
    "😀😁",
    "😀",
    "Smile_😀_at_the_long_title",
    "Smile_\uffff_at_the_long_title",
    "ΟΔΟΣ_ΑΘΗΝΑΣ",
    "İstanbul_Harbour",
    "--",
    "Tram - Line_7",
    "ha" * 40,
    r"Regex_\1_$0_.*_[brackets]",
    "Both_sides_have_this_title",
    "Both_sides_have_this_titles",
    *[f"{year}_Velmarsh_rowing_championship" for year in range(1990, 2004, 2)],
    *["Placeholder"] * 150,
]
Y_TITLES = [
    THRESHOLD_PAIR[1],
    f"{THRESHOLD_PAIR[1]}v",
    "acaba",
    "abaca",
    "bacab",
    "aaaa",
    "a",
    "Padded_title_of_some_lengths",
    "Inner blank title of some length",
    "No_break_space_stays_here",
    "😀😁",
    "Smile_😁_at_the_long_title",
    "Smile_😀_at_the_long_title😀",
    "Smile_😀_at_the_long_title\uffff",
    "οδοσ αθηνας",
    "i\u0307stanbul-harbour",
    "__",
    "tram_line-7",
    "TRAM LINE 7",
    "ha" * 43,
    r"Regex_\1_$0_.*_[brackets]!",
    "Both_sides_have_this_title",
    "Both_sides_have_this_titles",
    "Placeholder",
    "Marked_at_the_start_of_its_file",
    *[f"{year}_Velmarsh_rowing_championship" for year in range(1991, 2004, 2)],
]


def _timestamp_at(hours):
    return datetime(2025, 3, 1) + timedelta(hours=hours)


def _with_row_ids(rows):
    return [(row_id, *row) for row_id, row in zip(count(FIRST_ROW_ID), rows)]


def _make_line_rows(lines_by_file):
    return _with_row_ids(
        (file_name, line)
        for file_name, lines in lines_by_file.items()
        for line in lines
    )


def _with_duplicates(rows):
    return rows + rows[::3]


def make_edge_case_rows():
    """Return edge-case rows keyed by table name. Their row numbers and IDs do not collide with the sample tables."""
    long_name = "Wilhelmina Oberlindacher"
    long_text = " ".join(f"word{i * i % 977}" for i in range(400))
    students = [
        (1, "Ann", 1990),
        (2, None, 1995),
        (3, "", None),
        (4, "x", 1989),
        (-5, "  Ed\t", MAX_INT),
        (MAX_LONG, "Max", 2000),
        (-MAX_LONG - 1, "Min", 2000),
        (SKEWED_ID, "Walk-in desk", 1999),
        (10, long_name, 1995),
        (11, f"{long_name}abc", 1995),
        (12, f"{long_name}abcdef", 1995),
        (13, f" {long_name}", 1995),
        (14, long_name, 1995),
        (15, long_name, 1996),
        (16, long_name, None),
        (17, long_name, None),
        (18, "abaca", -3),
        (19, "acaba", -3),
        (20, "x", 1989),
    ]
    scores = [
        (1, 90, 85, 99, None),
        (1, 90, 85, 99, ""),
        (2, 99, 99, 99, "a,b"),
        (3, 99, 99, 99, None),
        (4, 99, 99, 99, None),
        (-5, 99, 99, 99, "kept"),
        (-5, 99, None, 99, None),
        (None, 99, 99, 99, None),
        (MAX_LONG, MAX_INT, MAX_INT, MAX_INT, None),
        (-MAX_LONG - 1, -MAX_INT - 1, -MAX_INT - 1, -1, None),
        (10, 1, 1, 1, None),
        (12, 81, 81, 81, None),
        (15, 80, 81, 81, None),
        (99, 90, 90, 90, None),
        *[(SKEWED_ID, 79 + i, 90, 90, None) for i in range(5)],
    ]
    score_sheets = [
        (1, "Ann", 1990, 81, 81, 81, _timestamp_at(0), _timestamp_at(168)),
        (
            1,
            "Ann",
            1990,
            82,
            82,
            82,
            _timestamp_at(0),
            _timestamp_at(168) + timedelta(microseconds=1),
        ),
        (1, "Anne", None, 1, 1, 1, None, _timestamp_at(500)),
        (2, "Bo", 1995, 99, 99, 99, None, _timestamp_at(1)),
        (-5, "Ed", 1, 99, 99, 99, _timestamp_at(5), _timestamp_at(2)),
        (-5, None, None, None, 99, 99, _timestamp_at(6), _timestamp_at(7)),
        (
            MAX_LONG,
            "Max",
            2000,
            -MAX_INT,
            -MAX_INT,
            -MAX_INT,
            _timestamp_at(9),
            _timestamp_at(9),
        ),
        (None, None, None, None, None, None, None, _timestamp_at(9000)),
        (None, f"{long_name}a", 1995, 90, 90, 90, _timestamp_at(3), _timestamp_at(4)),
        (None, long_name, None, 90, 90, 90, _timestamp_at(3), _timestamp_at(4)),
        (99, "bacab", -3, 90, 90, 90, _timestamp_at(3), _timestamp_at(4)),
        (10, f"{long_name}s", 1900, 90, 90, 90, _timestamp_at(3), _timestamp_at(4)),
        *[
            (
                SKEWED_ID,
                f"Guest {n}",
                1990,
                75 + n % 9,
                90,
                90,
                _timestamp_at(n % 50),
                _timestamp_at(n % 300),
            )
            for n in range(700)
        ],
    ]
    student_changes = [
        (1, "delete", None, None, _timestamp_at(2), _timestamp_at(2)),
        (1, "upsert", "Late Ann", 1990, _timestamp_at(1), _timestamp_at(900)),
        (2, "delete", None, None, _timestamp_at(1), _timestamp_at(1)),
        (2, "upsert", None, 1995, _timestamp_at(1), _timestamp_at(0)),
        (3, "correct", "Cy", 1999, _timestamp_at(1), _timestamp_at(1)),
        (12, "upsert", None, 1995, _timestamp_at(1), _timestamp_at(1)),
        (MAX_LONG, "upsert", "Max", None, _timestamp_at(1), _timestamp_at(1)),
        (98, "delete", None, None, _timestamp_at(1), _timestamp_at(1)),
        (99, "upsert", "New", 2005, _timestamp_at(1), _timestamp_at(1)),
        (SKEWED_ID, "delete", "Still named", 1999, _timestamp_at(1), _timestamp_at(1)),
    ]
    title_changes = [
        (
            "s1.txt",
            "remove",
            f" {THRESHOLD_PAIR[0]} ",
            _timestamp_at(1),
            _timestamp_at(1),
        ),
        ("s9.txt", "add", THRESHOLD_PAIR[0], _timestamp_at(0), _timestamp_at(900)),
        ("s2.txt", "add", THRESHOLD_PAIR[1], _timestamp_at(1), _timestamp_at(1)),
        (
            "s1.txt",
            "remove",
            "Both_sides_have_this_title",
            _timestamp_at(1),
            _timestamp_at(1),
        ),
        (
            "s2.txt",
            "remove",
            "Both_sides_have_this_titles",
            _timestamp_at(1),
            _timestamp_at(1),
        ),
        (
            "s1.txt",
            "remove",
            "A_brand_new_title_for_both",
            _timestamp_at(1),
            _timestamp_at(1),
        ),
        (
            "s1.txt",
            "restore",
            "A_brand_new_title_for_both",
            _timestamp_at(1),
            _timestamp_at(1),
        ),
        (
            "s2.txt",
            "add",
            "A_brand_new_title_for_both!",
            _timestamp_at(1),
            _timestamp_at(1),
        ),
        (
            "s2.txt",
            "add",
            "A_brand_new_title_for_both",
            _timestamp_at(1),
            _timestamp_at(1),
        ),
        ("s2.txt", "remove", "Never_listed", _timestamp_at(1), _timestamp_at(1)),
        ("s2.txt", "add", " z ", _timestamp_at(1), _timestamp_at(1)),
        (
            "s2.txt",
            "add",
            "1990_Velmarsh_rowing_championships",
            _timestamp_at(1),
            _timestamp_at(1),
        ),
    ]
    search_phrases = [
        None,
        "",
        "a",
        "bacab",
        "cabac",
        f"\t{THRESHOLD_PAIR[0]}",
        "Smile_😀_at_the_long_title",
    ]
    reviews = [
        (*THRESHOLD_PAIR, True),
        (*THRESHOLD_PAIR, False),
        ("", "", True),
        ("a", "abc", False),
        ("same", " same ", True),
        ("abaca", "acaba", None),
        ("aaa", "aaaa", True),
        ("😀😁😀", "😀😁", False),
        ("ab", "cd", True),
    ]
    documents = [
        None,
        "",
        "four",
        "exact",
        long_text,
        f"\n{long_text}\n",
        f"{long_text} and\r\nmore",
        long_text[:-200],
        long_text.upper(),
        "la " * 500,
        "la " * 540,
        "lo " * 500,
    ]
    return {
        "roster_lines": _make_line_rows(
            {
                "student.csv": STUDENT_LINES,
                "score.csv": SCORE_LINES,
                "Student.csv": ["1,Other,1999", ""],
            }
        ),
        "students": students,
        "scores": _with_row_ids(scores),
        "score_sheets": _with_duplicates(_with_row_ids(score_sheets)),
        "student_changes": _with_duplicates(_with_row_ids(student_changes)),
        "title_lines": _make_line_rows(
            {
                "s1.txt": X_TITLES,
                "s2.txt": Y_TITLES,
                "a b+50%=c.gz": ["\ufeffMarked_at_the_start_of_its_file"],
            }
        ),
        "title_changes": _with_duplicates(_with_row_ids(title_changes)),
        "title_searches": _with_row_ids(
            (phrase, _timestamp_at(0))
            for phrase in [*search_phrases, *["1995_Velmarsh_rowing_championship"] * 40]
        ),
        "title_reviews": _with_row_ids(reviews),
        "documents": _with_row_ids((text,) for text in documents),
        "customer": _with_row_ids(
            [(None, "BUILDING"), ("Padded", "BUILDING "), ("Unknown", None)]
        ),
        "orders": _with_row_ids(
            [
                (FIRST_ROW_ID, "1-URGENT"),
                (None, "1-URGENT"),
                (FIRST_ROW_ID + 1, "1-URGENT"),
            ]
        ),
        "lineitem": [
            (FIRST_ROW_ID + order_offset, None, 1, 1, "R")
            for order_offset in (0, 0, 1, 2)
        ],
    }
