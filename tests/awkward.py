"""Generate a full set of small input tables by randomly sampling edge-case values.

All data is synthetic, including the deliberately corrupted lines.
"""

import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tallyard.sources.languages import DEFAULT_NAMES
from tallyard.sources.tables import SCHEMAS

_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}

_WORDS = [
    *["Java", "JavaScript", "C++", "C#", "CSS", "Objective-C", "Perl"] * 2,
    *[
        "java",
        "Java,",
        "[[Java]]",
        "Java/CSS",
        "C+++",
        "Objective-C++",
        "\tPerl",
        "Ruby\u00a0x",
    ],
    *[
        "PHP\n",
        "Has\u212aell",
        "MATLAB2",
        "\u00e9Scala",
        "",
        "",
        "all",
        "a.b",
        "e\u0301",
        "\u00e9",
    ],
    *["\U0001f600", "\uff5e", "lorem", "ipsum", "dolor", "it's", "back\\slash"],
]
_TAGS = ["Java"] * 6 + [
    "C#",
    "C#",
    "C++",
    "Groovy",
    "JavaScript",
    "java",
    "Java ",
    "",
    None,
]
_SCORES = [-(2**31), -7, -1, 0, 0, 0, 1, 1, 2, 3, 5, 8, 13, 40, 41, 300, 2500, 60_000]

# Two days before daylight saving time starts in the test session's time zone.
_EPOCH = datetime(2021, 3, 12, 2, 30)
_DAY = timedelta(days=1)
_DELAYS = [
    timedelta(0),
    timedelta(seconds=1.5),
    _DAY,
    _DAY + timedelta(microseconds=1),
    20 * _DAY,
]

ACTIVITY_MINUTE_COLUMNS = (
    "t180501 t010101 t010102 t030101 t110101 t180101 t180301 t050101 t050201 t020101 t160101 "
    "t180201 t181101 t170101 t500101"
).split()
_DIARY_SCHEMA = (
    "case_id bigint, survey_year int, diary_day int, case_weight double, "
    + ", ".join(
        f"{name} int" for name in ["telfs", "tesex", "teage", *ACTIVITY_MINUTE_COLUMNS]
    )
)


def write_table(
    output_dir: Path, name: str, rows: list[tuple], schema: str | None = None
) -> None:
    """Write ``rows`` to Parquet as the input table ``name``."""
    fields = [
        field.split()
        for field in (schema or SCHEMAS[name] or _DIARY_SCHEMA).split(", ")
    ]
    columns = {
        column: pa.array([row[index] for row in rows], _TYPES[type_name])
        for index, (column, type_name) in enumerate(fields)
    }
    pq.write_table(pa.table(columns), output_dir / f"{name}.parquet")


def write_tables(output_dir: Path, seed: int) -> None:
    """Generate all input tables and write them to ``output_dir``."""
    rng = random.Random(seed)
    tables = {
        "languages": list(enumerate(DEFAULT_NAMES)),
        "keyword_lists": _generate_keyword_lists(rng),
        "center_sets": _generate_center_sets(rng),
        "articles": _with_duplicates(rng, _generate_articles(rng)),
        "article_edits": _with_duplicates(rng, _generate_edits(rng)),
        "postings": _with_duplicates(rng, _generate_postings(rng)),
        "posting_changes": _with_duplicates(rng, _generate_changes(rng)),
        "diaries": _with_duplicates(rng, _generate_diaries(rng)),
        "article_lines": _split_into_files(_generate_article_lines(rng)),
        "posting_lines": _split_into_files(_generate_posting_lines(rng)),
        "survey_lines": _split_into_files(
            _generate_survey_lines(rng), header=_survey_header()
        ),
    }
    for name, rows in tables.items():
        rng.shuffle(rows)
        write_table(output_dir, name, rows)


def _with_duplicates(rng: random.Random, rows: list) -> list:
    return rows + rng.choices(rows, k=len(rows) // 4) + rows[:1] * 12


def _split_into_files(lines: list[str], header: str | None = None) -> list[tuple]:
    files = [
        ([] if header is None else [header]) + lines[index::3] for index in range(3)
    ]
    file_lines = [
        (f"file {index}#.txt", line)
        for index, file in enumerate(files)
        for line in file
    ]
    return [(7 * position - 20, *line) for position, line in enumerate(file_lines)]


def _make_id(index: int) -> int:
    return (index - 5) * 3**33


def _text(rng: random.Random) -> str | None:
    return (
        None
        if rng.random() < 0.1
        else " ".join(rng.choices(_WORDS, k=rng.randrange(14)))
    )


def _random_timestamp(rng: random.Random) -> datetime:
    return _EPOCH + rng.choice([0, 0, 1, 2, 3, 50, 400]) * _DAY + rng.choice(_DELAYS)


def _generate_articles(rng: random.Random) -> list[tuple]:
    return [(_make_id(index), f"Java {index % 50}", _text(rng)) for index in range(90)]


def _generate_edits(rng: random.Random) -> list[tuple]:
    return [
        (
            edit_id,
            _make_id(rng.randrange(70, 100)),
            rng.random() < 0.3,
            f"edit {edit_id}",
            _text(rng),
            _EPOCH + rng.choice(_DELAYS),
            _random_timestamp(rng),
        )
        for edit_id in range(80)
    ]


def _generate_keyword_lists(rng: random.Random) -> list[tuple]:
    keywords = [*_WORDS, "Java CSS", "nowhere"]
    return [
        (list_id, position, rng.choice(keywords))
        for list_id in range(25)
        for position in range(1, rng.choice([2, 3, 3, 4, 30]))
    ]


def _generate_center_sets(rng: random.Random) -> list[tuple]:
    names = ["coarse", "fine", *(f"start_{index}" for index in range(1, 9))]
    x_values = [-3, 0, 25_000, 50_000, 50_000, 50_000, 225_000, 700_000]
    return [
        (
            name,
            2 * index,
            rng.choice(x_values),
            rng.choice([0, 2, 2, 4, 40, 900, 900_000]),
        )
        for name in names
        for index in range(12)
    ]


def _record(rng: random.Random, index: int) -> tuple:
    """Generate (type, accepted answer, parent, score, tag). Every third is usually a question."""
    question_index = index - index % 3
    posting_type = rng.choice([1 if index == question_index else 2] * 9 + [1, 2, 3])
    accepted_index = rng.choice(
        [index + 1, index + 1, index + 2, index, index + 7, 999, None]
    )
    parent_index = rng.choice(
        [question_index] * 5 + [0, 0, 0, rng.randrange(240), 999, None]
    )
    foreign_keys = (
        None if ref is None else _make_id(ref) for ref in (accepted_index, parent_index)
    )
    return (
        1 if index == 0 else posting_type,
        *foreign_keys,
        rng.choice(_SCORES),
        rng.choice(_TAGS),
    )


def _generate_postings(rng: random.Random) -> list[tuple]:
    timestamps = ((index, _random_timestamp(rng)) for index in range(240))
    return [
        (
            _make_id(index),
            *_record(rng, index),
            created_at,
            created_at + rng.choice(_DELAYS),
        )
        for index, created_at in timestamps
    ]


def _generate_changes(rng: random.Random) -> list[tuple]:
    return [
        (
            change_id,
            _make_id(posting_index),
            rng.random() < 0.25,
            *_record(rng, posting_index),
            _EPOCH + rng.choice(_DELAYS),
            _random_timestamp(rng),
        )
        for change_id, posting_index in enumerate(rng.choices(range(190, 260), k=150))
    ]


def _generate_diaries(rng: random.Random) -> list[tuple]:
    rows = []
    for index in range(150):
        minutes = [
            rng.choice([0, 0, 0, 3, 9, 45, 120]) for _ in ACTIVITY_MINUTE_COLUMNS[:-1]
        ] + [0]
        minutes[1] += 1440 - sum(minutes)
        if rng.random() < 0.3:
            minutes[rng.randrange(len(minutes))] = rng.choice(
                [None, None, -900, 7, 2**31 - 1]
            )
        demographics = (
            rng.choice([None, -1, 0, 1, 1, 1, 2, 3, 4, 5, 9]),
            rng.choice([None, 1, 1, 2, 3]),
            rng.choice([None, 14, 15, 22, 23, 55, 56]),
        )
        weight = rng.choice(
            [None, 0.0, -1.0, math.nan, math.inf, 0.5, 1.0, 2.0, 30.25, 400.0]
        )
        year = rng.choice([2012, 2013, 2015, 2016])
        rows.append(
            (_make_id(index), year, rng.randint(1, 7), weight, *demographics, *minutes)
        )
    return rows


def _generate_article_lines(rng: random.Random) -> list[str]:
    prefixes = ["h" * 13, "h" * 14, "\U0001f600" * 14, "\U0001f600" * 7] + [
        "h" * 13 + " Java T"
    ] * 5
    separators = ["</title><text>"] * 8 + [
        "</title> <text>",
        "</title><text></title><text>",
    ]
    suffixes = ["", "t" * 15, "\U0001f600" * 16, " Ruby " + "t" * 10] + ["t" * 16] * 5
    one_line_texts = ((_text(rng) or "").replace("\n", "\t") for _ in range(90))
    templates = ((prefixes, separators, [text], suffixes) for text in one_line_texts)
    return _with_duplicates(
        rng, ["".join(map(rng.choice, choices)) for choices in templates] + ["", " "]
    )


def _make_corrupted_line(
    rng: random.Random, fields: list, edge_values: list[str]
) -> str:
    values = ["" if field is None else str(field) for field in fields]
    if rng.random() < 0.3:
        values[rng.randrange(len(values))] = rng.choice(edge_values)
    num_fields = rng.choice(
        [len(values)] * 12 + [0, 1, 4, 5, len(values) - 1, len(values) + 2]
    )
    return ",".join([*values, "x", ""][:num_fields])


def _generate_posting_lines(rng: random.Random) -> list[str]:
    edge_values = [
        "",
        "+07",
        "-0",
        " 5",
        "5 ",
        "5.0",
        "1e3",
        "-",
        "\u0663",
        '"Java"',
        "0" * 30 + "1",
    ]
    edge_values += [str(2**31), str(-(2**31)), str(2**63), str(2**63 - 1)]
    indices = [*range(200), *rng.choices(range(200), k=80)]
    records = ((_make_id(index), _record(rng, index)) for index in indices)
    return _with_duplicates(
        rng,
        [
            _make_corrupted_line(rng, [type_, id_, *rest], edge_values)
            for id_, (type_, *rest) in records
        ],
    )


def _survey_header() -> str:
    return ",".join(field.split()[0] for field in _DIARY_SCHEMA.split(", "))


def _generate_survey_lines(rng: random.Random) -> list[str]:
    edge_values = [
        "",
        "NA",
        "85+",
        "2.5",
        "22.5",
        "0.1",
        "+3",
        "-0",
        "1e3",
        " 5",
        "5.",
        ".5",
        "00",
    ]
    edge_values += [str(2**31), str(10**12)]
    cases = (
        [f"{rng.randrange(60):04d}", *row[1:3], 1.5, *row[4:]]
        for row in _generate_diaries(rng)
    )
    return _with_duplicates(
        rng,
        [_make_corrupted_line(rng, fields, edge_values) for fields in cases]
        + [" ", ","],
    )
