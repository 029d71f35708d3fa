"""Small input tables covering edge cases.

All titles, URLs and malformed records are synthetic test data.
"""

import random
from datetime import datetime, timedelta
from pathlib import Path

from reelsift.sources.tables import FILM_COLUMNS
from tests.helpers import film, write_tables

EDGE_CASE_TITLES = [
    None,
    "",
    "  padded  ",
    "NA",
    "007",
    'He said "no", twice',
    "ends with a backslash\\",
    "two\nlines",
    "carriage\rreturn",
    "both\r\nendings",
    "#1 ルカ Ιθνβε",
    '"',
    "long " * 2000,
]
EDGE_CASE_GENRES = [
    None,
    "",
    " ,\t, ",
    "Drama, Drama,,Sci-Fi",
    "Music",
    "Musical, Music　",
    "horror",
    "Horror,Coming of Age",
    "Féerie,a.b`c",
    "\U0001f3ac,Ａ",
    "A,B,C,D,E,F,G,H,I,J,K,L,M",
]
EDGE_CASE_RECORDS = [
    ",".join(FILM_COLUMNS),
    "",
    'fm1,"a ""b"", c",NA,1999,97.0,"Crime,Drama",7.1,1200,https://films.example/1',
    '"fm2","two\nlines","","2001","N/A","null","6","0",""',
    "fm3, padded ,back\\slash,0007,97,Drama,6.4,9223372036854775807,",
    f'fm4,"{'x""' * 20_000}",,2001,97,Drama,6.4,10,',
    'fm5,"cut short',
    'fm6,stray"quote,,2001,97,Drama,6.4,10,',
    'fm7,"text"after,,2001,97,Drama,6.4,10,',
    "fm8,ten,,2001,97,Drama,6.4,10,,fields",
    "fm9,unquoted\nbreak,,2001,97,Drama,6.4,10,",
    "fm10,t,,2001,97 min,Drama,6.4,10,",
    "fm11,t,,2001,\\N,Drama,6.4,10,",
    'fm12,t,,2001,97,Drama,"6,4",10,',
    "fm13,t,,2001,97,Drama,6.4,9223372036854775808,",
    "fm14,t,,2147483648,97,Drama,6.4,10,",
    "fm15,t,,+2001,1e2,Drama,.5,-10,",
    'fm16,t,,2001,97,Drama,6.4,"10\n",',
    ",t,,2001,97,Drama,6.4,10,",
    "fm17,t,,2001,97,Drama,None,10,",
    "NULL,t,,x,97,Drama,6.4,10,",
]


def _generate_films(rng: random.Random) -> list[dict]:
    films = []
    for index in range(240):
        if index % 3 == 0:
            record = film(0, genres="Action,Comedy", average_rating=6.1, num_votes=9000)
            record |= {"film_id": f"fm{index}", "runtime_minutes": 105.0}
        else:
            votes = rng.choice([0, 5000, 30_000, rng.randrange(40_000), 3_000_000_000])
            record = film(
                index,
                genres=rng.choice(EDGE_CASE_GENRES + ["Horror"] * 5),
                num_votes=votes,
            )
        if index % 31 == 1:
            record["runtime_minutes"] = None
        films.append(
            record | {"title": EDGE_CASE_TITLES[index % len(EDGE_CASE_TITLES)]}
        )
    return films


def _labels(films: list[dict], rng: random.Random) -> list[dict]:
    def assign_segment(record: dict) -> int | None:
        if record["genres"] == "Horror":
            return 2
        is_highly_rated = record["average_rating"] > 6.2
        is_popular = record["num_votes"] > 9000
        engagement_segment = [0, 2, 3, 1][is_highly_rated + 2 * is_popular]
        return engagement_segment if rng.random() < 0.9 else rng.choice([None, 2**40])

    labels = {
        record["film_id"]: assign_segment(record)
        for record in films
        if rng.random() < 0.9
    }
    labels |= {"fm3": -5, "not in the catalogue": 1}
    return [
        {"film_id": film_id, "segment_id": label} for film_id, label in labels.items()
    ]


def _generate_feed(rng: random.Random) -> list[dict]:
    revisions = []
    for index in range(300):
        record = film(
            rng.randrange(200, 280),
            genres=rng.choice(EDGE_CASE_GENRES + ["Drama,New"] * 3),
        )
        record["average_rating"] = rng.randrange(10, 101) / 10
        if index % 3 == 0:
            record["film_id"] = "fm7"
        if rng.random() < 0.2:
            numeric_columns = [
                "release_year",
                "runtime_minutes",
                "average_rating",
                "num_votes",
            ]
            record[rng.choice(numeric_columns)] = None
        revised_at = datetime(2026, 7, 1, 23) + timedelta(hours=rng.randrange(80))
        delay = timedelta(seconds=rng.choice([0, 3600, 3601, 10**6]))
        timestamps = {"revised_at": revised_at, "published_at": revised_at + delay}
        revisions.append(record | timestamps | {"revision_id": index * 7919 % 1000})
    return revisions + rng.choices(revisions, k=40)


def _generate_embeddings(rng: random.Random) -> list[dict]:
    vectors = [[rng.choice([0.0, 0.25, 1.0]) for _ in range(64)] for _ in range(60)]
    vectors += [vectors[0]] * 30
    vectors += [None, [], [0.0] * 63, [0.0] * 65]
    vectors += [
        [invalid] + [0.0] * 63 for invalid in (None, float("nan"), float("inf"))
    ]
    return [
        {
            "vec_id": 100 - index,
            "embedding": vector,
            "label": rng.choice([None, 0, 1, 2]),
        }
        for index, vector in enumerate(vectors)
    ]


def write(output_dir: Path) -> str:
    """Write the edge-case tables and return the output directory path."""
    rng = random.Random(7)
    films = _generate_films(rng)
    segments = [
        (0, "Back, Shelf", None),
        (1, "Twin", 2),
        (3, "Twin", 1),
        (7, "Unused", 0),
    ]
    csv_records = [("all.csv", text) for text in EDGE_CASE_RECORDS * 2] + list(
        zip(map(str, range(99)), EDGE_CASE_RECORDS)
    )
    return write_tables(
        output_dir,
        films=films,
        film_labels=_labels(films, rng),
        segment_names=[
            {"segment_id": segment_id, "segment_name": name, "display_order": order}
            for segment_id, name, order in segments
        ],
        film_records=[
            {"record_id": record_id, "file_name": name, "record_text": text}
            for record_id, (name, text) in enumerate(csv_records)
        ],
        film_feed=_generate_feed(rng),
        embeddings=_generate_embeddings(rng),
    )
