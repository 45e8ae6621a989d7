"""A small synthetic dataset with edge-case rows for every source table."""

import random
from datetime import UTC, datetime, timedelta

from tests.support import make_zip

GUEST_USER_ID = 1
USER_IDS = [*range(2, 60), -7, 0, 2**62 + 1]
ITEM_IDS = [*range(1, 90), -3, 2**62 + 1]
FEED_START = 1_704_067_200

# Boundaries and exact midpoints of a leap year and a non-leap year, plus the time range limits.
EDGE_CASE_TIMESTAMPS = [
    None,
    0,
    962_495_999,
    962_496_000,
    978_307_200,
    994_075_199,
    994_075_200,
    4_102_444_799,
]

EDGE_CASE_TITLES = [
    None,
    "",
    "NA",
    ' Spaced, "quoted" \\ (1990) ',
    "Two\nlines (1991)",
    "Line end (1992)\n",
    "Twice (1950) (1993)",
    "Wide digits (１９９４)",
    "Ünï 映画 🎬 (0995)",
    "#not a comment",
]
EDGE_CASE_GENRES = [
    None,
    "",
    "|",
    "Drama|Drama",
    "drama",
    "Drama |Comedy|",
    "Comedy|Drama",
    "199",
]

BAD_RATING_LINES = [
    "",
    "   ",
    "\t",
    "user::item::stars::time",
    "1::2::3",
    "1::2::3::4::",
    "1;2;3;4",
    "1::2:::3::4",
    "1::2::NaN::4",
    "1::2::3,5::4",
    "1::2::3.::4",
    "1::2::1e0::4",
    "+1::2::3::4",
    "1::2::3::4.0",
    "1::2::3::4\n",
    "1::2::3::\t4",
    "١::2::3::4",
    "9223372036854775808::2::3::4",
]
EDGE_CASE_RATING_LINES = [
    " 007 :: 2 :: 04.50 :: 5 ",
    "-9223372036854775808::2::-1::-5",
    "2::3::10::4102444800",
]

MOVIE_LINES = [
    "",
    "5",
    "5::Short",
    " 6 :: Spaced ::Drama ",
    "7.0::Point::Drama",
    "1e+05::Power::Drama",
    "7.5::Half::Drama",
    "m8::Letter::Drama",
    "::No id::Drama",
    "9::Reel::Two::Drama",
    "10:::Colon::Drama",
    '11::"Quoted::inside"::Drama',
    "9007199254740993::Beyond doubles::",
    "9223372036854775808::Too large::",
]


def make_edge_case_tables() -> dict[str, list[tuple]]:
    """Generate rows for every table. The guest and item 1 each have about a third of the ratings."""
    rng = random.Random(5)
    item_bias = {item: rng.gauss(0, 0.6) for item in [*ITEM_IDS, 999]}
    user_bias = {user: rng.gauss(0, 0.5) for user in [GUEST_USER_ID, *USER_IDS, 999]}

    def make_rating(include_unseen: bool = False) -> tuple:
        user = (
            GUEST_USER_ID
            if rng.random() < 1 / 3
            else rng.choice(USER_IDS + [999] * 3 * include_unseen)
        )
        item = (
            1
            if rng.random() < 1 / 3
            else rng.choice(ITEM_IDS + [999] * 4 * include_unseen)
        )
        interaction = 0.5 * (-1) ** (user % 2 + item % 2)
        rating = (
            3.4 + item_bias[item] + user_bias[user] + interaction + rng.gauss(0, 0.7)
        )
        rating = min(max(round(rating * 2) / 2, 0.5), 5.0)
        if rng.random() < 0.03:
            rating = rng.choice([None, None, -1.0, 0.0, 3.75, 10.0])
        ts = (
            rng.choice(EDGE_CASE_TIMESTAMPS)
            if rng.random() < 0.05
            else rng.randrange(12 * 10**8, 14 * 10**8)
        )
        return user, item, rating, ts

    def make_ratings(n: int, include_unseen: bool) -> list[tuple]:
        rows = [make_rating(include_unseen) for _ in range(n)]
        return rows + rng.choices(rows, k=n // 20)

    isolated_cluster = [
        (500 + user, 500 + item, 1.0 + (user * item) % 5, 5)
        for user in range(6)
        for item in range(5)
    ]
    singletons = [(600, 600, 2.0, None), (601, 2, 4.0, 7), (602, 602, None, 7)]
    ratings = (
        make_ratings(3000, include_unseen=False)
        + isolated_cluster
        + singletons
        + [(3, 2, 5.0, 12 * 10**8)] * 60
    )
    rng.shuffle(ratings)
    lines = [
        _format_line(row)
        for row in make_ratings(700, include_unseen=False)
        if None not in row
    ]
    lines += [lines[0]] * 40 + BAD_RATING_LINES + EDGE_CASE_RATING_LINES
    events = _make_events(rng, make_rating)
    return {
        "ratings": ratings,
        "test_ratings": make_ratings(400, include_unseen=True),
        "validation_ratings": make_ratings(600, include_unseen=True),
        "movies": _make_movies(rng),
        "rating_lines": [(i, f"part-{i % 3}.dat", line) for i, line in enumerate(lines)]
        + [(-1, "all-bad.dat", "")],
        "movie_lines": [
            (i, "titles.dat", line) for i, line in enumerate(MOVIE_LINES * 2)
        ],
        "rating_archives": _make_archives([line for line in lines if "\n" not in line]),
        "rating_events": events,
        "movie_changes": _make_changes(rng),
        "score_requests": _make_requests(rng, events),
    }


def _format_line(row: tuple) -> str:
    return "::".join(map(str, row))


def _feed_timestamp(seconds: int) -> datetime:
    return datetime.fromtimestamp(FEED_START, UTC) + timedelta(seconds=seconds)


def _make_movies(rng: random.Random) -> list[tuple]:
    catalog_ids = [item for item in [*ITEM_IDS, 700, 701] if item % 17 != 16]
    titles = [f"Film {item} ({rng.randrange(1960, 2020)})" for item in catalog_ids]
    genres = ["Drama"] + [
        "|".join(rng.sample(["Drama", "Comedy", "Space", "Ghost"], rng.randint(1, 2)))
        for _ in catalog_ids[1:]
    ]
    titles[5 : 5 + len(EDGE_CASE_TITLES)] = EDGE_CASE_TITLES
    genres[10 : 10 + len(EDGE_CASE_GENRES)] = EDGE_CASE_GENRES
    return list(zip(catalog_ids, titles, genres, strict=True))


def _make_archives(lines: list[str]) -> list[tuple]:
    movies = "\n".join(
        [*MOVIE_LINES, "2::Once (1990)::Drama", "3::First::Space", "3::Again::Ghost"]
    )
    first_zip = make_zip(
        {
            "a/ratings.dat": "\n".join(lines[::2]),
            "a/movies.dat": movies,
            "a/old_ratings.dat": "8::8::1::8",
        }
    )
    second_zip = make_zip({"ratings.dat": "\r\n".join(lines[1::2]) + "\r\n"})
    contents = [first_zip, second_zip, first_zip[:-30], None, b"no zip"]
    return [(i, f"delivery-{i}.zip", content) for i, content in enumerate(contents)]


def _make_events(rng: random.Random, make_rating) -> list[tuple]:
    events = []
    for event_id in rng.sample(range(10_000), 900):
        user, item, rating, _ = make_rating(include_unseen=True)
        event_type = rng.choice(["rate"] * 8 + ["retract", "skip", "Rate"])
        # Use coarse-grained timestamps so that ties and gaps of exactly 30 minutes are common.
        offset = (
            rng.randrange(9) * 86_400
            + rng.randrange(-3, 20) * 1800
            + rng.choice([0, 0, 1])
        )
        ts = None if rng.random() < 0.03 else FEED_START + offset
        received_at = _feed_timestamp(offset + rng.choice([-5, 3, 3, 3, 900_000]))
        events.append(
            (
                event_id,
                user,
                item,
                event_type,
                None if event_type == "retract" else rating,
                ts,
                received_at,
            )
        )
    burst_events = [
        (
            20_000 + i,
            USER_IDS[i % 6],
            4,
            "rate",
            0.5,
            FEED_START + i,
            _feed_timestamp(i),
        )
        for i in range(9)
    ]
    events += burst_events + rng.choices(events, k=80)
    events.append(
        (30_000, 2, 2, "rate", 3.0, FEED_START, _feed_timestamp(-FEED_START - 1))
    )
    rng.shuffle(events)
    return events


def _make_changes(rng: random.Random) -> list[tuple]:
    changes = []
    for change_id in rng.sample(range(1000), 120):
        change_type = rng.choice(["upsert", "upsert", "delete", "review"])
        payload = (None, None)
        if change_type == "upsert":
            payload = (rng.choice(EDGE_CASE_TITLES), rng.choice(EDGE_CASE_GENRES))
        changes.append(
            (
                change_id,
                rng.randrange(60, 110),
                change_type,
                *payload,
                _feed_timestamp(rng.randrange(4)),
            )
        )
    return changes


def _make_requests(rng: random.Random, events: list[tuple]) -> list[tuple]:
    sampled_events = rng.choices(
        [event for event in events if event[5] is not None], k=300
    )
    delays = [-1, 0, 1, 3600, 86_400, 86_401]
    return [
        (i, None if i % 25 == 0 else user, item, ts - rng.choice(delays))
        for i, (_, user, item, _, _, ts, _) in enumerate(sampled_events)
    ]
