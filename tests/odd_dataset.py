"""A small edge-case dataset. All rows, malformed lines and IDs are synthetic test data.

The reviews are skewed toward one product, one reviewer and one group of exact duplicates.
"""

import json
import math
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from shelfscope.schemas import (
    ASPECT_TERM,
    DELIVERED_LINE,
    EXTRACT_REQUEST,
    FAMILY_RULE,
    LEXICON,
)
from tests.support import RAW_PRODUCTS_SCHEMA, RAW_REVIEWS_SCHEMA, make_arrow_table

SCHEMAS = {
    "raw_reviews": RAW_REVIEWS_SCHEMA,
    "raw_products": RAW_PRODUCTS_SCHEMA,
    "review_lines": DELIVERED_LINE,
    "product_lines": DELIVERED_LINE,
    "sentiment_lexicon": LEXICON,
    "aspect_terms": ASPECT_TERM,
    "family_rules": FAMILY_RULE,
    "extract_requests": EXTRACT_REQUEST,
}

# "～" sorts before "😀" by code point, but after it in UTF-16.
ASINS = [f"P{index:02d}" for index in range(40)] + [
    "",
    " P01",
    "p01",
    "007",
    "～",
    "😀",
]
DEVICES = [f"D{index}" for index in range(10)]
REVIEWERS = [f"R{index:02d}" for index in range(45)] + [
    None,
    "",
    "r01",
    "R01 ",
    "～",
    "😀",
]
NAMES = [None, "", "Ann", "ann", "Ann ", "Zoë", 'Mr "Q"', "line\nbreak", "😀"]
NAMES += ["Zoe\N{COMBINING DIAERESIS}"]
DEVICE_TITLES = [
    "Echo Dot",
    "Fire TV Stick + Echo",
    "Fire TV Cube",
    "Fire HD Fire Tablet",
    "Security camera",
    "Amazon Tap",
    "Kindle Oasis E-reader",
    "echo bracket",
    "Kindle sleeve",
    None,
]
TITLES = [
    None,
    "",
    "steel kettle",
    "junior kettle",
    "100% wool (2 Pack)",
    "Pro+ cable",
    '12" saw',
]
BRANDS = [
    None,
    "",
    " ",
    "Acme",
    "acme",
    "Acme ",
    "by\nAcme",
    "byAcme",
    "Voltrembe",
    'O\'Q "x"',
]
CATEGORIES = [
    None,
    "",
    " ",
    "All Electronics",
    "All Electronics",
    "Toys",
    "Toys",
    "toys",
    "007",
    "alternative",
    "Audio/Video: 50%=half",
    "Bücher + 本",
    "Home &amp;amp; Garden",
    '<img src="x.png" alt="Home &amp; Garden"/>',
    '<img alt="Toys" alt="Other">',
    '<img alt="unclosed',
    '<img src="x.png"/>',
]
PRICES = [
    *(
        "$12.99",
        "$5",
        "$0.10",
        "$0.20",
        "7.",
        ".5",
        "+3.25",
        " $19.99\t",
        "$1.2345",
        "$0",
    ),
    *("$10.00 - $15.50", "$1.00-$1.01", "$1-$2-$9", "$1,299.00", "$1,000 - $2,000.01"),
    *(
        None,
        "",
        " ",
        "-5",
        "$5 -",
        "1e3",
        "NaN",
        ".box{margin-top:0}",
        "1.2.3",
        "١٢",
        "€9",
    ),
]
PATHS = [
    None,
    [],
    ["Toys"],
    ["Toys", " Games "],
    ["Toys", None, "", "Games"],
    ["A &amp; B", "C"],
]
RATINGS = [5.0] * 8 + [
    4.0,
    4.0,
    3.0,
    2.0,
    1.0,
    1.0,
    3.5,
    0.0,
    -1.0,
    6.0,
    math.nan,
    None,
]
INVALID_DATES = [
    None,
    "",
    "unknown",
    "02 30, 2018",
    "02 29, 1900",
    "2015-09-03",
    " 09 3, 2015",
]
INVALID_DATES += [
    "09 3, 2015 ",
    "09 3, 2015\n",
    "13 1, 2015",
    "0 1, 2015",
    "9 3, 15",
    "٠٩ 3, 2015",
]
BOUNDARY_DATES = ["02 29, 2016", "12 31, 2014", "1 01, 2015", "01 1, 2019"]
VOTES = [None] * 6 + [
    "2",
    "12",
    " 7 ",
    "\t8",
    "1,234",
    "-3",
    "+4",
    "2.5",
    "n/a",
    "",
    "1e3",
]
VOTES += ["1234567890"]
STYLES = [
    None,
    {},
    {"Size:": " Small", "size:": "small"},
    {"Color:": None, ":": "x", "Fit": " "},
]
WORDS = [
    "great",
    "GREAT",
    "not",
    "bad",
    "awful",
    "Génial",
    "battery",
    "sound",
    "charge",
    "the",
]
WORDS += [
    "greatest",
    "don't",
    "bad4good",
    "<br/>",
    "Ещё",
    "本",
    "😀",
    "!",
    ".",
    "\n",
    "?",
    "okay",
]
MALFORMED_LINES = [
    "",
    " ",
    "null",
    "[]",
    "12",
    '"text"',
    "<html>502</html>",
    '{"asin": "P01"',
]
MALFORMED_LINES += [
    '[{"asin": "P01"}]',
    '{"asin": "P01"} x',
    "{}{}",
    "{'asin': 'P01'}",
    "{}",
]
MISTYPED_FIELDS = [
    *(
        {"overall": "five"},
        {"overall": "5"},
        {"overall": 4},
        {"vote": 12},
        {"verified": "true"},
    ),
    *({"unixReviewTime": 1.5}, {"image": "one.jpg"}, {"price": 12.5}, {"brand": True}),
    *({"title": ["a", 1]}, {"summary": {"a": None}}, {"ASIN": "P01"}, {"asin": None}),
]
LEXICON_ROWS = [
    ("great", 3),
    ("good", 1),
    ("bad", -2),
    ("awful", -3),
    ("génial", 2),
    ("okay", 0),
]
ASPECT_ROWS = [("battery", "battery"), ("charge", "battery"), ("charge", "price")] * 2
ASPECT_ROWS += [("sound", "sound")]
RULE_ROWS = [
    ("speakers", "Amazon Devices", "Amazon", "include", "Echo"),
    ("speakers", None, "Amazon", "exclude", "Fire TV"),
    ("kettles", None, None, "include", "kettle"),
    ("kettles", None, None, "include", "kettle"),
    ("kettles", "Toys", None, "exclude", "junior"),
    ("a/b=c", None, None, "include", "100% "),
    ("a/b=c", None, None, "ignore", "wool"),
    ("007", None, "Acme", "include", "Pro+"),
    ("", "Toys", None, "include", ""),
    ("nothing", None, None, "exclude", "saw"),
]
REQUEST_ROWS = [
    (9, "Toys", "Acme"),
    (4, "Toys", "Acme"),
    (5, "Toys", None),
    (6, "", "Acme"),
]
REQUEST_ROWS += [
    (-7, "Amazon Devices", "Amazon"),
    (2**40, "Toys", 'O\'Q "x"'),
    (8, "No", "No"),
]


def write_dataset(dataset_dir: Path, **tables: list) -> str:
    """Write each table to `dataset_dir` as Parquet. Omitted tables are written empty."""
    dataset_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        arrow_table = make_arrow_table(schema, tables.get(name, []))
        pq.write_table(arrow_table, dataset_dir / f"{name}.parquet", row_group_size=400)
    return str(dataset_dir)


def generate_edge_case_tables(seed: int = 1) -> dict[str, list]:
    rng = random.Random(seed)
    products = (
        [_generate_product(rng) for _ in range(110)] + _generate_devices(rng) + [{}]
    )
    products += rng.sample(products, 15)
    products += [_generate_product(rng) | {"brand": "Acme", "main_cat": "Toys"}] * 40
    reviews = (
        [_generate_review(rng) for _ in range(900)] + _generate_review_ring() + [{}]
    )
    reviews += [
        _generate_review(rng) | {"asin": "D2", "reviewTime": "11 5, 2017"}
    ] * 300
    rng.shuffle(reviews)
    return {
        "raw_reviews": reviews,
        "raw_products": products,
        "review_lines": _generate_lines(
            rng, [_generate_review(rng) for _ in range(300)]
        ),
        "product_lines": _generate_lines(
            rng, [_generate_product(rng) for _ in range(90)]
        ),
        "sentiment_lexicon": LEXICON_ROWS,
        "aspect_terms": ASPECT_ROWS,
        "family_rules": RULE_ROWS,
        "extract_requests": REQUEST_ROWS,
    }


def _generate_product(rng: random.Random) -> dict:
    related_asins = [*ASINS, *DEVICES, None, "unlisted"]
    return {
        "asin": rng.choice([*ASINS, None]),
        "title": rng.choice(TITLES),
        "brand": rng.choice(BRANDS),
        "main_cat": rng.choice(CATEGORIES),
        "price": rng.choice(PRICES),
        "category": rng.choice(PATHS),
        "description": rng.choice([None, [], [None, "A kettle for the kitchen."]]),
        "also_buy": rng.choice(
            [None, [], ["P00", "P00"], rng.choices(related_asins, k=3)]
        ),
        "also_view": rng.choice([None, [], [], rng.choices(related_asins, k=1)]),
    }


def _generate_devices(rng: random.Random) -> list[dict]:
    device_fields = {"main_cat": "Amazon Devices", "brand": "Amazon"}
    devices = [
        _generate_product(rng) | device_fields | {"asin": asin, "title": title}
        for asin, title in zip(DEVICES, DEVICE_TITLES)
    ]
    extract_product = _generate_product(rng) | {
        "asin": "P05",
        "main_cat": "All Electronics",
        "brand": "Voltrembe",
    }
    return devices + devices[:3] + [devices[2] | {"price": "$1"}, extract_product]


def _generate_review(rng: random.Random) -> dict:
    day = date(2016, 11, 1) + timedelta(rng.choice([0, 380]) + rng.randrange(90))
    text = " ".join(rng.choices(WORDS, k=rng.randrange(12)))
    dates = [
        f"{day:%m} {day.day}, {day:%Y}",
        rng.choice(INVALID_DATES),
        rng.choice(BOUNDARY_DATES),
    ]
    return {
        "asin": (
            "D0"
            if rng.random() < 0.3
            else rng.choice([*ASINS, *DEVICES, None, "unlisted"])
        ),
        "overall": rng.choice(RATINGS),
        "reviewText": None if rng.random() < 0.05 else text,
        "reviewTime": rng.choices(dates, [90, 5, 5])[0],
        "reviewerID": "R00" if rng.random() < 0.3 else rng.choice(REVIEWERS),
        "reviewerName": rng.choice(NAMES),
        "summary": rng.choice([None, "", "5 stars"]),
        "unixReviewTime": rng.choice([None, 0, 1441238400, 1441238400000]),
        "verified": rng.choice([True, True, False, None]),
        "vote": rng.choice(VOTES),
        "style": rng.choice(STYLES),
        "image": rng.choice([None, None, [], ["a.jpg", None]]),
    }


def _generate_review_ring() -> list[dict]:
    """Generate same-day reviews from six accounts for overlapping sets of products."""
    return [
        {
            "asin": asin,
            "reviewerID": f"ring{member}",
            "reviewTime": "06 1, 2017",
            "overall": 5.0,
        }
        for member in range(6)
        for asin in ASINS[member : member + 7]
    ]


def _generate_lines(rng: random.Random, records: list[dict]) -> list[tuple]:
    lines = list(MALFORMED_LINES)
    for record in records:
        # Drop NaN values (NaN != NaN), which JSON cannot represent.
        fields = {name: value for name, value in record.items() if value == value}
        if rng.random() < 0.2:
            fields |= rng.choice(MISTYPED_FIELDS)
        line = json.dumps(fields, ensure_ascii=rng.random() < 0.5)
        lines.append('{"asin": 1, ' + line[1:] if rng.random() < 0.05 else line)
    lines += rng.choices(lines, k=20) + lines[-1:] * 60
    timestamps = [
        datetime(2017, 11, 20) + timedelta(hours=60 * step) for step in range(30)
    ]
    line_ids = rng.sample(range(10 * len(lines)), len(lines))
    return [
        (line_id, rng.choice(timestamps), line)
        for line_id, line in zip(line_ids, lines)
    ]
