"""Edge-case rows for every raw table. All accounts, emails and addresses are synthetic."""

import random
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq

from starforge.functions.dates import MIN_EPOCH_SECOND, MAX_EPOCH_SECOND
from tests.helpers import (
    APRIL_FIRST,
    DAY,
    HOUR,
    make_arrow_table,
    to_utc_datetime,
    item,
)

NO_BREAK_SPACE = "\N{NO-BREAK SPACE}"
IDEOGRAPHIC_SPACE = "\N{IDEOGRAPHIC SPACE}"
RIGHT_TO_LEFT_MARK = "\N{RIGHT-TO-LEFT MARK}"
YEN = "\N{FULLWIDTH YEN SIGN}"
ARABIC_DECIMAL_SEPARATOR = "\N{ARABIC DECIMAL SEPARATOR}"
MAX_INT64 = 2**63 - 1
MAY_FIRST = APRIL_FIRST + 30 * DAY

BLANKS = [None, "", " ", "\t", NO_BREAK_SPACE, IDEOGRAPHIC_SPACE]
# The first value sorts before the second by code point, but after it in UTF-16.
SORT_ORDER_EDGE_CASES = [YEN, "\N{RING}"]

EVENT_TYPES = [
    "view_product",
    "add_to_cart",
    "checkout",
    "Checkout_Success",
    " checkout_success",
    None,
]
ORDER_IDS = [None, "", " ", ".0", "71", "71.0", "71.00", "71.0.0", "71.0\n", "a|b", "b"]
ACCOUNTS = [
    *BLANKS,
    *SORT_ORDER_EDGE_CASES,
    RIGHT_TO_LEFT_MARK,
    "UNKNOWN",
    "u1",
    " u1",
    "u2",
    "u3",
    "same",
]
EMAILS = [
    *BLANKS,
    *SORT_ORDER_EDGE_CASES,
    "ann@x.example",
    " Ann@X.example\t",
    "bob@x.example",
    "same",
]
DEVICES = [*BLANKS, "d1", "d2", " d2", "same"]
STORES = [*BLANKS, *SORT_ORDER_EDGE_CASES, "101", " 101", "s2", "s3"]
PRODUCTS = [
    *BLANKS,
    *SORT_ORDER_EDGE_CASES,
    "UNKNOWN",
    "p1",
    " p1",
    "p2",
    "p3",
    "p4",
    "p5",
    "p1|a",
]
IPS = [*BLANKS, " 10.0.0.1", "::1", *(f"10.0.0.{n}" for n in range(24))]
LOCATION_NAMES = [
    None,
    "",
    "-",
    "Terror Bay",
    "ip missing",
    "INVALID",
    "Undefined",
    "a|b",
    "a",
    "B",
]
SYMBOLS = [
    *BLANKS,
    "€",
    f"{NO_BREAK_SPACE}€\t",
    "£",
    "kr",
    "$",
    YEN,
    YEN,
    "EUR",
    "?",
    "??",
    "!",
    "~",
]
EXTREME_TIMES = [
    *(None, 0, -1, -DAY - 1, MAX_INT64, -MAX_INT64 - 1),
    *(
        MIN_EPOCH_SECOND - 1,
        MIN_EPOCH_SECOND,
        MAX_EPOCH_SECOND - DAY,
        MAX_EPOCH_SECOND - DAY + 1,
        MAX_EPOCH_SECOND,
    ),
    *(
        MAX_EPOCH_SECOND + 1,
        APRIL_FIRST - 1,
        MAY_FIRST - 1,
        MAY_FIRST,
        1_609_459_199,
        1_609_459_200,
    ),
]
URLS = [
    *BLANKS,
    "https://www.shop-se.example/order/thanks/",
    "HTTPS://WWW.SHOP-DK.EXAMPLE/",
    "https://www.shop-jp.example/site-us/?to=shop-cn.",
    "http://qa:pw@x@Test_1.shop.example:8443/a b",
    f"{NO_BREAK_SPACE}//bare.example:",
    "shop.example/a?next=http://other.example/",
    "http://[::1]:80#top",
    "http://:80/",
    "file:///tmp/shop-se.html",
    "FILE://host/a",
    "https://shop.example/?mail=ANN%40x.example",
    "https://shop.example/ann@x.example/#bob@x.example",
    "https://odd.example/blank",
    "https://odd.example/null",
]
PRICES = [
    *BLANKS,
    *(
        "2.450,10",
        "2,450.10",
        "2'450.10",
        f"2450{ARABIC_DECIMAL_SEPARATOR}10",
        "48,300",
        "48,300.00",
        "1,000,000",
    ),
    *(
        "980",
        "12.5",
        "1 234,50",
        "from 1,00",
        "1,2,34",
        "1.2.34",
        "24'50.10",
        f"1,234{ARABIC_DECIMAL_SEPARATOR}50",
    ),
    *(
        "-5,25",
        "+5.25",
        "--5.25",
        ".50",
        ",50",
        "-,50",
        "1e3.00",
        "0.00",
        "0.01",
        "5.25-",
    ),
    *(
        f"\t7,00{NO_BREAK_SPACE}",
        "7,00\n",
        f"7,00{RIGHT_TO_LEFT_MARK}",
        "\N{ARABIC-INDIC DIGIT THREE}.00",
    ),
    *("9999999999999999.99", "10000000000000000.00", "0" * 45 + "1.00"),
]
LIST_PRICES = [None, 0.0, -1.0, 10.0, 12.0, 12.0, float("nan"), float("inf")]
RATE_DATES = [
    *(
        None,
        "",
        "2020-04",
        "2/30/2020",
        "13/1/2020",
        "001/4/2020",
        "4/1/20",
        "\t4/1/2020",
    ),
    *(" 4/2/2020 ", "04/01/2020", "4/30/2020", "5/1/2020", "1/1/1960", "12/31/2030"),
]


def write_edge_case_tables(base_dir: Path, folder: Path, seed: int = 7) -> str:
    """Copy the tables in ``base_dir`` into ``folder`` with edge-case rows added."""
    rng = random.Random(seed)
    for name, rows in _generate_edge_case_rows(rng).items():
        base_rows = pq.read_table(base_dir / f"{name}.parquet").to_pylist()
        all_rows = base_rows + rows
        rng.shuffle(all_rows)
        pq.write_table(make_arrow_table(name, all_rows), folder / f"{name}.parquet")
    return str(folder)


def _generate_edge_case_rows(rng: random.Random) -> dict[str, list[dict]]:
    events = [_generate_event(rng, index) for index in range(1500)]
    crawled_at = (
        to_utc_datetime(APRIL_FIRST + rng.randrange(40) * 1500.25) for _ in range(300)
    )
    updates_rng = random.Random(0)
    edge_case_codes = {"?": " ", "??": "FOUR", "!": "NEG", "~": "NIL"}
    return {
        "raw_events": events + rng.choices(events, k=100) + events[:1] * 50,
        "raw_products": [_random_product(rng, PRODUCTS[:-4]) for _ in range(40)],
        "product_recrawls": [
            _random_product(rng, PRODUCTS[2:-1]) | {"crawled_at": t} for t in crawled_at
        ],
        "raw_ip_locations": [_random_ip_lookup(rng) for _ in range(60)]
        + [{"ip": IPS[-2]}],
        "ip_location_updates": [
            _random_ip_lookup(updates_rng)
            | {"looked_up_at": to_utc_datetime(updates_rng.randrange(3))}
            for _ in range(12)
        ],
        "erasure_requests": [
            {"request_id": -index, "user_id_db": account}
            for index, account in enumerate([*ACCOUNTS[:-3], "u1"], start=1)
        ],
        "url_currency": [
            {
                "current_url": "https://odd.example/blank",
                "product_currency": NO_BREAK_SPACE,
            },
            {"current_url": "https://odd.example/null", "product_currency": None},
            {
                "current_url": ' "a",\\b\r\nc\n',
                "product_currency": f" kr{RIGHT_TO_LEFT_MARK}",
            },
        ],
        "currency_rules": [
            {
                "rule_no": -index,
                "symbol": symbol,
                "url_text": None,
                "currency_code": code,
            }
            for index, (symbol, code) in enumerate(edge_case_codes.items())
        ],
        "currency_names": [{"currency_code": "FOUR", "currency_name": ""}],
        "exchange_rates": [
            {
                "currency_code": " ",
                "rate_to_usd": Decimal(2),
                "rate_date": " 2/29/2020 ",
            },
            {
                "currency_code": "FOUR",
                "rate_to_usd": Decimal(0),
                "rate_date": "001/4/2020",
            },
            {
                "currency_code": "NEG",
                "rate_to_usd": Decimal("-0.000001"),
                "rate_date": "",
            },
            {"currency_code": "NIL", "rate_to_usd": None, "rate_date": None},
        ],
        "exchange_rate_history": [
            {
                "currency_code": rng.choice([None, "eur", "EUR", "NIL", "FOUR", " "]),
                "rate_to_usd": rng.choice(
                    [None, *map(Decimal, ("-1", "0", "2", "3.000001"))]
                ),
                "rate_date": rng.choice(RATE_DATES),
            }
            for _ in range(120)
        ],
    }


def _generate_event(rng: random.Random, index: int) -> dict:
    day_offset = rng.choice([0, 0, 29, 35, 55, 60])
    typical_timestamp = (
        APRIL_FIRST
        + day_offset * DAY
        + rng.randrange(60) * HOUR // 2
        + rng.randrange(3)
    )
    cart = [_item(rng) for _ in range(rng.choice([0, 1, 1, 2, 3, 6]))]
    return {
        "_id": f"odd-{index}",
        "collection": (
            "checkout_success" if rng.random() < 0.6 else rng.choice(EVENT_TYPES)
        ),
        "order_id": (
            rng.choice(ORDER_IDS) if rng.random() < 0.3 else str(rng.randrange(300))
        ),
        "time_stamp": (
            rng.choice(EXTREME_TIMES) if rng.random() < 0.1 else typical_timestamp
        ),
        "user_id_db": "showroom" if rng.random() < 0.33 else rng.choice(ACCOUNTS),
        "email_address": "ann@x.example" if rng.random() < 0.6 else rng.choice(EMAILS),
        "store_id": rng.choice(STORES),
        "currency": rng.choice(SYMBOLS),
        "ip": rng.choice(IPS),
        "current_url": rng.choice(URLS),
        "device_id": rng.choice(DEVICES),
        "cart_products": None if rng.random() < 0.05 else cart,
        "received_at": to_utc_datetime(
            MAY_FIRST + rng.choice([-9 * DAY, -0.5, 0, 19 * DAY, 30 * DAY])
        ),
    }


def _item(rng: random.Random) -> dict | None:
    if rng.random() < 0.03:
        return None
    if rng.random() < 0.02:
        return item("p5", rng.choice([MAX_INT64, MAX_INT64, -MAX_INT64]), "0,01", "€")
    amount = rng.choice([None, 0, -1, 1, 1, 1, 2, 100, 101, 9999])
    return item(rng.choice(PRODUCTS), amount, rng.choice(PRICES), rng.choice(SYMBOLS))


def _random_product(rng: random.Random, product_ids: list[str | None]) -> dict:
    return {
        "candidate_product_id": rng.choice(product_ids),
        "name": rng.choice([None, "", *SORT_ORDER_EDGE_CASES]),
        "category_name": rng.choice([None, "", "Undefined", "Rings"]),
        "category": rng.choice([None, "1", "2"]),
        "collection_id": rng.choice([None, -1, 5]),
        "price": rng.choice(LIST_PRICES),
        "min_price": rng.choice(LIST_PRICES),
        "max_price": rng.choice(LIST_PRICES),
        "store_code": rng.choice([None, "site"]),
    }


def _random_ip_lookup(rng: random.Random) -> dict:
    columns = ("country_code", "country_name", "region_name", "city_name")
    return {"ip": rng.choice(IPS[:-2])} | {
        column: rng.choice(LOCATION_NAMES) for column in columns
    }
