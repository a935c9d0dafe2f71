"""A small synthetic retail dataset of malformed values and edge cases.

Keys, prices and timestamps have low cardinality, so ties, duplicates and boundary values are
common. The data is skewed: one product and one customer account for about a third of the lines.
"""

import csv
import io
import random
from datetime import date, datetime, timedelta

from tests.support import ORDER_HEADER

CODES = [f"{number}{suffix}" for number in range(10, 22) for suffix in ("", "a")]
EDGE_CASE_CODES = [
    None,
    "",
    " 10",
    "10 ",
    "10A",
    "POST",
    "７7",
    "99",
    "1,0",
    '1"0',
    "1\n0",
]
CUSTOMERS = [f"{number:03d}" for number in range(30)]
EDGE_CASE_CUSTOMERS = [None, "", " 001", "001.0", "stranger"]
COUNTRIES = [
    *["Avalon"] * 6,
    *[f"Land {letter}" for letter in "ABCDEFGHIJK"],
    *[
        None,
        "",
        " ",
        "avalon",
        "Marn, Isle of",
        "Ébène",
        "E\u0301bène",
        "\U0001d400",
        "Ａ",
    ],
]
DESCRIPTIONS = [
    *["TIN KITE", "OAK KITE", "TIN BOWL", " OAK BOWL ", "TIN  BOWL"] * 2,
    *[
        None,
        "",
        "   ",
        "\tTAB\t",
        "\xa0NBSP",
        '9" DISH, "RED"',
        "A\\B",
        "TWO\r\nLINES",
        "#1",
    ],
]
PRICES = [
    *["1.10", "2.5", "2.50", "4", "0.1", "19.99", "0.125", "1.005"] * 2,
    *[None, "", "0", "-1.5", " 3.3 ", "1.25E1", ".5", "7."],
    *["NaN", "Infinity", "4,5", "4d", "1e999"],
]
EDGE_CASE_QUANTITIES = [
    *[None, "", "0", "-0.5", "+3", " 2\t", "3.75", "-3.75", "6.0", "007"],
    *["1e2", "six", "٣", "1,200"],
    *["900", "2147483647", "-2147483648", "2147483648"],
]
EDGE_CASE_DATES = [
    *[
        None,
        "",
        "pending",
        "2/30/2024 9:00",
        "2/29/2023 9:00",
        "13/1/2024 9:00",
        "1/1/2024 24:00",
    ],
    *[
        "1/1/24 9:00",
        "1/1/2024 9:00:00",
        " 1/1/2024 9:00",
        "1/1/2024 9:00\n",
        "1/1/2024 9:5",
    ],
    *[
        "1/1/1970 0:00",
        "12/31/1969 23:59",
        "6/1/2034 12:00",
        "02/29/2024 09:05",
        "1/1/2025 0:00",
    ],
]
DAYS = [
    *[
        date(2023, 1, 2),
        date(2023, 12, 31),
        date(2024, 1, 1),
        date(2024, 1, 7),
        date(2024, 1, 8),
    ],
    *[
        date(2024, 4, 7),
        date(2024, 5, 20),
        date(2024, 8, 31),
        date(2024, 9, 1),
        date(2024, 9, 29),
    ],
    *[date(2024, 10, 1), date(2024, 11, 30)],
    *[date(2024, 12, 1), date(2024, 12, 2), date(2024, 12, 31)],
]
MINUTES_INTO_DAY = [0, 1, 60, 61, 120, 121, 180, 23 * 60 + 59]
ARRIVAL_DELAY_HOURS = [1, 1, 1, 1, 1, 0, -1, 2, 47, 48, 49, 2000]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    rng = random.Random(seed)

    def sample_value(typical, edge_cases, edge_case_rate=0.1):
        return rng.choice(edge_cases if rng.random() < edge_case_rate else typical)

    def generate_product():
        return (
            sample_value(CODES, EDGE_CASE_CODES),
            rng.choice(DESCRIPTIONS),
            rng.choice(PRICES),
        )

    def generate_customer():
        return sample_value(CUSTOMERS, EDGE_CASE_CUSTOMERS), rng.choice(COUNTRIES)

    def generate_line(invoice: int):
        invoice_rng = random.Random(invoice // 2)
        day = datetime.combine(
            sample_value([invoice_rng.choice(DAYS)], DAYS), datetime.min.time()
        )
        ts = day + timedelta(minutes=rng.choice(MINUTES_INTO_DAY))
        customer_id = invoice_rng.choice(CUSTOMERS[:1] * 15 + CUSTOMERS)
        invoice_date = f"{ts.month}/{ts.day}/{ts.year} {ts.hour}:{ts.minute:02d}"
        return (
            sample_value([f"{invoice}"], [None, "", f"C{invoice}", f"c{invoice}"]),
            sample_value(CODES[:1] * 16 + CODES[:5] * 4 + CODES, EDGE_CASE_CODES),
            sample_value(["1", "2", "2", "2", "3", "12", "-2"], EDGE_CASE_QUANTITIES),
            sample_value([invoice_date], EDGE_CASE_DATES),
            sample_value([customer_id], EDGE_CASE_CUSTOMERS),
            ts.replace(minute=0) + timedelta(hours=rng.choice(ARRIVAL_DELAY_HOURS)),
        )

    def render_csv(header: list[str], records: list[tuple], delimiter: str) -> str:
        eol = rng.choice(["\n", "\r\n", "\r"])
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        buffer = io.StringIO()
        writer = csv.writer(
            buffer, delimiter=delimiter, lineterminator=eol, quoting=quoting
        )
        for fields in [
            header,
            *[sample_value([r], [r[:-1], r[:2], (*r, "spare")]) for r in records],
        ]:
            buffer.write(sample_value([""], [eol, f" \t {eol}"]))
            writer.writerow([" ".join((field or "").splitlines()) for field in fields])
        return rng.choice(["", "\ufeff"]) + buffer.getvalue().removesuffix(
            rng.choice(["", eol])
        )

    def generate_export(header: list[str], make_record) -> list[tuple]:
        files = [("nothing.csv", ",", ""), ("header.csv", ";", ";".join(header))]
        for number, delimiter in enumerate(",;|\t,,"):
            names = [
                *[sample_value([name], [name.upper()], 0.3) for name in header],
                "Shelf",
            ]
            column_order = rng.sample(range(len(names)), len(names) - number % 2)
            records = [
                tuple((*make_record(), "top")[i] for i in column_order)
                for _ in range(12)
            ]
            text = render_csv([names[i] for i in column_order], records, delimiter)
            files.append((f"export {number}.csv", delimiter, text))
        return files

    lines = [generate_line(rng.randrange(120)) for _ in range(1500)]
    header = ORDER_HEADER.split(",")
    headers = [
        header,
        header,
        header[::-1],
        [*header, "Channel"],
        ORDER_HEADER.lower().split(","),
    ]
    texts = [
        render_csv(names, [generate_line(n)[:5] for n in range(40)], ",")
        for names in headers
    ]
    texts += [
        texts[0],
        texts[0],
        "",
        "",
        "\ufeff \n",
        ORDER_HEADER,
        ORDER_HEADER,
        "1,10,2\n2,10,3",
    ]
    names = [
        "_hidden",
        "a b.csv",
        "50%+1.csv",
        "x/y:z",
        "Ü=1",
        *[f"{n}.csv" for n in range(8)],
    ]
    return {
        "orders_raw": lines
        + rng.sample(lines, 60)
        + [(*l[:5], lines[0][5]) for l in lines[:60]],
        "products_raw": [generate_product() for _ in range(40)]
        + [("10", "TIN KITE", "2.5")] * 4,
        "customers_raw": [generate_customer() for _ in range(50)]
        + [("000", "Avalon")] * 2,
        "product_updates": [
            (*generate_product(), rng.choice(DAYS)) for _ in range(260)
        ],
        "customer_updates": [
            (*generate_customer(), rng.choice(DAYS)) for _ in range(200)
        ],
        "order_files": [
            (name, datetime(2024, 1, 1, rng.randrange(3)), text)
            for name, text in zip(names, texts)
        ],
        "product_files": generate_export(
            ["StockCode", "Description", "UnitPrice"], generate_product
        ),
        "customer_files": generate_export(["CustomerID", "Country"], generate_customer),
    }
