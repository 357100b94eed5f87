"""Small input tables dominated by edge cases: nulls, ties, duplicates, extreme values and unparseable text.

All values are synthetic test data, and much of the text is deliberately malformed.
"""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from tallydock.model.uploads import FEEDS

CUSTOMERS = (
    ["7"] * 8
    + ["8", "9", "10", "11", "12"] * 3
    + [" 7", "7 ", "007", "\t8", "13", "14", "x1", "", " ", None]
)
PRODUCTS = ["p1", "p2", "p3", "p4", "p5"] * 3
PRODUCTS += [" p1", "p2 ", "P1", "01", "1", "", "\uff5e", "\U0001d4b3", "gone", None]
NAMES = [
    "Acme",
    " Acme ",
    "acme",
    "Caf\u00e9",
    "Cafe\u0301",
    'The "Shop", Ltd',
    "100%s",
    "",
    "\U0001d4b3" * 255,
    None,
]
CITIES = ["Northam", "Northam ", "northam", "Port Sel, West", "", None]
FLAGS = [
    "1",
    "0",
    "t",
    "f",
    "TRUE",
    "False",
    "yEs",
    "no",
    "Y",
    "n",
    " y",
    "t ",
    "1.0",
    "maybe",
    "ye\u017f",
    "",
    None,
]
EDGE_CASE_DATES = [
    "01-01-1000",
    "10-10-1582",
    "31-12-9999",
    "29-2-2024",
    "1-1-2015",
    "31-12-2034",
    "01-01-2035",
    None,
]
INVALID_DATES = [
    "31-02-2024",
    "29-02-2100",
    "2024-03-05",
    "05-03-24",
    " 05-03-2024",
    "05-03-2024\n",
    "05-03-0999",
    "",
]
EDGE_CASE_NUMBERS = [
    "0",
    "-0",
    "-5",
    "+5",
    " 12.5 ",
    "007",
    "12.0",
    "0.0001",
    "999999999.9999",
    "-999999999",
    None,
]
INVALID_NUMBERS = [
    "12 pcs",
    "1e3",
    ".5",
    "5.",
    "1.23456",
    "1234567890",
    "\uff15",
    "5\n",
    "\t5",
    "1,5",
    "-",
    "NaN",
    "",
]
PERCENTAGES = [
    "50",
    "60",
    " 87 ",
    "66.67",
    "82.5",
    "99.9999",
    "0",
    "-5",
    "150",
    "999999999.9999",
    None,
]


class _RowGenerator(random.Random):
    def mostly(self, default, edge_cases, invalid_values=()):
        draw = self.random()
        return (
            self.choice(invalid_values)
            if invalid_values and draw < 0.02
            else self.choice(edge_cases) if draw < 0.07 else default
        )

    def spelt(self, day: date) -> str | None:
        formatted = self.choice(
            [f"{day:%d-%m-%Y}"] * 4 + [f"{day.day}-{day.month}-{day.year}"]
        )
        return self.mostly(formatted, EDGE_CASE_DATES, INVALID_DATES)

    def number(self, default) -> str | None:
        return self.mostly(str(default), EDGE_CASE_NUMBERS, INVALID_NUMBERS)

    def order(self) -> tuple[str | None, date]:
        """Return an order ID and placement date. One ID is heavily skewed and spans all months."""
        order_number = self.randrange(130)
        month = date(2024, 9, 1) + timedelta(days=31 * (order_number % 16))
        order_id = self.choice(
            [f"o{order_number}"] * 12 + ["big"] * 4 + [f"o{order_number} ", "", None]
        )
        return order_id, month.replace(day=1 + order_number % 3)

    def landing(self, order_date: date) -> datetime:
        """Return a load timestamp. Values often tie, are exactly 48 hours apart, or straddle the month-end close."""
        midnight = datetime.combine(order_date, datetime.min.time())
        month_close = (midnight.replace(day=1) + timedelta(days=32)).replace(day=10)
        loaded_at = self.choice(
            [month_close]
            + [midnight + timedelta(hours=24 * days) for days in range(1, 8)]
        )
        return loaded_at + timedelta(
            microseconds=self.choice([0, 0, 0, 0, -1, 1, 900_000_000])
        )

    def line(self) -> tuple:
        order_id, order_date = self.order()
        agreed_date = order_date + timedelta(self.randrange(1, 3))
        order_qty = self.choice([3, 10, 12, 800])
        actual_date = agreed_date + timedelta(self.choice([-1, 0, 0, 0, 0, 1, 2, 4, 9]))
        quantities = self.number(order_qty), self.number(
            order_qty + self.choice([0, 0, 2, -1, -2.5])
        )
        ids = order_id, self.choice(CUSTOMERS), self.choice(PRODUCTS)
        return (
            *ids,
            *map(self.spelt, (order_date, agreed_date, actual_date)),
            *quantities,
            self.landing(order_date),
        )

    def report(self) -> tuple:
        order_id, order_date = self.order()
        return (
            order_id,
            self.choice(CUSTOMERS),
            self.spelt(order_date),
            *self.choices(FLAGS, k=3),
            self.landing(order_date),
        )

    def hosted_line(self, line_id: int) -> tuple:
        order_id, order_date = self.order()
        default_dates = (
            order_date,
            order_date + timedelta(2),
            order_date + timedelta(self.choice([-1, 1, 2, 2, 3, 9, 10, 40])),
        )
        edge_dates = [
            None,
            None,
            date(24, 3, 5),
            date(951, 6, 1),
            date(2023, 12, 30),
            date(9999, 12, 30),
        ]
        dates = [self.mostly(day, edge_dates) for day in default_dates]
        edge_quantities = [
            None,
            None,
            Decimal(0),
            Decimal(-10),
            Decimal("0.0001"),
            Decimal("99999999999999.9999"),
        ]
        quantities = [
            self.mostly(Decimal(qty), edge_quantities)
            for qty in ("10", self.choice(["10", "10", "7.5"]))
        ]
        flags = self.choices(["t", "f"] * 10 + FLAGS, k=3)
        return (
            line_id,
            order_id,
            self.choice(CUSTOMERS),
            self.choice(PRODUCTS),
            *dates,
            *quantities,
            *flags,
        )

    def customer(self, customer_id: str | None) -> tuple:
        return (
            customer_id,
            self.choice(NAMES),
            self.choice(CITIES),
            self.choice(["USD", "usd", None]),
        )

    def product(self, product_id: str | None) -> tuple:
        return (
            product_id,
            self.choice(NAMES),
            self.choice(["dairy", None]),
            self.number(9),
            self.number(2),
        )

    def percentages(self) -> list:
        return [
            self.mostly(self.choice(PERCENTAGES), INVALID_NUMBERS) for _ in range(3)
        ]

    def with_repeats(self, rows: list) -> list:
        rows = rows + self.choices(rows, k=len(rows) // 8)
        return self.sample(rows, len(rows))

    def csv_text(self, feed_name: str, rows: list) -> str:
        headers = list(FEEDS[feed_name].headers.values())
        column_order = self.sample(range(len(headers)), len(headers))

        def format_field(value: str | None) -> str:
            text = (value or "").replace("\n", "")
            return (
                '"' + text.replace('"', '""') + '"'
                if set(text) & set('",') or self.random() < 0.1
                else text
            )

        header_row = [self.choice([name, name.upper()]) for name in headers]
        header_line, *lines = (
            ",".join(format_field(row[i]) for i in column_order)
            for row in [header_row, *rows]
        )
        fuzzed_lines = [
            self.mostly(
                line, [line + ",", line + '"', '"' + line, f'"a"b{line}', "", " "]
            )
            for line in lines
        ]
        line_ending = self.choice(["\n", "\r\n"])
        return (
            self.choice(["", "\ufeff", line_ending])
            + line_ending.join([header_line, *fuzzed_lines])
            + self.choice(["", line_ending])
        )


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate edge-case rows for every input table, keyed by table name."""
    generator = _RowGenerator(seed)
    lines = [generator.line() for _ in range(1500)]
    resent_lines = [
        (*line[:-1], line[-1] + timedelta(days=generator.choice([0, 1, 200])))
        for line in generator.sample(lines, 100)
    ]
    customer_ids = [
        "9",
        " 10",
        "011",
        "12",
        "12",
        "13",
        "x1",
        "",
        "1" * 18,
        "1" * 19,
        "\uff17",
        None,
    ]
    product_ids = [
        "p3",
        " p4",
        "p5",
        "p5",
        "P1",
        "01",
        "",
        "\uff5e",
        "\U0001d4b3",
        "unsold",
        None,
        None,
    ]
    change_timestamps = [
        datetime(2024, 12, 31, 23, 59, 59),
        datetime(2025, 1, 1),
        datetime(2025, 6, 15),
    ]
    tables = {
        "stg_fact_order_line": generator.with_repeats(lines + resent_lines),
        "stg_fact_aggregate": generator.with_repeats(
            [generator.report() for _ in range(400)]
        ),
        "stg_dim_customers": generator.with_repeats(
            [
                ("7", "Acme", "Northam", "INR"),
                (" 007", "Acme ", " Northam", "INR"),
                ("8", "Acme", None, "USD"),
            ]
            + [("14", "n" * 256, "Northam", "INR"), ("15", "Long", "Northam", "c" * 11)]
            + [generator.customer(key) for key in customer_ids]
        ),
        "stg_dim_products": generator.with_repeats(
            [
                ("p1", "Milk", "Dairy", "10.5", "0.3333"),
                ("p1 ", "Milk", "Dairy", "10.50", " 0.3333"),
            ]
            + [
                ("p2", "Milk", "Dairy", "999999999.9999", "1.0005"),
                ("p6", "Salt", "Dry", "free", "1"),
            ]
            + [generator.product(key) for key in product_ids]
        ),
        "stg_dim_targets_orders": generator.with_repeats(
            [
                ("7", "80", "70", "90"),
                (" 7", "80.0", "70", "+90"),
                ("8", "50", None, "50"),
            ]
            + [(key, *generator.percentages()) for key in ["007", *customer_ids]]
        ),
        "stg_target_changes": generator.with_repeats(
            [
                (
                    generator.choice(CUSTOMERS),
                    *generator.percentages(),
                    generator.choice(change_timestamps),
                )
                for _ in range(40)
            ]
        )
        + [(None, "50", "50", "50", change_timestamps[0])],
        "hosted_order_line": [
            generator.hosted_line(line_id)
            for line_id in generator.sample(range(-20, 9000), 1200)
        ],
    }
    files = [
        (
            feed.name,
            generator.csv_text(
                feed.name, generator.choices(tables[feed.staging_name], k=row_count)
            ),
        )
        for feed in FEEDS.values()
        for row_count in (0, 5, 30, 60)
    ]
    files += [
        (generator.choice([*FEEDS, "Orders"]), text)
        for _, text in generator.sample(files, 8)
    ] + files[1:4]
    invalid_contents = [
        None,
        None,
        "",
        "\ufeff\r\n\n",
        files[1][1].replace(",", ";"),
        "order_id,order_id\n1,2",
    ]
    files += [("order_lines", text) for text in invalid_contents]
    tables["csv_uploads"] = [
        (
            upload_id,
            feed,
            "upload.csv",
            datetime(2025, 1, 1) + timedelta(hours=upload_id),
            text,
        )
        for upload_id, (feed, text) in enumerate(generator.sample(files, len(files)))
    ]
    return tables
