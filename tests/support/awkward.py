"""Generate small random input tables that cover the edge cases the schemas allow.

Values are drawn from small pools, so duplicate keys, overlapping versions, boundary timestamps
and tied totals are far more common than in real data.
"""

import random
from datetime import date, datetime, timedelta

from tests.support import rows
from tidemart.functions.times import END_OF_TIME
from tidemart.model.feeds import DIMENSIONS, FEEDS

IDS = [-(2**63), -1, 0, *range(1, 13), 50, 70, 350, 2**63 - 1]
LINE_IDS = [-(2**63), *range(-5, 200), 2**63 - 1]
POSITIONS = [0, 1, 2, 3, 32, 127, 128, 255, 256, 2**40, 2**79, 2**79 + 5, 2**80 - 1]
AMOUNTS = [0, 0, 10, 10, -10, 20, "19.9999", "0.0001", 1000, 5000, "987654321098.7653"]
NAMES = [
    "",
    " ",
    "axle",
    "Axle",
    "axle ",
    " axle",
    "a|b",
    'say "hi", twice',
    "Äxle",
    "äxle",
    "斧",
]
NAMES += ["～", "\U0001f6b2" * 60]
DAYS = [date(2024, 11, 28), date(2024, 11, 30), date(2024, 12, 2)]
DATES = [
    *(date(1900, 1, 1), date(2020, 12, 31), date(2021, 1, 1), date(2021, 7, 1)),
    *(date(2021, 12, 31), date(2022, 1, 1), date(2023, 2, 28), date(2023, 4, 30)),
    *(date(2024, 1, 1), date(2024, 2, 28), date(2024, 2, 29), date(2024, 4, 1)),
    *(date(2024, 9, 30), date(2024, 11, 22), date(2024, 11, 25), date(2024, 11, 26)),
    *(date(2024, 11, 27), date(2024, 12, 31), date(2025, 1, 1), date(2042, 3, 9)),
]
TICK = timedelta(microseconds=1)
TIMES = [
    *(datetime(2020, 6, 1), datetime(2022, 1, 1), datetime(2022, 1, 1) + TICK),
    *(datetime(2022, 1, 2), datetime(2023, 3, 1) - TICK, datetime(2024, 3, 1)),
    *(datetime(2024, 3, 10, 2, 30), datetime(2024, 11, 27, 12)),
]
RUN_AGES = [-TICK, timedelta(0), timedelta(seconds=59), timedelta(minutes=30)]
RUN_AGES += [
    timedelta(minutes=30) + TICK,
    timedelta(seconds=1800.3),
    timedelta(seconds=1800.9),
]
RUN_AGES += [timedelta(days=1), timedelta(days=1) + TICK, timedelta(days=30, hours=-2)]
STATUSES = [
    "Succeeded",
    "Failed",
    "InProgress",
    "InProgress",
    "Cancelled",
    "FAILED",
    None,
]


class EdgeCaseTableGenerator(random.Random):
    """Seeded data generator whose `tables()` method returns rows for every input table."""

    def tables(self):
        tables = self.regular_tables()
        for dimension, make_row in zip(
            DIMENSIONS, (self.product, self.customer), strict=True
        ):
            quarantine = self.rejects(
                dimension.feed, make_row, tables[dimension.feed.name]
            )
            tables[f"{dimension.name}_quarantine"] = quarantine
        return tables | {"quarantine_fix": self.fixes(tables)}

    def regular_tables(self):
        return {
            "silver_product": self.versions(self.product, "product_id"),
            "silver_customer": self.versions(self.customer, "customer_id"),
            "silver_fact": [
                self.line(line_id) for line_id in self.sample(LINE_IDS, 150)
            ],
            "product_cdc": self.feed(self.product, 70),
            "customer_cdc": self.feed(self.customer, 70),
            "order_header_cdc": self.feed(self.header, 45),
            "order_detail_cdc": self.feed(self.detail, 700),
            "person": [self.person(person_id) for person_id in self.sample(IDS, 12)],
            "customer_address": self.addresses(),
            "product_subcategory": [
                rows.make_subcategory(*entry)
                for entry in enumerate(["Bikes", "bikes", None, "Bikes"])
            ],
            "sales_territory": [
                rows.make_territory(*entry) for entry in enumerate(["N", "S", "N"])
            ],
            "etl_run_log": [self.run(run_number) for run_number in range(80)],
        }

    def or_null(self, values):
        return self.choice(values) if self.random() < 0.8 else None

    def product(self):
        return rows.product(
            self.choice(IDS),
            product_name=self.choice(NAMES),
            color=self.or_null(["", "Red", "red ", "a colour beyond its width"]),
            list_price=self.choice([0, 20, 20, 20, "19.9999"]),
            standard_cost=self.choice([6, 6, 6, "0.0001"]),
            product_subcategory_id=self.or_null(range(-1, 5)),
            product_model_id=self.or_null([1, 2]),
        )

    def customer(self):
        return rows.customer(
            self.choice(IDS),
            person_id=self.or_null(IDS),
            territory_id=self.or_null([-1, 1, 1]),
            account_number=self.choice(["", "A-1", "A-1", "A-1", "A-1        "]),
            customer_type=self.choice(["I", "I", "I", "S", "i", "I "]),
        )

    def header(self):
        return rows.header(
            self.choice(IDS),
            self.choice(DATES),
            ship_date=self.or_null(DATES),
            customer_id=self.choice(IDS),
            territory_id=self.or_null(range(-1, 4)),
            sub_total=self.choice(AMOUNTS),
            online_order_flag=self.or_null([True, False]),
        )

    def detail(self):
        return rows.detail(
            self.choice(LINE_IDS),
            self.choice(IDS),
            product_id=self.choice(IDS),
            order_qty=self.choice([1, 1, 1, 2, 0, -32768, 32767]),
            unit_price=self.choice([10, 10, "10.01", "10.0101"]),
            unit_price_discount=self.choice([0, 0, 0, 1, 12]),
            line_total=self.choice(AMOUNTS),
        )

    def line(self, line_id):
        load_metadata = {
            "load_lsn": rows.lsn(self.choice(POSITIONS[:7])),
            "load_ts": self.choice(TIMES),
        }
        return (
            self.header()
            | self.detail()
            | load_metadata
            | {"sales_order_detail_id": line_id}
        )

    def versions(self, make_row, key):
        sampled_keys = self.sample(IDS, 15)
        unique_versions = {}
        for _ in range(70):
            row = make_row()
            valid_from = self.choice(TIMES)
            position = self.choice(POSITIONS[:7])
            valid_to = self.choice([*TIMES, rows.NOW, *[END_OF_TIME] * 5])
            version = rows.make_version(
                row, valid_from, valid_to, position, batch_id=self.or_null([1, 7])
            )
            version["is_current"] ^= self.random() < 0.15
            if row[key] in sampled_keys:
                unique_versions[row[key], valid_from, position] = version
        return list(unique_versions.values())

    def feed(self, make_row, count):
        """Generate CDC rows with occasional nulls and same-day or cross-day duplicates."""
        unique_changes = {}
        for _ in range(count):
            row = make_row()
            key, *value_columns = row
            if self.random() < 0.2:
                row[self.choice(value_columns)] = None
            operation = self.choice([0, 1, 2, 2, 2, 3, 4, 4, 4, 4])
            log_position = (self.choice(POSITIONS), self.choice([1, 2]))
            unique_changes[row[key], operation, log_position] = row
        return [
            rows.make_change(operation, position, row, day, seqval)
            for (_, operation, (position, seqval)), row in unique_changes.items()
            for day in self.choices(DAYS, k=self.choice([1, 1, 2]))
        ]

    def rejects(self, feed, make_row, feed_rows):
        """Generate changes missing a required value; about half tie in log order with feed rows."""
        change_key_columns = (feed.key, "start_lsn", "seqval", "cdc_op")
        unique_rejects = {}
        for row in self.feed(make_row, 20) + self.sample(feed_rows, 30):
            if row["cdc_op"] in (2, 4):
                overrides = make_row() | {
                    feed.key: row[feed.key],
                    self.choice(feed.required): None,
                }
                unique_rejects[tuple(row[name] for name in change_key_columns)] = (
                    row | overrides
                )
        return list(unique_rejects.values())

    def fixes(self, tables):
        """Generate up to three fixes per change, each supplying a subset of required columns."""
        fix_rows = []
        row_factories = (self.product, self.customer, self.header, self.detail)
        for feed, make_row in zip(FEEDS, row_factories, strict=True):
            rejects = tables.get(feed.name.replace("_cdc", "_quarantine"), [])
            for row in tables[feed.name] + rejects:
                for values in (make_row() for _ in range(self.randrange(4))):
                    fix_values = {
                        name: self.or_null([values[name]]) for name in feed.required
                    }
                    fix_rows.append(row | fix_values | {"feed": feed.name})
        self.shuffle(fix_rows)
        return [row | {"fix_id": fix_id} for fix_id, row in enumerate(fix_rows)]

    def person(self, person_id):
        names = {"first_name": self.or_null(NAMES), "last_name": self.or_null(NAMES)}
        return {"business_entity_id": person_id} | names

    def addresses(self):
        return [
            rows.make_address(
                customer_id,
                address_id,
                self.or_null(["Lake", "lake", "Hill"]),
                self.or_null(["East", "West"]),
                address_type_id=self.choice([2, 2, 3]),
            )
            for customer_id in IDS
            for address_id in self.sample(range(-2, 5), self.randrange(4))
        ]

    def run(self, run_number):
        start, end, updated = (
            self.or_null([rows.NOW - age for age in RUN_AGES]) for _ in range(3)
        )
        parent = self.choice(
            [
                run_number - 1,
                run_number - 1,
                run_number - 1,
                run_number,
                self.randrange(90),
            ]
        )
        return rows.run(
            f"run {run_number}",
            self.choice(STATUSES),
            parent_run_id=self.or_null([f"run {parent}"]),
            process_name=self.choice(["bronze", "silver.load", "SILVER", "räumen"]),
            run_message=self.or_null(["", "line\nbreak", "\U0001f6b2" * 150]),
            run_start=start,
            run_end=end,
            last_updated=updated,
            batch_id=self.or_null(range(-2, 9)),
            audit_status=self.or_null(["SUCCESS", "FAILED", "success"]),
            rows_inserted=self.or_null([0, 2**31 - 1]),
        )
