"""Builders for the edge-case, null-filled and empty test datasets.

Edge-case rows are sampled from small value pools to cover ties, division by zero, bucket boundaries, null grouping
keys and missing months. All names, addresses and malformed lines are synthetic.
"""

import json
import random
from collections.abc import Iterable, Mapping
from datetime import date, datetime, timedelta
from decimal import Decimal
from itertools import product
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillbook.sources.tables import SCHEMAS

# The last two values sort in opposite orders by code point and by UTF-16 code unit.
LABELS = ["north", "North", "North ", "", None, "a.b`c", "\uff21", "\U0001f600"]
TEXTS = [
    'say "hi", twice',
    "two\nlines",
    "old\r\nstyle",
    "back\\slash\\",
    " padded\t",
    "",
    None,
    "Zoë",
    "\\N",
    "#1",
]
SEGMENTS = [
    "key-ACCOUNT",
    "\tsmall  business\u00a0",
    "\u2003éLITE o'neil",
    "b2b",
    " ",
    "",
    None,
]
SIGNUP_DATES = [
    "2021-03-04",
    "2024-02-29",
    "2023-02-29",
    "2021-3-4",
    " 2021-03-04",
    "2021-03-04T00",
    "0000-01-01",
    None,
]
FLAGS = [0, 0, 0, 0, 0, 1, None, 2]

# Non-nullable columns of each table.
REQUIRED_COLUMNS = {
    "shop_orders": "order_id order_date",
    "order_lines": "order_line_id order_id order_date customer_id product_id quantity",
    "customer_records": "record_id customer_id changed_on",
    "product_records": "product_id",
    "order_events": "line_id batch_date raw_line",
    "subscribers": "customer_id signup_date churned",
    "nps_surveys": "survey_month",
    "store_days": "store_id sale_date",
    "daily_ops": "ops_date",
    "funnel_visits": "visit_id visit_date",
    "social_posts": "post_id posted_at",
    "players": "player_id",
}

# Synthetic, deliberately malformed input lines.
MALFORMED_JSON_LINES = [
    "",
    " ",
    "null",
    "42",
    "not\tjson 100%0A\nat all\r",
    '{"event_id": "cut", "ts": "2024-01-02T00:00:00Z", "payload": {"quantity": 1}',
    '{"event_id": "tail", "ts": "2024-01-02T00:00:00Z", "payload": {}} and more',
    '{"event_id": "twice", "ts": "2024-01-02T00:00:00Z", "payload": {}},{}',
    '[{"event_id": "listed", "ts": "2024-01-02T00:00:00Z", "payload": {}}]',
    "{'event_id': 'quoted', 'ts': '2024-01-02T00:00:00Z', 'payload': {}}",
    '{"event_id": "flat", "ts": "2024-01-02T00:00:00Z", "payload": "none"}',
    '{"event_id": "array", "ts": "2024-01-02T00:00:00Z", "payload": []}',
    '{"event_id": "bare", "ts": "2024-01-02T00:00:00Z"}',
]
INVALID_TIMESTAMPS = [
    "2024-02-30T00:00:00Z",
    "2024-01-02T24:00:00Z",
    "2024-01-02 00:00:00",
    "2024-01-02T00:00:00+01:00",
    None,
]


def to_decimals(*values: str | None) -> list[Decimal | None]:
    return [None if value is None else Decimal(value) for value in values]


def make_arrow_table(schema: str, rows: Iterable[Mapping | tuple]) -> pa.Table:
    """Build an Arrow table from tuples or dictionaries. Columns missing from a dictionary are null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        (
            row
            if isinstance(row, Mapping)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def frame(
    spark: SparkSession, schema: str, rows: Iterable[Mapping | tuple]
) -> DataFrame:
    """Create a DataFrame from ``rows``. ``schema`` is a DDL string or the name of an input table."""
    schema = SCHEMAS.get(schema, schema)
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def write_tables(out_dir: Path, tables: Mapping[str, Iterable[Mapping]]) -> str:
    """Write every input table as Parquet. Any table missing from ``tables`` is written empty."""
    out_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])),
            out_dir / f"{name}.parquet",
            row_group_size=100,
        )
    return str(out_dir)


def make_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    rng = random.Random(seed)

    def make_rows(num_rows: int, id_column: str | None, **pools: list) -> list[dict]:
        return [
            {name: rng.choice(pool) for name, pool in pools.items()}
            | ({id_column: row_id} if id_column else {})
            for row_id in rng.sample(range(1, num_rows + 1), num_rows)
        ]

    def with_duplicates(rows: list[dict]) -> list[dict]:
        return rows + rng.sample(rows, 5) + rows[:1] * (len(rows) // 2)

    def days_ago(*offsets: int) -> list[date]:
        return [date(2024, 1, 1) - timedelta(offset) for offset in offsets]

    def make_event_json() -> str:
        payload = make_rows(
            1,
            None,
            order_id=["O-1", "O-2", None],
            customer_id=TEXTS,
            category=LABELS,
            quantity=[0, 1, 3, -2, "3", True, None],
            unit_price=[0.05, 10, 59.9, 1e3, "12.5", "n/a", None],
            status=["delivered", "Delivered", "returned", "cancelled", None],
            warehouse=LABELS,
            source=LABELS,
            note=["100% €"],
        )[0]
        timestamps = [
            f"2024-01-0{day}T{time}Z"
            for day in (1, 2, 3)
            for time in ("00:00:00", "12:30:00", "23:59:59")
        ]
        event = {
            "payload": dict(
                rng.sample(sorted(payload.items()), rng.choice([0, 6, 9, 9, 9, 9]))
            ),
            "event_id": rng.choice(
                [None, "", "e-1", *["E-1"] * 30, *(f"E-{n}" for n in range(90))]
            ),
            "ts": rng.choice(timestamps * 5 + INVALID_TIMESTAMPS),
        }
        return json.dumps(
            event, ensure_ascii=rng.random() < 0.5, indent=rng.choice([None, None, 1])
        )

    order_dates = days_ago(
        -3,
        0,
        1,
        31,
        32,
        61,
        62,
        89,
        90,
        91,
        200,
        366,
        367,
        397,
        430,
        460,
        500,
        560,
        730,
        800,
        2300,
    )
    customer_ids = [*[1] * 30, *range(2, 60)]
    prices = to_decimals(
        "0.00", "0.05", "0.25", "10.01", "99.99", "2500.00", "10000.00", "-4.50", None
    )
    discounts = to_decimals("0.00", "0.00", "10.00", "12.50", "50.00", "100.00", None)
    counts = [0, 1, 1, 2, 8, 16, 400, None]
    series_dates = [
        date(2023, 8, 2) + timedelta(day) for day in range(140) if not 70 <= day < 86
    ]
    counts_with_outliers = [5] * 30 + [4, 6] * 8 + [0, 7, 40, -30, None]

    return {
        "shop_orders": with_duplicates(
            make_rows(
                240,
                "order_id",
                customer_id=[*customer_ids, None, 999],
                order_date=order_dates,
                status=["Completed"] * 4
                + ["Returned"] * 3
                + ["returned", "Completed ", None],
                category=LABELS,
                region=LABELS,
                channel=LABELS[:5],
                warehouse_id=TEXTS,
                sales_rep=LABELS + TEXTS,
                quantity=counts,
                unit_price=prices,
                discount_pct=discounts,
                cost_per_unit=prices,
                order_value=prices,
                delivery_days=[-1, 0, 3, 4, 7, 8, 10, 11, None],
                return_reason=[*TEXTS, "long " * 900],
            )
        ),
        "order_lines": make_rows(
            700,
            "order_line_id",
            order_id=[*[7] * 100, *range(1, 260)],
            order_date=order_dates,
            customer_id=[*customer_ids, 999],
            product_id=[*[1] * 30, *range(2, 66)],
            city=["north", "north", "North", "", None],
            state=["A", "A", "A", "B", None],
            region=["X", "X", "X", "x", None],
            channel=LABELS[:5],
            quantity=[0, 1, 1, 2, 5, -1],
            unit_price=prices,
            discount_pct=discounts,
            unit_cost=prices,
            is_returned=FLAGS,
            is_cancelled=FLAGS,
        ),
        "customer_records": make_rows(
            150,
            "record_id",
            customer_id=customer_ids[:50],
            changed_on=order_dates[1:],
            name=["Ada", "Ada", "Ada", None],
            is_active=[True, True, True, None],
        )
        + [
            record | {"record_id": record["record_id"] + 150}
            for record in make_rows(
                90,
                "record_id",
                customer_id=list(range(22, 56)),
                changed_on=order_dates,
                name=TEXTS,
                email=["ada@mail.example", "", None],
                city=["Unknown", "unknown", "", None],
                state=LABELS,
                segment=SEGMENTS,
                signup_date=SIGNUP_DATES,
                is_active=[True, False, None],
                credit_limit=prices,
            )
        ],
        "product_records": with_duplicates(
            make_rows(
                60,
                "product_id",
                name=TEXTS[:7],
                category=LABELS[2:5],
                brand=["B", None],
                cost_price=prices,
                list_price=to_decimals(
                    "-1.00",
                    "0.00",
                    "0.80",
                    "100.00",
                    "100.01",
                    "500.00",
                    "1000.00",
                    "1000.01",
                    None,
                ),
                stock_qty=[-1, 19, 20, None],
                is_active=[True, False, None],
            )
        ),
        "order_events": [
            row
            | {
                "raw_line": (
                    MALFORMED_JSON_LINES[i]
                    if i < len(MALFORMED_JSON_LINES)
                    else make_event_json()
                )
            }
            for i, row in enumerate(
                make_rows(300, "line_id", batch_date=days_ago(1, -1, -2))
            )
        ]
        + [{"line_id": 301, "batch_date": date(2023, 11, 5), "raw_line": ""}],
        "subscribers": make_rows(
            70,
            "customer_id",
            plan=["Basic", "Basic", "basic", "", None],
            region=LABELS[:5],
            channel=LABELS,
            signup_date=days_ago(
                -5, 0, 1, 91, 180, 181, 359, 360, 366, 720, 1080, 1081, 1800, 1801
            ),
            monthly_charges=to_decimals(
                "0.10", "0.20", "0.30", "0.70", "1.10", "2.90", "3.10", None
            ),
            num_products=[None],
            support_calls=[0, 1, 1, 2, 2, 3, 7, 8, 40, None, None, None],
            late_payments=[3, 4, None],
            complaints_6m=[2, 3, None],
            avg_session_days=to_decimals("1.5", None),
            churned=[0, 0, 1, 2],
        ),
        "nps_surveys": make_rows(
            160,
            None,
            survey_month=[day.replace(day=1) for day in order_dates[:14]],
            score=[-1, 6, 7, 8, 9, 10, 99, None],
        ),
        "store_days": [
            row | {"sale_date": day}
            for day in series_dates
            for row in make_rows(
                rng.choice([5, 6]),
                None,
                store_id=[1, 1, 1, 2],
                category=["Support", "Support", "sub-region: x", None],
                region=["", "X", None],
                revenue=to_decimals(*["10.10"] * 40, "0.00", "-55.55", "900.01", None),
                orders=counts_with_outliers,
                returns=[0] * 150 + [1, None],
            )
        ],
        "daily_ops": [
            make_rows(
                1,
                None,
                tickets_opened=counts_with_outliers,
                escalations=[0] * 40 + [3, None],
                csat_score=to_decimals(
                    *["4.10", "4.20"] * 20, "4.50", "3.80", "4.51", None
                ),
                ad_spend=prices,
                conversions=counts_with_outliers,
                cpc=to_decimals("0.3333", "0.3334", "0.0000", None),
                roas=to_decimals(*["2.00"] * 40, "-2.00", None),
            )[0]
            | {"ops_date": day}
            for day in [*series_dates, date(2024, 1, 2)]
        ],
        "funnel_visits": make_rows(
            320,
            "visit_id",
            visit_date=order_dates[:8],
            channel=LABELS,
            device=[*LABELS, "channel"],
            **dict.fromkeys(
                ["product_view", "add_to_cart", "checkout", "purchase"],
                [1, 1, 1, 1, 0, 2, None],
            ),
        ),
        "social_posts": make_rows(
            200,
            "post_id",
            platform=LABELS,
            post_type=LABELS,
            posted_at=[
                datetime(2023, *month_day_hour, 30)
                for month_day_hour in product((3, 4), (1, 12), (2, 10, 23))
            ],
            reach=[0, 32, 160, 800, 2_000_000_000, None],
            impressions=[7, None],
            likes=[*counts, 2_000_000_000],
            comments=[3, 3, 3, 3, None],
            shares=[*range(0, 120, 3), None],
            followers_gained=[-7, 0, 3, None],
            ad_spend=prices,
            ad_clicks=[-1, 0, 8, None],
            conversions=[0, 0, 8, None],
            revenue=prices,
        ),
        "players": make_rows(
            90,
            "player_id",
            name=TEXTS,
            age=[16, 22, 23, 28, 29, 40, None],
            position=LABELS,
            league=LABELS,
            nationality=TEXTS,
            preferred_foot=[None],
            appearances=[-1, *counts],
            goals=counts,
            assists=counts,
            avg_rating=to_decimals("6.5", "7.0", None),
            market_value_m=to_decimals(
                "0.10", "0.20", "0.35", "0.70", "4.10", "20.10", None
            ),
        ),
    }


def make_null_tables() -> dict[str, list[dict]]:
    """Return the edge-case tables with every nullable column left null."""
    return {
        name: [
            {column: row[column] for column in REQUIRED_COLUMNS[name].split()}
            for row in rows
        ]
        for name, rows in make_edge_case_tables().items()
    }
