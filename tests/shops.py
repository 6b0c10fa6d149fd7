"""Small shop datasets for tests. All rows are synthetic, and corrupted values are deliberate."""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tillhouse.schemas import INPUT_SCHEMAS, RAW_COLUMNS

FEED_START = datetime(2024, 7, 1)

# Seven orders whose expected results can be calculated by hand.
CORNER_SHOP = {
    "raw_customers": [
        (" c1 ", "u1", "SP", "sao paulo", "01001"),
        ("c2", "u1", "SP", "sao paulo", "01001"),
        ("c3", "u2", "RJ", "niteroi", "24020"),
        ("c4", "u3"),
        ("c5", "u4", "MG", "uberaba", "38010"),
    ],
    "raw_products": [
        ("p1", "toys", "40", "300", "2", "500", "20", "10", "15"),
        ("p2", " books ", "35", "120", "1", "250.5", "18", "2", "12"),
        ("p3", " "),
    ],
    "raw_orders": [
        ("o1", "c1", "delivered", "23/01/2018 10:32", "23/01/2018 11:00"),
        (" o2", "c2", "delivered", "3/2/2018 9:05"),
        ("o3", "c3", " delivered ", "23/01/2018 23:59"),
        ("o4", "c4", "canceled", "10/02/2018 00:00"),
        ("o5", "c5", "processing"),
        ("o6", "cX", "delivered", "10/02/2018 12:00"),
        ("o7", "cY", "canceled", "10/02/2018 13:00"),
    ],
    "raw_order_items": [
        ("o1", "p1", "600.00", "20.00"),
        ("o1 ", "p2", "100.00", "5.00"),
        ("o2", " p1", "270.00", "5.00"),
        ("o3", "p2", "490.00", "10.00"),
        ("o3", "p2", "30.00", ""),
        ("o5", "p3", "499.99", "0.00"),
        ("o6", "pX", "50.00", "5.00"),
        ("o7", "p1", "-20.00", "5.00"),
        ("oX", "p1", "10.00", "1.00"),
    ],
}


def append_parquet_file(data_dir, table_name, rows):
    """Append one Parquet file to a table, padding short rows with empty strings."""
    schema = to_arrow_schema(INPUT_SCHEMAS[table_name])
    records = [dict(zip(schema.names, (*row, *[""] * len(schema)))) for row in rows]
    table_dir = Path(data_dir) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    file_name = f"part-{len(list(table_dir.iterdir()))}.parquet"
    # Write to a hidden file and rename it, so a running stream never reads a partial file.
    pq.write_table(pa.Table.from_pylist(records, schema), table_dir / f".{file_name}")
    (table_dir / f".{file_name}").rename(table_dir / file_name)


def write_shop(data_dir, **tables):
    """Write every input table and return the directory. Omitted tables are written empty."""
    for table_name in INPUT_SCHEMAS:
        append_parquet_file(data_dir, table_name, tables.get(table_name, []))
    return str(data_dir)


def message(message_id, changed_hour, *values, received_hour=None):
    """Build a feed row with timestamps given as hour offsets from FEED_START."""
    received_hour = changed_hour if received_hour is None else received_hour
    timestamps = (
        FEED_START + timedelta(hours=hour) for hour in (changed_hour, received_hour)
    )
    return (message_id, *timestamps, *values)


def generate_edge_case_shop(seed=7):
    """Generate low-cardinality tables with many ties, duplicates, blanks, nulls and hot keys."""
    rng = random.Random(seed)
    choice = rng.choice

    def make_key(prefix, cardinality, hot_key_rate=0.1):
        if rng.random() < 0.12:
            near_misses = [f"{prefix.upper()}1", f"{prefix}1\t"]
            return choice([None, "", "  ", *near_misses, prefix * 51, "𝒳", "ｚ"])
        number = 0 if rng.random() < hot_key_rate else rng.randrange(cardinality)
        return choice(["{}", "{}", "{}", " {}  "]).format(f"{prefix}{number}")

    def make_timestamp():
        if rng.random() < 0.12:
            return choice(
                [None, "", "31/02/2023 10:00", "2023-01-05 10:00", "5/1/2023 10:00:00"]
            )
        month, year = choice(
            [(11, 2022), (12, 2022), (1, 2023), (3, 2023), (12, 2023), (1, 2024)]
        )
        return f"{choice([1, 2, 9, 28])}/{month}/{year} {choice(['0:0', '00:30', '23:59'])}"

    def make_number():
        edge_cases = [
            None,
            "",
            "NaN",
            "12,5",
            "1e2",
            "-700",
            "0",
            "1.005",
            "123456789",
            "\t7\n",
            "-0.4",
        ]
        return (
            choice(edge_cases)
            if rng.random() < 0.25
            else choice(["10", "10", "250.00", "0.99"])
        )

    def make_order():
        statuses = (
            ["delivered"] * 4 + ["created"] * 4 + ["canceled", "Delivered", " ", None]
        )
        return (
            make_key("o", 90),
            make_key("c", 70),
            choice(statuses),
            *(make_timestamp() for _ in range(5)),
        )

    def make_item():
        return (
            make_key("o", 100),
            make_key("p", 30, hot_key_rate=0.33),
            make_number(),
            make_number(),
        )

    def make_customer():
        cities = [
            "São Luís",
            "SAO LUIS",
            "Sa\u0303o Luís ",
            'a, "b"\\',
            "two\nlines",
            "",
            None,
        ]
        state = choice(["AA", "AA", "aa", "BB", "", None])
        return (
            make_key("c", 75),
            make_key("u", 80),
            state,
            choice(cities),
            choice(["00120", None]),
        )

    def make_product():
        category = choice(["toys", "Toys", " café ", "books", "tools", "", None])
        return (make_key("p", 28), category, *(make_number() for _ in range(7)))

    def make_table(make_row, size):
        rows = [make_row() for _ in range(size)]
        return rows + rng.sample(rows, size // 10) + [(None,) * len(rows[0])]

    def make_feed(make_row, size):
        rows = []
        for message_id in rng.sample(range(10 * size), size):
            hour = rng.randrange(0, 150, 6) + choice([0, 0, 0.5])
            delay = choice([0, 0.0101, 30, 100, -0.0101])
            rows.append(
                message(message_id, hour, *make_row(), received_hour=hour + delay)
            )
        return rows + rng.sample(rows, size // 10)

    row_factories = dict(
        zip(RAW_COLUMNS, (make_order, make_item, make_customer, make_product))
    )
    return {
        "raw_orders": make_table(make_order, 120),
        "raw_order_items": make_table(make_item, 400),
        "raw_customers": make_table(make_customer, 100),
        "raw_products": make_table(make_product, 36),
        "order_feed": make_feed(lambda: (rng.random() < 0.15, *make_order()), 170),
        "item_feed": make_feed(make_item, 250),
        "customer_feed": make_feed(make_customer, 60),
        "product_feed": make_feed(make_product, 120),
        "csv_lines": _generate_edge_case_exports(rng, row_factories),
    }


def _generate_edge_case_exports(rng, row_factories):
    def format_csv_line(values):
        fields = ((value or "").replace("\n", " ") for value in values)
        return ",".join(
            (
                '"' + f.replace('"', '""') + '"'
                if rng.random() < 0.2 or set(f) & set(',"')
                else f
            )
            for f in fields
        )

    line_templates = ["{}"] * 12 + ["{}\r", "{},", '"{}', '{}x"', "", "\r", "x"]
    lines = [("notes/readme.csv", 1, "a,b"), ("notes/readme.csv", 2, "1,2")]
    for table_name, make_row in row_factories.items():
        columns = RAW_COLUMNS[table_name]
        headers = [columns, columns[::-1], columns[:-1], ("note", *columns, columns[0])]
        header_templates = ["{}", "\ufeff{}\r", "{}", "{}", None, "", '"{}']
        for file_no, header_template in enumerate(header_templates):
            path, header = (
                f"{table_name.removeprefix('raw_')}/{file_no}.csv",
                headers[file_no % 4],
            )
            if header_template is not None:
                lines.append((path, 1, header_template.format(format_csv_line(header))))
            for line_no in range(2, 25):
                values = (
                    dict(zip(columns, make_row())).get(name, "n") for name in header
                )
                lines.append(
                    (
                        path,
                        line_no,
                        rng.choice(line_templates).format(format_csv_line(values)),
                    )
                )
    return lines
