"""Small synthetic tables with many ties, duplicates, nulls and deliberately malformed strings."""

import json
import math
import random
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from storelake.schemas import RECORD_COLUMNS, RECORD_FIELDS

_TIME = pa.timestamp("us")
_CENTS = pa.decimal128(12, 2)
_INT = pa.int32()
_LONG = pa.int64()
_DOUBLE = pa.float64()


def _schema(names: Sequence[str], **types: pa.DataType) -> pa.Schema:
    return pa.schema([(name, types.get(name, pa.string())) for name in names])


SCHEMAS = {
    "sales_events": _schema(
        RECORD_COLUMNS,
        quantity=_INT,
        unitprice=_DOUBLE,
        salesamount=_DOUBLE,
        temperature=_DOUBLE,
        anomalyflag=_INT,
    ),
    "device_readings": _schema(RECORD_COLUMNS),
    "sales_messages": pa.schema(
        {
            "partition_id": _LONG,
            "sequence_no": _LONG,
            "enqueued_at": _TIME,
            "body": pa.binary(),
        }
    ),
    "device_csv_lines": _schema(["file_name", "line_no", "line_text"], line_no=_LONG),
    "warehouse_orders": _schema(
        ["order_key", *RECORD_COLUMNS[:9], "updated_at"],
        order_key=_LONG,
        quantity=_INT,
        unitprice=_CENTS,
        salesamount=_CENTS,
        ordertime=_TIME,
        updated_at=_TIME,
    ),
    "erasure_requests": _schema(["request_id", "customerid"], request_id=_LONG),
    "fact_archive": _schema(
        "orderid customerid storeid_norm productcategory region quantity unitprice sales_amount "
        "ordertime devicetype temperature devicestatus anomalyflag_sales anomalytype".split(),
        storeid_norm=_LONG,
        quantity=_INT,
        unitprice=_DOUBLE,
        sales_amount=_CENTS,
        ordertime=_TIME,
        anomalyflag_sales=_INT,
    ),
}

CSV_HEADER = ",".join(RECORD_FIELDS)

# Year and month boundaries, the start of daylight saving time, and days exactly a week apart.
_DAYS = [datetime(2023, 12, 31), *[datetime(2024, 3, day) for day in (3, 10, 31)]]
_DAYS += [datetime(2024, 4, 1), datetime(2024, 4, 30), datetime(2024, 5, 1)]
# Offsets from midnight that fall exactly on, and just past, the jobs' time thresholds.
_OFFSET_SECONDS = [0, 60, 120, 181, 900, 3600, 7381, 9000, 16200.5, 86399.999999]

_COLUMN_VALUES = {
    "region": ["North"] * 6
    + ["South", None, "", "north", "West ", "North/East", "a=b%20c"],
    "storeid": ["Store-001"] * 8
    + [
        "Store-002",
        "Store-1",
        " 001 ",
        "Store-Store-3",
        "store-4",
        "Store-1.5",
        "",
        None,
    ],
    "product": ["Mobile", "Laptop", "Printer", "Smartwatch"]
    + ["mobile", 'A, "B"', "é" * 300, "", None],
    "quantity": [1, 1, 2, 0, -1, 2**31 - 1, None],
    "unitprice": [9.99, 9.99, 10.0, 25.0, 0.5, 0.0, None],
    "salesamount": [
        0.1,
        0.2,
        0.3,
        19.98,
        -5.0,
        0.0,
        0.1234567,
        1e9,
        math.nan,
        math.inf,
        None,
    ],
    "devicetype": ["POS"] * 5 + ["Sensor", "pos", "", None],
    "temperature": [20.0, 20.5, 21.0, 21.0, 22.25, 29.0, 45.0, -127.0, 185.0, None],
    "devicestatus": ["OK", "OK", "OK", "FAIL", "FAIL", "WARN", "fail", " OK", "", None],
    "anomalyflag": [0, 0, 1, 1, 2, -1, None],
    "anomalytype": ["Overheat", "Jam", "Jam: 0x1f", "", None, None],
}
# The last two sort differently by code point than in UTF-16.
_EDGE_CASE_IDS = [None, None, "", "x1", "X1 ", "Ｘ", "\U0001f600"]
_INVALID_TIMESTAMPS = [
    None,
    "",
    "31/03/2024 10:00",
    "2024-02-30",
    "2024-03-10 25:00:00",
    "now",
    "epoch",
]
_EDGE_CASE_NUMBERS = [
    "NaN",
    "ERR",
    "31,5",
    "88.2F",
    "1.2e1",
    " 1 ",
    "01",
    "1.0",
    "2.5",
    "1e999",
    "",
    ".",
]
_INVALID_BODIES = [None, b"", b" ", b"{}", b"[]", b"null", b"7", b'{"OrderID":"X1"']
_INVALID_BODIES += [b"{'OrderID':'X1'}"]
_INVALID_BODIES += [
    b'[{"OrderID":"X1"}]',
    b'{"OrderID":"X1"} tail',
    b'{"orderid":"X1","Region":5}',
]


class _DataGenerator(random.Random):
    def an_id(self, cardinality: int) -> str | None:
        return (
            self.choice(_EDGE_CASE_IDS)
            if self.random() < 0.1
            else f"X{self.randrange(cardinality)}"
        )

    def instant(self) -> datetime:
        return self.choice(_DAYS) + timedelta(seconds=self.choice(_OFFSET_SECONDS))

    def time_text(self) -> str | None:
        timestamp = self.instant()
        timestamp_strings = [
            *[str(timestamp)] * 4,
            f" {timestamp.isoformat()}Z ",
            f"{(timestamp + timedelta(hours=5.5)).isoformat()}+05:30",
            f"{timestamp - timedelta(hours=8)}-08:00",
            f"{timestamp:%Y-%m-%dT%H:%M}",
            f"{timestamp:%Y-%m-%d}",
            self.choice(_INVALID_TIMESTAMPS),
        ]
        return self.choice(timestamp_strings)

    def cents(self) -> Decimal | None:
        return self.choice(
            [*map(Decimal, ["0.10", "0.20", "0.30", "19.98", "-5", "0"]), None]
        )

    def sale(self) -> dict:
        row = {name: self.choice(values) for name, values in _COLUMN_VALUES.items()}
        row |= {"orderid": self.an_id(250), "customerid": self.an_id(300)}
        return row | {"ordertime": self.time_text()}

    def reading(self) -> dict:
        row = {
            name: None if value is None else str(value)
            for name, value in self.sale().items()
        }
        for name in ("quantity", "salesamount", "temperature", "anomalyflag"):
            if self.random() < 0.2:
                row[name] = self.choice(_EDGE_CASE_NUMBERS)
        return row

    def message(self, index: int) -> dict:
        sale = self.sale()
        sale["salesamount"] = self.choice([0.1, 0.2, 5, -1.5, 1e3, "9.99", None])
        sale["quantity"] = self.choice([1, 1, 1, 0, -2, 2.5, "3", 2**31, None])
        fields = self.sample(list(RECORD_FIELDS), self.choice([14, 14, 13]))
        payload = json.dumps(
            {name: sale[name.lower()] for name in fields}, ensure_ascii=index % 2
        )
        delay = self.choice([-1, 0, 59.5, 60, 3600, 86400, 172800, 900000])
        return {
            "partition_id": self.choice([0, 0, 0, 1]),
            "sequence_no": index + (index // 100) * 2**33 + 65500,
            "enqueued_at": self.instant() + timedelta(seconds=delay),
            "body": (
                self.choice(_INVALID_BODIES)
                if self.random() < 0.15
                else payload.encode()
            ),
        }

    def line(self) -> str:
        reading = self.reading()
        line = to_csv_line(reading)
        truncated = ",".join(line.split(",")[:3])
        return self.choice(
            [line] * 12
            + [f"{line},surplus", truncated, "", "  ", CSV_HEADER, "# remark"]
        )

    def booking(self, index: int) -> dict:
        return self.sale() | {
            "order_key": index**5 - 50,
            "unitprice": self.cents(),
            "salesamount": self.cents(),
            "ordertime": self.choice([self.instant(), None]),
            "updated_at": self.choice([*_DAYS[:2], None]),
        }

    def fact(self) -> dict:
        return self.sale() | {
            "customerid": self.an_id(30),
            "storeid_norm": self.choice(
                [1] * 6 + [2, 3, 4, 5, 6, 7, 8, 0, 2**40, None]
            ),
            "productcategory": self.choice(["Electronics", "Wearables", None]),
            "sales_amount": self.cents(),
            "ordertime": self.instant(),
            "temperature": self.choice(_EDGE_CASE_NUMBERS),
            "devicestatus": self.choice(["OK", "UNKNOWN"]),
            "anomalyflag_sales": self.choice([0, 0, 1]),
        }

    def with_repeats(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.sample(rows, len(rows) // 10) + [rows[0]] * 20
        return self.sample(rows, len(rows))


def to_csv_line(record: Mapping[str, str | None]) -> str:
    """Serialize a record as a line of a device CSV file."""
    values = [(record.get(name) or "").replace('"', '\\"') for name in RECORD_COLUMNS]
    return ",".join(
        f'"{value}"' if "," in value or '"' in value else value for value in values
    )


def tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate rows for all seven tables. Columns missing from a row are null."""
    generator = _DataGenerator(seed)
    csv_files = {
        "a.csv": [CSV_HEADER, *[generator.line() for _ in range(200)]],
        "b c+1.csv": ["", " ", CSV_HEADER, *[generator.line() for _ in range(60)]],
        "only-header.csv": [CSV_HEADER],
    }
    return {
        "sales_events": generator.with_repeats(
            [*[generator.sale() for _ in range(300)], {}]
        ),
        "device_readings": generator.with_repeats(
            [*[generator.reading() for _ in range(400)], {}]
        ),
        "sales_messages": generator.with_repeats(
            [generator.message(index) for index in range(250)]
        ),
        "device_csv_lines": [
            {"file_name": name, "line_no": line_no, "line_text": text}
            for name, lines in csv_files.items()
            for line_no, text in enumerate(lines, start=1)
        ],
        "warehouse_orders": [generator.booking(index) for index in range(200)],
        "fact_archive": generator.with_repeats([generator.fact() for _ in range(400)]),
        "erasure_requests": [
            {"request_id": request_id, "customerid": customer_id}
            for request_id, customer_id in enumerate(
                [" x1 ", "X2", "X2", "ｘ", "", " ", None, "unknown"]
            )
        ],
    }


def write_table(path: Path, name: str, rows: Sequence[dict]) -> None:
    """Write rows to a single Parquet file using the named table's schema."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), SCHEMAS[name]), path)


def write_folder(data_dir: Path, rows_by_table: Mapping[str, Sequence[dict]]) -> str:
    """Write each table as a Parquet file in ``data_dir``."""
    for name, rows in rows_by_table.items():
        write_table(data_dir / f"{name}.parquet", name, rows)
    return str(data_dir)


def write_csv_files(csv_dir: Path) -> str:
    """Write the ``device_csv_lines`` rows from ``tables`` as raw CSV files."""
    csv_dir.mkdir()
    for line in tables()["device_csv_lines"]:
        with (csv_dir / line["file_name"]).open("a", encoding="utf-8") as file:
            print(line["line_text"], file=file)
    return str(csv_dir)
