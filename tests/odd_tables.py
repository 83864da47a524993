"""Generate small versions of the marketplace tables, consisting mostly of edge-case rows.

All data is synthetic, including the corrupt messages. Values come from short lists to produce key
collisions, duplicate rows and boundary timestamps. Each table is a directory of two Parquet files
with rows in random order.
"""

import json
import random
from collections.abc import Iterator
from datetime import datetime, timedelta
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq

from rowtide.sources import dataset

Row = dict[str, Any]

TEXTS = [
    *(
        None,
        "",
        " ",
        " padded ",
        "Ad",
        "ad",
        "null",
        "\\N",
        "#note",
        "a,b",
        "a;b",
        '"',
        '""',
    ),
    *(
        'say "hi"',
        "back\\",
        '\\"',
        "two\nlines",
        "cr\r\nlf",
        "\r",
        "tab\t",
        '":1,"',
        " ",
    ),
    *("é", "é", "\U0001f600", "￮", "\U0001f600" * 255, "x" * 256),
]
NAMES = ["Shop", "Shop", "Shop", "shop", "Shop ", "", "a,\n", None]
IDS = [7, 7, 7, 7, 7, 0, 1, 2, 3, 99, 100, -1, -101, 2**31, 2**53 + 1, *range(200, 215)]
INTS = [None, 0, 1, 1, 100, -5, 2**31 - 1, -(2**31)]
LONGS = [*INTS, 2**31, -(2**31) - 1, 2**63 - 1]
TABLES = [
    *[("market", "ads")] * 5,
    ("market", "Ads"),
    ("outlet", "ads"),
    ("a/b", "c=d %"),
]
# The first hour falls in New York's DST gap. The others cover timestamps the jobs treat specially.
HOURS = ["2026-03-08 02:00", "2026-03-11 23:00", "2026-03-12 11:00", "2026-03-12 19:30"]
SECONDS = [0, 0, 4.999, 5, 119.999, 120, 125, 600, 1800, 1860, 3599.5, 3600, 3601, 5400]

JSON_NUMBERS = [
    "12",
    "-7",
    "12.50",
    "-0.9",
    "+1",
    " 1",
    "",
    "x",
    12.7,
    -12.7,
    2147483647.9,
    True,
]
JSON_TIMES = [
    *(
        None,
        "2026-03-08T02:30:00.678Z",
        "2026-03-08 02:30:00",
        "2026-02-30T00:00:00Z",
        "",
    ),
    *(
        "2026-3-8T02:30:00Z",
        "2026-03-08T02:30:00",
        "2026-03-08T02:30:00Z\n",
        1772937000999,
        -1,
    ),
]
INVALID_JSON_OBJECTS = [
    "",
    " \t",
    "null",
    "7",
    '"text"',
    "[]",
    '[{"id": 1}]',
    "{'id': 1}",
    '{"id": 01}',
]
EXTRA_FIELD_VALUES = [
    1,
    2.5,
    "x",
    None,
    True,
    [],
    {},
    [[1, 2], []],
    {"deep": [{"er": {"a.b": 1}}, 2]},
]

_TIME = pa.timestamp("us")
_TEXT = pa.string()
_INT = pa.int32()
_LONG = pa.int64()
_AD_IMAGE_TYPES = {
    "title": _TEXT,
    "description": _TEXT,
    "price": _INT,
    "seller": _TEXT,
    "created_at": _TIME,
}
# Explicit Arrow types for columns whose type can't be inferred from their Python values.
_TYPES = {
    "ads": _AD_IMAGE_TYPES,
    "ad_replica": _AD_IMAGE_TYPES,
    "snapshot_rows": _AD_IMAGE_TYPES,
    "ad_binlog": {
        "before_row": pa.struct(_AD_IMAGE_TYPES),
        "after_row": pa.struct(_AD_IMAGE_TYPES),
    },
    "change_topic": {"partition_no": _INT},
    "listing_topic": {"partition_no": _INT},
    "consumer_offsets": {"partition_no": _INT},
    "nested_docs": {"c": pa.list_(pa.struct({"c1": _TEXT, "c2": _LONG}))},
    "flat_rows": {"a": _INT, "b": _INT, "c_c2": _INT},
}


class _EdgeCaseGenerator(random.Random):
    def mostly(
        self, default: Any, edge_cases: list[Any], edge_case_rate: float = 0.15
    ) -> Any:
        return self.choice(edge_cases) if self.random() < edge_case_rate else default

    def time(self) -> datetime:
        return datetime.fromisoformat(self.choice(HOURS)) + timedelta(
            seconds=self.choice(SECONDS)
        )

    def image(self) -> Row:
        return {
            "title": self.mostly("Bike", TEXTS),
            "description": self.mostly(None, [*TEXTS, "é" * 32_768]),
            "price": self.choice(INTS),
            "seller": self.mostly(self.choice(NAMES), ["s" * 101], 0.05),
            "created_at": self.mostly(
                None, [self.time(), datetime(1969, 1, 1, 0, 0, 0, 1)], 0.4
            ),
        }

    def spoil(self, fields: Row) -> Row:
        """Simulate schema drift by occasionally dropping a field, uppercasing its name or adding one."""
        name = self.choice(list(fields))
        remaining = {key: value for key, value in fields.items() if key != name}
        extra = {
            self.choice(["extra", "Extra", "a b", 'q"']): self.choice(
                EXTRA_FIELD_VALUES
            )
        }
        return self.mostly(
            fields,
            [remaining, remaining | {name.upper(): fields[name]}, fields | extra],
        )

    def json(self, fields: Row) -> str:
        text = json.dumps(self.spoil(fields), ensure_ascii=self.random() < 0.5)
        return self.mostly(
            text,
            [*INVALID_JSON_OBJECTS, text[:-1], f"{text}x", f"{text},1]", f" {text}\t"],
        )

    def record(self, index: int, fields: Row) -> Row:
        value = self.mostly(self.json(fields).encode(), [None, b'{"x": "\xff"}'], 0.08)
        position = {"partition_no": index % 3, "msg_offset": index // 3 * 2}
        return position | {"msg_value": value, "broker_time": self.time()}

    def ads(self) -> Iterator[Row]:
        for id in self.sample(sorted(set(IDS)), 18):
            image = self.image()
            required = {"title": "", "price": 0, "seller": ""}
            yield {
                "id": id,
                **image,
                **{key: image[key] or required[key] for key in required},
            }

    def ad_replica(self) -> Iterator[Row]:
        for id in self.sample(sorted(set(IDS)), 18):
            yield {
                "id": id,
                **self.mostly(self.image(), [dict.fromkeys(_AD_IMAGE_TYPES)]),
            }

    def ad_binlog(self) -> Iterator[Row]:
        for i in range(400):
            op = self.choice("cuuuudU")
            db_name, table_name = self.choice(TABLES)
            row = {
                "log_pos": i * 23 - 100,
                "txn_id": self.mostly(i // 2, [1000], 0.1),
                "committed_at": self.time(),
                "db_name": db_name,
                "table_name": table_name,
                "op": op,
                "id": self.mostly(self.choice(IDS), [1000 + i]),
                "old_id": self.mostly(None, IDS, 0.25),
                "before_row": self.mostly(
                    self.image(), [None], 0.9 if op == "c" else 0.1
                ),
                "after_row": self.mostly(
                    self.image(), [None], 0.9 if op == "d" else 0.1
                ),
            }
            yield from [row] * self.mostly(1, [2, 3])

    def message_image(self) -> Any:
        image = self.image() | {
            "id": self.mostly(self.choice(IDS), [None, "7", 7.5, 2**63]),
            "price": self.mostly(self.choice(LONGS), JSON_NUMBERS, 0.3),
            "created_at": self.mostly("2026-03-08T02:30:00Z", JSON_TIMES, 0.3),
        }
        return self.mostly(self.spoil(image), [None, None, None, {}, [], "row"])

    def change_topic(self) -> Iterator[Row]:
        sent_values = [b""]
        for i in range(450):
            payload = {
                "op": self.mostly(self.choice("ccuuudr"), [None, "C", "t", ""], 0.08),
                "before": self.message_image(),
                "after": self.message_image(),
                "source": {
                    "pos": self.randrange(999),
                    "ts_ms": self.mostly(i, [None, "1", 0.5]),
                },
            }
            fields = {
                "payload": self.mostly(self.spoil(payload), [None, {}, [], 1], 0.05)
            }
            record = self.record(i, fields)
            sent_values.append(self.mostly(record["msg_value"], sent_values))
            key = self.mostly(
                str(self.choice(IDS)).encode(), [None, b"", str(i).encode()], 0.3
            )
            yield record | {"msg_key": key, "msg_value": sent_values[-1]}

    def capture_list(self) -> Iterator[Row]:
        for db_name, table_name in [*TABLES[3:5], *TABLES[6:], ("Outlet", "drafts")]:
            yield {"db_name": db_name, "table_name": table_name}

    def consumer_offsets(self) -> Iterator[Row]:
        for group in ("replica_writer", "Replica_writer", "archiver"):
            for topic in ("change_topic", "listing_topic", "gone"):
                for partition, offset in zip(
                    self.sample([0, 1, 2, 5], 3), (40, 101, 9999)
                ):
                    position = {"partition_no": partition, "next_offset": offset}
                    yield {"group_name": group, "topic": topic, **position}

    def listing(self) -> Row:
        return {
            "id": self.mostly(self.choice(IDS), [None]),
            "product": self.choice(NAMES),
            "description": self.mostly("red bike", TEXTS, 0.4),
            "price": self.mostly(50_000, [None, 0, -5, 2**62, 2**63 - 1], 0.3),
            "kdv": self.mostly(0.1, [None, 0.0, 20.0, 1e-7], 0.3),
        }

    def listing_events(self) -> Iterator[Row]:
        sent_events: list[Row] = []
        for i, event_time in enumerate(sorted(self.time() for _ in range(500))):
            listing = self.listing() | {
                "timestamp_column": self.mostly(event_time, [None], 0.05)
            }
            sent_events.append(self.mostly(listing, sent_events or [listing], 0.25))
            arrived_at = event_time + timedelta(
                seconds=self.mostly(0, [5, 5.000001, -200])
            )
            late_override = self.mostly(
                {}, [{"timestamp_column": event_time - timedelta(minutes=3)}], 0.1
            )
            yield {
                "arrival_no": i * 3 - 9,
                "arrived_at": arrived_at,
                **sent_events[-1],
                **late_override,
            }

    def written_listing(self) -> Row:
        listing = self.listing()
        return listing | self.mostly(
            {}, [{self.choice(list(listing)): self.choice(EXTRA_FIELD_VALUES)}]
        )

    def listing_topic(self) -> Iterator[Row]:
        for i in range(400):
            event_time = self.time().isoformat(
                " ", self.choice(["seconds", "milliseconds"])
            )
            raw_timestamp = self.mostly(
                event_time, [*JSON_TIMES, "2026-02-30 00:00:00", "2026-03-08 24:00:00"]
            )
            yield self.record(
                i, self.written_listing() | {"timestamp_column": raw_timestamp}
            )

    def line(self, index: int, fields: Row) -> Row:
        file_name = self.choice(["big", "big", "big", "Big", "", "￮", "\U0001f600"])
        return {
            "file_name": file_name,
            "line_no": index + 1,
            "line_text": self.json(fields),
        }

    def listing_lines(self) -> Iterator[Row]:
        for i in range(300):
            yield self.line(i, self.written_listing()) | {"received_at": self.time()}

    def document(self) -> Row:
        elements = [
            self.mostly(
                {"c1": self.mostly("x", TEXTS, 0.4), "c2": self.mostly(1, LONGS)},
                [None],
            )
            for _ in range(self.choice([0, 1, 1, 2, 3, 4, 17]))
        ]
        numbers = {"a": self.mostly(1, LONGS, 0.3), "b": self.mostly(1, LONGS, 0.3)}
        return numbers | {"c": self.mostly(elements, [None], 0.1)}

    def snapshot_chunks(self) -> Iterator[Row]:
        for chunk_no in range(30):
            first_id = self.choice(IDS[5:])
            low_pos = self.randrange(4, 12) * 1000
            id_range = {
                "first_id": first_id,
                "last_id": first_id + self.choice([-1, 0, 0, 1, 3, 20]),
            }
            yield {
                "chunk_no": chunk_no,
                **id_range,
                "low_pos": low_pos,
                "high_pos": self.choice([low_pos, 12_000, None]),
            }

    def snapshot_rows(self) -> Iterator[Row]:
        for chunk_no in range(32):
            for id in self.sample(sorted({*IDS, 4, 5, 215}), 20):
                yield {"chunk_no": chunk_no, "id": id, **self.image()}

    def nested_docs(self) -> Iterator[Row]:
        for i in range(80):
            yield {"object_id": f"{i:024x}", **self.document()}

    def doc_export(self) -> Iterator[Row]:
        for i in range(200):
            object_id = self.mostly(
                {"$oid": f"{self.randrange(120):024x}"}, [None, "7", {"$oid": 7}]
            )
            invalid_values = [
                *EXTRA_FIELD_VALUES,
                [{"c1": 1}],
                [{"c2": "1"}],
                [{}],
                [{"C1": 1}],
            ]
            mistyped = self.mostly(
                {}, [{self.choice("abc"): self.choice(invalid_values)}], 0.2
            )
            yield self.line(i, {"_id": object_id, **self.document(), **mistyped})

    def flat_rows(self) -> Iterator[Row]:
        for _ in range(200):
            a, b, c_c2 = (self.mostly(1, INTS, 0.3) for _ in range(3))
            yield {"a": a, "b": b, "c_c1": self.mostly("x", TEXTS, 0.4), "c_c2": c_c2}


def write(output_dir: Path, seed: int, empty: bool = False) -> str:
    """Write all tables to `output_dir` as Parquet. If `empty` is set, write only their schemas."""
    generator = _EdgeCaseGenerator(seed)
    for name in dataset.TABLES:
        rows = list(getattr(generator, name)())
        generator.shuffle(rows)
        types = _TYPES.get(name, {})
        columns = {
            key: pa.array([row[key] for row in rows], types.get(key)) for key in rows[0]
        }
        table = pa.table(columns)
        parts = (
            [table[:0]] if empty else [table[: len(rows) // 3], table[len(rows) // 3 :]]
        )
        table_dir = Path(dataset.path(str(output_dir), name))
        table_dir.mkdir()
        for i, part in enumerate(parts):
            pq.write_table(part, table_dir / f"part-{i}.parquet")
    return str(output_dir)
