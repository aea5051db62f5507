"""Generate random input tables with low-cardinality ids and many edge cases. All data is synthetic.

The tables satisfy only the invariants that jobs may rely on: unique first columns, populated
envelope columns and identical duplicates.
"""

import json
import random
from collections.abc import Callable
from datetime import datetime, timedelta
from pathlib import Path

from channelmill.entities import (
    CHANNELS,
    COMMENTS,
    ENTITIES,
    FIELD_KINDS,
    PLAYLISTS,
    VIDEOS,
    Entity,
    FieldKind,
)
from channelmill.sources.endpoints import (
    CHANNEL_ENDPOINT,
    COMMENT_ENDPOINT,
    PLAYLIST_ENDPOINT,
    UPLOAD_ENDPOINT,
    VIDEO_ENDPOINT,
    Endpoint,
)
from channelmill.sources.exports import LEGACY_SECTION_NAMES
from tests.support import unflatten_dict, write_tables

BATCH_IDS = range(1, 5)
ID_CARDINALITIES = {
    "channel_id": 24,
    "playlist_id": 30,
    "video_id": 90,
    "comment_id": 900,
}
EDGE_CASE_LABELS = [
    "",
    " ",
    "it's",
    "😀" * 255,
    "x" * 256,
    "\uff5e",
    "é",
    "e\u0301",
    "a\nb",
]
TAGS = [
    "a",
    "A ",
    "b",
    "b c",
    "c",
    "",
    None,
    "NULL",
    "x,y",
    'q"\\',
    "É",
    "é",
    "\tt",
    "{}",
    "\xa0",
]
EDGE_CASE_RAW_VALUES = {
    FieldKind.COUNTER: [
        " 7 ",
        "+8",
        "-3",
        "007",
        "1.5",
        "",
        "2e3",
        "7\n",
        "\t7",
        "٣",
        str(2**63),
        "+",
    ],
    FieldKind.TIME: [
        "2022-03-13T02:30:00Z",
        " 2021-12-31 23:59:59.9999999+05:30 ",
        "2022-01-01",
        "2022-01-01Z",
        "2022-1-1",
        "2023-02-29",
        "2022-01-01T24:00:00",
        "2022-01-01T10:00",
        "2022-01-01\n",
        "now",
        "",
    ],
    FieldKind.DURATION: [
        "P0D",
        "P1D",
        "PT",
        "PT1M30.5S",
        "P1W2DT3H",
        "pt5s",
        "",
        f"PT{2**62}M",
    ],
}


class _MessyDataGenerator(random.Random):
    def sometimes(self, probability: float) -> bool:
        return self.random() < probability

    def some(self, factory: Callable[[], object], max_size: int) -> list | None:
        if self.sometimes(0.05):
            return None
        return [
            None if self.sometimes(0.03) else factory()
            for _ in range(self.randint(0, max_size))
        ]

    def ids(self, field_name: str) -> list[str]:
        return [
            f"{field_name[:2]}{number}"
            for number in range(ID_CARDINALITIES[field_name])
        ]

    def moment(self) -> datetime:
        """Return a timestamp clustered near a year end or DST change, to produce ties and streaks."""
        start = self.choice(
            [(2021, 12, 20), (2022, 3, 13, 2), (2022, 12, 25), (2023, 12, 20)]
        )
        step = self.choice([timedelta(minutes=10, microseconds=1), timedelta(days=4)])
        return datetime(*start) + self.randint(0, 6) * step

    def raw(self, field_name: str) -> object:
        kind = FIELD_KINDS[field_name]
        if self.sometimes(0.02):
            return None
        if kind is FieldKind.TAGS:
            return self.choices(TAGS, k=self.randint(0, 6))
        if self.sometimes(0.04):
            return self.choice(EDGE_CASE_RAW_VALUES.get(kind, EDGE_CASE_LABELS))
        if field_name in ID_CARDINALITIES:
            return self.choice(self.ids(field_name))
        return {
            FieldKind.COUNTER: str(self.choice([0, 5, 2**40, self.randint(0, 999)])),
            FieldKind.TIME: self.moment().isoformat() + "Z",
            FieldKind.DURATION: f"PT{self.randint(0, 30)}M{self.randint(0, 59)}S",
            FieldKind.TEXT: " ".join(
                self.choices(["<b>good</b>", "bad", "Cat", "山灯"], k=2)
            ),
            FieldKind.LABEL: f"name {self.randint(0, 14)}",
        }[kind]

    def typed(self, field_name: str) -> object:
        if self.sometimes(0.08):
            return None
        if FIELD_KINDS[field_name] is FieldKind.TIME:
            return self.moment()
        if FIELD_KINDS[field_name] in (FieldKind.COUNTER, FieldKind.DURATION):
            return self.choice(
                [0, -7, 60, 1200, 2**40, self.randint(0, 2000), self.randint(0, 9)]
            )
        if field_name == "caption_status":
            return self.choice(["true", "false", "True"])
        return self.raw(field_name)

    def record(self, entity: Entity) -> dict:
        return {name: self.raw(name) for name in entity.fields}

    def table(self, entity: Entity) -> list[dict]:
        ids = self.ids(entity.key)
        keys = [
            *self.sample(ids[1:], len(ids) * 2 // 3),
            ids[0],
            ids[0] + " ",
            *EDGE_CASE_LABELS[:5],
        ]
        return [
            {**{name: self.typed(name) for name in entity.fields}, entity.key: key}
            for key in keys
        ]

    def listing(
        self, endpoint: Endpoint, batch_id: int, request_id: str, max_items: int
    ) -> list[dict]:
        def make_item() -> dict:
            return unflatten_dict(
                {path: self.raw(name) for name, path in endpoint.paths.items()}
            )

        def make_page_token(page_no: int, expects_token: bool) -> str | None:
            if self.sometimes(0.08):
                return self.choice([None, "t1", "t2", "t3"])
            return f"t{page_no}" if expects_token else None

        n_pages = self.choice([1, 1, 2, 3, 6] if endpoint.paged else [1, 1, 1, 2])
        pages = []
        for page_no in range(n_pages):
            fetched_at = datetime(2025, 3, 9, 1) + self.randint(0, 5) * timedelta(
                minutes=30
            )
            items = (
                [make_item()]
                if self.sometimes(0.6)
                else self.some(make_item, max_items)
            )
            body = {
                "nextPageToken": make_page_token(page_no + 1, page_no + 1 < n_pages),
                "items": items,
            }
            errors = ["quotaExceeded", "timeout", "commentsDisabled", ""]
            page = {
                "batch_id": batch_id,
                "request_id": request_id,
                "page_no": page_no,
                "page_token": make_page_token(page_no, page_no > 0),
                "error": self.choice(errors) if self.sometimes(0.04) else None,
                "fetched_at": fetched_at,
                "landed_at": fetched_at
                + timedelta(hours=self.choice([0, 1, 1.0000001, 400])),
                "response": None if self.sometimes(0.02) else body,
            }
            pages += [page] * self.choices([0, 1, 3], [1, 30, 4])[0]
        return pages

    def responses(
        self, endpoint: Endpoint, id_field: str, max_items: int
    ) -> list[dict]:
        pages = [
            page
            for batch_id in BATCH_IDS
            for request_id in [*self.ids(id_field), ""]
            for page in self.listing(endpoint, batch_id, request_id, max_items)
        ]
        return self.sample(pages, len(pages))

    def sections(self) -> dict[Entity, list | None]:
        max_records = {CHANNELS: 2, PLAYLISTS: 3, VIDEOS: 12, COMMENTS: 30}
        return {
            e: self.some(lambda e=e: self.record(e), max_records[e]) for e in ENTITIES
        }

    def document(self, doc_no: int) -> dict:
        source_channel_id = (
            None if self.sometimes(0.15) else self.choice(self.ids("channel_id")[:5])
        )
        header = {
            "doc_no": doc_no,
            "batch_id": self.choice(BATCH_IDS),
            "source_channel_id": source_channel_id,
        }
        return header | {
            entity.section: records for entity, records in self.sections().items()
        }

    def request(self, request_no: int) -> dict:
        return {
            "request_no": request_no,
            "batch_id": self.choice([*BATCH_IDS, 9]),
            "requested_at": self.moment(),
            "kind": self.choices(["harvest", "migrate", "Harvest"], [20, 2, 1])[0],
            "channel_id": self.raw("channel_id"),
            "channel_name": self.raw("channel_name"),
        }

    def export_line(self) -> str | None:
        document: dict = {"_id": {"$oid": "0"}}
        for entity, records in self.sections().items():
            overflow_record = self.record(entity) | dict.fromkeys(
                entity.fields_of(FieldKind.COUNTER), 10**45
            )
            edge_case_sections = [
                overflow_record,
                json.dumps([overflow_record]),
                None,
                3,
                [
                    7,
                    json.dumps(overflow_record),
                    [overflow_record],
                    {},
                    overflow_record,
                ],
            ]
            for name in (
                entity.section,
                LEGACY_SECTION_NAMES[entity],
                entity.section.upper(),
            ):
                if self.sometimes(0.6):
                    document[name] = self.choice(
                        [records, self.choice(edge_case_sections)]
                    )
        text = json.dumps(
            document, ensure_ascii=self.sometimes(0.5), indent=self.choice([None, 1])
        )
        malformed_lines = [
            None,
            "",
            "[]",
            "null",
            text[:-1],
            f"{text} x",
            f"{text}{text}",
            f"[{text}]",
        ]
        return self.choice(
            malformed_lines if self.sometimes(0.3) else [text, f" {text} ", "{}"]
        )


def write_messy_tables(data_dir: Path, seed: int) -> str:
    generator = _MessyDataGenerator(seed)
    return write_tables(
        data_dir,
        job_requests=[
            generator.request(request_no)
            for request_no in generator.sample(range(500), 110)
        ],
        channel_documents=[
            generator.document(doc_no) for doc_no in generator.sample(range(99), 14)
        ],
        document_exports=[
            {"line_no": line_no, "batch_id": 1, "line_text": generator.export_line()}
            for line_no in range(60)
        ],
        channel_responses=generator.responses(CHANNEL_ENDPOINT, "channel_id", 3),
        upload_responses=generator.responses(UPLOAD_ENDPOINT, "playlist_id", 8),
        playlist_responses=generator.responses(PLAYLIST_ENDPOINT, "channel_id", 3),
        video_responses=generator.responses(VIDEO_ENDPOINT, "video_id", 2),
        comment_responses=generator.responses(COMMENT_ENDPOINT, "video_id", 56),
        **{entity.table: generator.table(entity) for entity in ENTITIES},
    )
