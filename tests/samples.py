"""Test data builders for forum tables. All posts, users and corrupt records are synthetic."""

import csv
import io
import random
from datetime import datetime, timedelta, timezone
from pathlib import Path
from xml.sax.saxutils import quoteattr

import pyarrow as pa
import pyarrow.parquet as pq

from askedbefore.execution import create_local_df
from askedbefore.sources.csv_files import LAYOUTS
from askedbefore.sources.forum import SCHEMAS, Forum

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
    "array<struct<word:string,pos:string>>": pa.list_(
        pa.struct({"word": pa.string(), "pos": pa.string()})
    ),
}
FIRST_ID = 5_000_000_000
INVALID_DATES = [
    None,
    "",
    "2019-02-30 10:15:00",
    "2020-06-11 25:07:00",
    "2020-6-1 1:02:03",
    "2020-06-11 10:00:00 ",
]
EDGE_CASE_BODIES = [
    None,
    "",
    " \t\r\n",
    "<pre><code>only\ncode</code></pre>",
    "<p>The THE the</p>",
    "a < b <PRE>open é\xa0x",
]
TAGS = [
    "python",
    "java",
    "javascript",
    "Python",
    " java",
    "c#",
    "c++",
    "a/b",
    "007",
    "null",
    "",
    None,
]


def make_arrow_table(table_name, records):
    """Build an Arrow table from ``records`` using the schema of input table ``table_name``."""
    schema = pa.schema(
        (column.split()[0], ARROW_TYPES[column.split()[1]])
        for column in SCHEMAS[table_name].split(", ")
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in records], schema
    )


def write_tables(folder, tables):
    """Write every input table to ``folder`` as Parquet; those missing from ``tables`` are written empty."""
    for table_name in SCHEMAS:
        pq.write_table(
            make_arrow_table(table_name, tables.get(table_name, [])),
            Path(folder, f"{table_name}.parquet"),
        )
    return str(folder)


def make_input_df(spark, table_name, records):
    """Build a DataFrame from ``records`` using the schema of input table ``table_name``."""
    return create_local_df(spark, records, SCHEMAS[table_name])


def forum(spark, questions, answers, tags, links):
    """Build a Forum from ``(id, body)``, ``(id, parent, score)``, ``(id, tag)`` and ``(post, related post, type)`` rows."""
    date = "2020-01-02 03:04:05"
    return Forum(
        make_input_df(
            spark,
            "questions",
            [
                (id_, None, date, None, 0, f"title {id_}", body)
                for id_, body in questions
            ],
        ),
        make_input_df(
            spark,
            "answers",
            [
                (id_, None, date, parent_id, score, "answer")
                for id_, parent_id, score in answers
            ],
        ),
        make_input_df(spark, "question_tags", tags),
        make_input_df(
            spark, "post_links", [(n, date, *link) for n, link in enumerate(links)]
        ),
    )


def make_csv_bytes(table_name, records, line_terminator="\n"):
    """Serialize ``records`` as a Latin-1 CSV export of ``table_name``; ``None`` is written as NA."""
    buffer = io.StringIO()
    writer = csv.writer(buffer, lineterminator=line_terminator)
    writer.writerows(
        [
            LAYOUTS[table_name],
            *(
                ["NA" if value is None else value for value in record]
                for record in records
            ),
        ]
    )
    return buffer.getvalue().encode("latin-1")


def make_xml_row(**attributes):
    """Build one ``<row>`` line of an XML dump, omitting attributes that are ``None``."""
    serialized = " ".join(
        f"{name}={quoteattr(str(value))}"
        for name, value in attributes.items()
        if value is not None
    )
    return f"  <row {serialized} />"


class _PostGenerator:
    """Generate posts on six topics. The first six questions are the originals, and topic 0 has a third of all posts."""

    def __init__(self):
        self.random = random.Random(1)
        self.ids = [FIRST_ID + 7 * n for n in range(420)]
        self.topics = {
            id_: n if n < 6 else self.topic() for n, id_ in enumerate(self.ids)
        }

    def topic(self):
        return self.random.choice([0, 0, 0, 1, 2, 3, 4, 5, 1])

    def sometimes(self, edge_cases, default, probability=0.08):
        return (
            self.random.choice(edge_cases)
            if self.random.random() < probability
            else default
        )

    def time(self):
        return datetime(2020, 2, 28, 12) + timedelta(
            seconds=self.random.randrange(4 * 86_400)
        )

    def date(self):
        return self.sometimes(INVALID_DATES, str(self.time()))

    def score(self):
        return self.random.choice([None, -2, 0, 0, 1, 5])

    def post_id(self):
        return self.sometimes([None, 1, -5], self.random.choice(self.ids))

    def body(self, topic):
        words = [f"topic{topic}word{self.random.randrange(6)}" for _ in range(4)]
        words += [
            f"Common{self.random.randrange(12)}"
            for _ in range(self.random.randrange(6))
        ] + ["the", '"so",\\']
        return self.sometimes(
            EDGE_CASE_BODIES,
            f"<p>{' '.join(words)}</p>\n<a href='x'>link</a> https://example.org/{topic}",
        )


def _generate_staged_tables(generator):
    ids = generator.ids
    original_ids = generator.ids[:6]
    # python has four classes, java has one, and javascript has none that meets the size threshold.
    tags = [(id_, "python") for id_ in original_ids[:4]] + [
        (original_ids[0], "java"),
        (original_ids[5], "c#"),
    ]
    tags += [
        (generator.random.choice([*ids[6:], 1]), generator.random.choice(TAGS))
        for _ in range(900)
    ] + [(ids[9], "java")] * 300
    parent_ids = [
        *original_ids[:4],
        original_ids[5],
        *[original_ids[0]] * 150,
        *(generator.post_id() for _ in range(300)),
    ]
    edges = [(id_, original_ids[generator.topics[id_]], 3) for id_ in ids[6:380]]
    edges += [(ids[n], ids[n + 1], 3) for n in range(380, 410)]
    edges += [
        (ids[411], ids[412], 3),
        (ids[412], ids[413], 3),
        (ids[413], ids[411], 3),
        (ids[414], ids[411], 3),
    ]
    edges += [(id_, original_ids[1], 3) for id_ in ids[:30]]
    edges += [
        (
            generator.post_id(),
            generator.post_id(),
            generator.random.choice([1, 1, 3, 7, None]),
        )
        for _ in range(90)
    ] + edges[:20]
    links = [(FIRST_ID + n, generator.date(), *edge) for n, edge in enumerate(edges)]
    return {
        "questions": [
            (
                id_,
                generator.post_id(),
                generator.date(),
                None,
                generator.score(),
                "Why? 😀",
                generator.body(generator.topics[id_]),
            )
            for id_ in ids
        ],
        "answers": [
            (
                FIRST_ID + 7 * n + 1,
                None,
                generator.date(),
                parent_id,
                generator.score(),
                generator.body(0),
            )
            for n, parent_id in enumerate(
                parent_id for parent_id in parent_ids if parent_id != original_ids[4]
            )
        ],
        "question_tags": tags,
        "post_links": links + links[-5:] + links[:1] * 40,
    }


def _generate_export_tables(generator):
    def random_id(ids):
        return generator.sometimes(
            [None, "12x", 2**63, "+4", " 4"], generator.random.choice(ids)
        )

    def random_date(suffix):
        return generator.sometimes(INVALID_DATES, generator.time().isoformat() + suffix)

    def random_score():
        return generator.sometimes([2**31, "1.0"], generator.score())

    question_ids = [*generator.ids[:60], *range(100, 130)]
    answer_ids = [id_ + 1 for id_ in generator.ids]
    record_factories = {
        "questions": lambda: (
            random_id(question_ids),
            3,
            random_date("Z"),
            None,
            random_score(),
            'a "title", café ',
            generator.body(1),
        ),
        "answers": lambda: (
            random_id(answer_ids),
            None,
            random_date("Z"),
            random_id(question_ids),
            random_score(),
            "an\nanswer",
        ),
        "tags": lambda: (
            random_id(question_ids),
            generator.random.choice(TAGS[:4] + TAGS),
        ),
    }
    csv_files = []
    for file_id, table_name in enumerate([*record_factories] * 3):
        content = make_csv_bytes(
            table_name,
            [record_factories[table_name]() for _ in range(50)] + [(1,), range(9)],
            ["\n", "\r\n"][file_id % 2],
        )
        csv_files.append(
            (
                file_id,
                table_name,
                f"{file_id}.csv",
                [content, content.rstrip(), content + b"\n"][file_id // 3],
            )
        )
    csv_files.append((99, "tags", "empty.csv", b"Id,Tag"))

    def make_link_row():
        endpoints = {
            "PostId": random_id(question_ids),
            "RelatedPostId": random_id(question_ids[:8]),
        }
        link_type = generator.random.choice([3, 3, 3, 1, ""])
        return make_xml_row(
            Id=random_id(range(FIRST_ID - 80, FIRST_ID + 40)),
            CreationDate=random_date(".120"),
            **endpoints,
            LinkTypeId=link_type,
        )

    def make_post_row():
        post_type, tags = generator.random.choice(
            [1, 1, 2, 5, None]
        ), generator.random.choice(["<b><a><b>", "<><c #>x", "", None])
        fields = {
            "ParentId": random_id([1, 2]),
            "CreationDate": random_date(".000"),
            "Score": random_score(),
            "Body": generator.body(2),
        }
        return make_xml_row(
            Id=random_id(range(60)), PostTypeId=post_type, Tags=tags, **fields
        )

    edge_case_lines = [
        '\ufeff<?xml version="1.0"?>',
        "<posts>",
        "",
        "<!-- x -->",
        '<row Id="1',
        '<row Id="1" A="&" />',
        "<row/>",
    ]
    lines = [
        (dump, text)
        for dump, make_row in (("postlinks", make_link_row), ("posts", make_post_row))
        for text in [*edge_case_lines, *(make_row() for _ in range(120))]
    ]
    return {
        "csv_files": csv_files,
        "xml_lines": [
            (n, dump, f"{dump}.xml", text) for n, (dump, text) in enumerate(lines)
        ],
    }


def _generate_feed(generator):
    feed = []
    for id_ in [*range(80), FIRST_ID]:
        asked_at = generator.time().replace(tzinfo=timezone.utc)
        sent_at = asked_at + timedelta(
            seconds=generator.random.choice([1, 3600, 3600.001, 90_000])
        )
        tags = generator.sometimes(
            [None, []], generator.random.choices(TAGS[:2] + TAGS, k=3)
        )
        feed.append(
            (
                id_,
                None,
                generator.sometimes([None], asked_at),
                sent_at,
                "title",
                generator.body(generator.topic()),
                tags,
            )
        )
    return feed + feed[:5] + feed[:1] * 30


def generate_edge_case_tables():
    """Generate deterministic edge-case rows for every input table."""
    generator = _PostGenerator()
    stop_words = [("The",), ("the",), ("common0",)]
    prose = [
        *EDGE_CASE_BODIES,
        "<p>It fails... Why 3.7?</p>",
        "Don't! e\u0301_1 ٣ 😀?No. . ? &amp;\xa0X",
    ]
    return {
        **_generate_staged_tables(generator),
        **_generate_export_tables(generator),
        "incoming_questions": _generate_feed(generator),
        "stop_words": stop_words,
        "prose_bodies": list(enumerate(prose)),
    }
