"""Small test corpora and pure-Python reference implementations. All texts are synthetic."""

import random
import re
import string

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from askedbefore.execution import create_local_df

DOCUMENT_SCHEMA = "doc_id long, text string"
ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c\n",
    "a",
    "İstanbul ẞ ΟΔΟΣ é ﬁ no-break line \x85 \x1c",
    "nul\x00byte 日本語のテキスト 😀👍🏽 𝔘 ▁marked▁▁ �",
    "<s> </s> <unk> <0x41> <|endoftext|> a<|startoftext|>b <|ENDOFTEXT|> ` it's 12'll",
    "x" * 3000,
    " " * 1000 + "indented" + "=" * 999,
]


def generate_words(seed, count, vocab_size=3000):
    """Generate ``count`` synthetic words, deterministically for a given seed."""
    rng = random.Random(seed)
    syllables = [
        "ka",
        "lo",
        "mi",
        "ten",
        "ra",
        "sé",
        "du",
        "on",
        "pe",
        "vi",
        "the",
        "ing",
        "an",
        "or",
        "ul",
    ]

    def make_word(word_id):
        return syllables[word_id % 15] + (
            make_word(word_id // 15) if word_id >= 15 else ""
        )

    return [make_word(int(vocab_size ** rng.random())) for _ in range(count)]


def text(seed, count, vocab_size=3000):
    """Join the output of :func:`generate_words` into a single line."""
    return " ".join(generate_words(seed, count, vocab_size))


def make_documents_df(spark, rows, conflicting_columns=()):
    """Build a three-partition ``doc_id, text`` DataFrame, plus a dummy column per name in ``conflicting_columns``."""
    docs = create_local_df(spark, rows, DOCUMENT_SCHEMA).repartition(3)
    return docs.selectExpr(
        "*", *(f"'clash' AS `{name}`" for name in conflicting_columns)
    )


def write_tables(folder, **tables):
    """Write each ``(schema, rows)`` pair as a Parquet table in a corpus directory."""
    for name, (schema, rows) in tables.items():
        arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
        table = pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        )
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def read_sample_rows(data_dir, table="documents", columns=("doc_id", "text")):
    """Read a sample table as a list of tuples."""
    return [
        tuple(row.values())
        for row in pq.read_table(f"{data_dir}/{table}.parquet")
        .select(columns)
        .to_pylist()
    ]


def words_of(content, pattern=r"[^\x20\x09-\x0D]+"):
    """Tokenize text into words, lowercasing ASCII letters only."""
    return re.findall(pattern, (content or "").translate(ASCII_LOWERCASE_MAP))


def find_connected_components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    parents = {node: node for node in nodes}

    def find_root(node):
        while parents[node] != node:
            node = parents[node]
        return node

    for src, dst in edges:
        low, high = sorted([find_root(src), find_root(dst)])
        parents[high] = low
    return {node: find_root(node) for node in nodes}
