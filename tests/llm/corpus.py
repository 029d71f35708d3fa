"""Small test corpora covering edge cases. All texts, pages and turns are synthetic."""

import random
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from reelsift.runtime import create_local_table

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n ",
    "x",
    "123 456",
    "He's  here,\n\n  isn't he?  'TIS   so!'s \n",
    "İstanbul ΟΔΟΣ é ́a ﬁ 日本語 のテキスト \U0001f600\U0001f600",
    "no break  x line 　wide \x1c\x85 nul\x00byte",
    "a <|endoftext|> b<|startoftext|><|endoftext|>c <|ENDOFTEXT|>",
    "same " * 5_000,
    "y" * 20_000,
]
# Column names that operators use internally, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    "count size start key row part place shard label score rank first set epoch serial digest "
    "n_tokens n_words n_shingles component_id contaminated lang_pred personal_data taken a.b"
).split()
_TABLES = {
    "documents": {"doc_id": "int64", "text": "str", "lang": "str", "source": "str"}
    | {"n_chars": "int64"},
    "benchmark": {"item_id": "int64", "text": "str"},
    "pages": {"page_id": "int64", "url": "str", "html": "str"},
    "conversations": {
        "conv_id": "int64",
        "turn": "int64",
        "role": "str",
        "text": "str",
    },
}
_SYLLABLES = {
    "en": "th he in er an re on at en nd ti es or ing".split(),
    "de": "sch ein ich ung ver ge keit ü ö ß zu ach".split(),
    "ru": "ст но то на ен ов ни ра во ко".split(),
}


def generate_text(rng: random.Random, n_words: int, lang: str = "en") -> str:
    """Generate `n_words` random words from the syllables of `lang`."""
    syllables = (
        rng.choices(_SYLLABLES[lang], k=rng.randint(1, 3)) for _ in range(n_words)
    )
    return " ".join(map("".join, syllables))


def make_near_duplicate(rng: random.Random, text: str, n_edits: int) -> str:
    """Return a near-duplicate of `text`. Each edit replaces a word with 0-2 random words."""
    words = text.split()
    for _ in range(n_edits):
        position = rng.randrange(len(words))
        words[position : position + 1] = generate_text(rng, rng.randint(0, 2)).split()
    return " ".join(words)


def documents(
    spark, texts: list[str | None] | list[tuple], n_partitions: int = 3
) -> DataFrame:
    """Build a (doc_id, text) DataFrame. Texts without an ID use their zero-based index."""
    rows = [row if isinstance(row, tuple) else (i, row) for i, row in enumerate(texts)]
    return create_local_table(spark, rows, "doc_id bigint, text string").coalesce(
        n_partitions
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a string column for each name in `CONFLICTING_COLUMN_NAMES`."""
    return df.withColumns({name: lit(name) for name in CONFLICTING_COLUMN_NAMES})


def write_corpus(data_dir: Path, **tables: list[tuple]) -> str:
    """Write all corpus tables to `data_dir` as Parquet. Omitted tables are written empty."""
    for name, columns in _TABLES.items():
        rows = [dict(zip(columns, row)) for row in tables.get(name, [])]
        table = pa.Table.from_pylist(rows, pa.schema(columns))
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query with the corpus tables registered as views."""
    with duckdb.connect() as connection:
        for name in _TABLES:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return pa.table(connection.sql(sql))


def write_edge_case_corpus(data_dir: Path) -> str:
    """Write a corpus with nulls in all nullable columns, duplicates, ties and benchmark leaks."""
    rng = random.Random(3)
    items = [generate_text(rng, n_words) for n_words in (30, 13, 12, 3)]
    langs = rng.choices(list(_SYLLABLES), k=80)
    texts = [generate_text(rng, rng.randint(20, 150), lang) for lang in langs]
    texts += [make_near_duplicate(rng, texts[n], n % 5) for n in range(30)] + [
        texts[0].upper()
    ] * 40
    texts += [
        f"{generate_text(rng, 90 * n)}\n{item.title()}!"
        for n, item in enumerate(items * 2)
    ]
    texts += EDGE_CASE_TEXTS
    langs += [None] * (len(texts) - len(langs))
    sources = ["web", "web", "web", "Books", "é", "", None]
    fake_warc_header = "WARC/1.1\r\nContent-Length: 1\r\n\r\n"
    pages = ["<p>é" * 25, "x" * 99, None, "", fake_warc_header * 9, "y" * 100]
    return write_corpus(
        data_dir,
        documents=[
            (20 * i - 200, text, lang, rng.choice(sources), text and len(text) or None)
            for i, (text, lang) in enumerate(zip(texts, langs))
        ],
        benchmark=[
            *enumerate(items, 8),
            (8, items[1]),
            (None, "123, 456"),
            (1, None),
            (2, "?!"),
        ],
        pages=[
            (7 - i, rng.choice([None, "http://a.example/é b\r\n"]), html)
            for i, html in enumerate(pages * 3 + EDGE_CASE_TEXTS)
        ],
        conversations=[
            (i % 4, rng.choice([None, 0, 1, 2, 5_000]), role, text)
            for i, text in enumerate(EDGE_CASE_TEXTS * 2)
            for role in ("user", "assistant", None)
        ],
    )
