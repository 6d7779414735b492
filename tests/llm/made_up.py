"""Small test corpora. All texts are synthetic, including the corrupted ones."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SYLLABLES = {
    "en": "th er on an re he in ed nd ha at en es ing tion".split(),
    "de": "sch ein ung ich ver ge keit pf ü ö au zu ber lich".split(),
    "ru": "ст но то на ен ов ни ра во ко пр".split(),
}

# Column names that the operators use internally, for testing name collisions.
CLASHING_NAMES = """
    score kept size shard slot words start end length group seed salt n_rows n_words listed_id component_id
    lang_pred toxic spans task language item_id position weight distance
""".split()

SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("text", pa.string()),
        ("lang", pa.string()),
        ("source", pa.string()),
    ]
)


def words(count: int, seed: object, lang: str = "en") -> list[str]:
    rng = random.Random(f"{lang} {seed}")
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(count)
    ]


def generate_prose(count: int, seed: object, lang: str = "en") -> str:
    """Generate text with nine words per sentence and five sentences per line."""
    tokens = words(count, seed, lang)
    sentences = [
        " ".join(tokens[i : i + 9]).capitalize() + "." for i in range(0, count, 9)
    ]
    return "\n".join(
        " ".join(sentences[i : i + 5]) for i in range(0, len(sentences), 5)
    )


def replace_words(
    original: list[str], positions: list[int], edit_id: object
) -> list[str]:
    return [
        f"edit{edit_id}x{i}" if i in positions else word
        for i, word in enumerate(original)
    ]


def make_edge_case_rows() -> list[tuple]:
    """Build ``SCHEMA`` rows with nulls in every column, empty and very long texts, ties and duplicates."""
    base_rows = [
        (2**40 + 3 * n, generate_prose(40 + 9 * n, n, lang), lang, "web")
        for n, lang in enumerate([*SYLLABLES] * 8)
    ]
    long_text = generate_prose(30_000, "long")
    return [
        *base_rows,
        base_rows[5],
        (-7, base_rows[9][1].upper(), "en", "web"),
        (0, None, "en", "web"),
        (1, None, None, None),
        (2, "", "de", None),
        (3, " \t\r\n\x0b\x0c", None, "web"),
        (4, "One", "en", "web"),
        (5, "one ", "en", "web"),
        (6, "12 + 34 = 46 !", "en", "web"),
        (7, long_text, "en", "books"),
        (8, f"{long_text} The end.", "en", "books"),
        (9, "a" * 20_000, None, "books"),
        (10, "It's İstanbul's  café 😀<|endoftext|>漢字\x00 ΑΣ\n\n x", None, "web"),
        (None, base_rows[12][1], "en", "web"),
        (None, None, None, None),
    ]


def make_arrow_table(rows: list[tuple]) -> pa.Table:
    return pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)


def make_documents_df(
    spark: SparkSession, rows: list[tuple], n_partitions: int = 2
) -> DataFrame:
    """Create a documents DataFrame with the ``CLASHING_NAMES`` columns added. Rows may omit trailing columns."""
    df = spark.createDataFrame(make_arrow_table(rows)).coalesce(n_partitions)
    return df.withColumns(dict.fromkeys(CLASHING_NAMES, lit("clash")))


def write_tables(output_dir: Path, rows: list[tuple], items: list[str]) -> str:
    documents = make_arrow_table(rows)
    lengths = pa.array(
        [text and len(text) or 0 for text in documents["text"].to_pylist()], pa.int64()
    )
    pq.write_table(
        documents.append_column("n_chars", lengths), output_dir / "documents.parquet"
    )
    pq.write_table(
        pa.table({"item_id": range(len(items)), "text": items}),
        output_dir / "benchmark.parquet",
    )
    return str(output_dir)
