"""Small test corpora. All texts are synthetic."""

from collections.abc import Iterable
from functools import cache
from random import Random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lacuna.llm.tokenizing import read_tokenizer
from lacuna.sources.tables import table_path

# Maps each synthetic language to its function words and the syllables used to generate other words.
LANGUAGES = {
    "en": ("the of and to a in is that", "th ing ly tion er wh ea sh ble st"),
    "de": ("der die und ein ist von mit zu", "sch ung keit ach ü ver tz ä lich ge"),
    "es": ("el los y por con una del es", "ción ñ ado ez ó ll mente ja bo rr"),
}

# Column names that the operators use internally.
CLASHING_COLUMNS = (
    "id size digest leader copies weight tile family signature band row row_id position score rule place word "
    "quality shard bin members own _slice _part"
).split()


def generate_text(seed: int, n_words: int, language: str = "en") -> str:
    rng = Random(seed)
    function_words, syllables = (part.split() for part in LANGUAGES[language])

    def generate_word() -> str:
        content_word = "".join(rng.choices(syllables, k=rng.randint(2, 4)))
        return (
            rng.choice(function_words) if rng.random() < 0.3 else content_word
        ) + rng.choice([""] * 12 + [",", "."])

    return " ".join(generate_word() for _ in range(n_words))


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    """Apply ``n_edits`` random word substitutions, deletions or insertions to the text."""
    rng, words = Random(seed), text.split()
    for _ in range(n_edits):
        index = rng.randrange(len(words))
        new_word = f"edit{rng.randrange(10**6)}"
        words[index : index + 1] = rng.choice(
            [[new_word], [], [words[index], new_word]]
        )
    return " ".join(words)


EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\t\r\n\x0b\x0c ",
    "x",
    "12345 67.8",
    "?!...",
    "a\x00b \x1c\x1f c\x85d\xa0e\u2028f\u3000g",
    "it's they'll I'M  two  spaces \n\n trailing   ",
    "İstanbul STRASSE straße e\u0301 ΣΊΣΥΦΟΣ",
    "水獺は川に住んでいます。🦦👩\u200d🔬 مرحبا",
    "before<|endoftext|>after  <|endoftext|> <|endoftext",
    "z" * 30_000,
    generate_text(99, 60_000),
]


def documents(
    spark: SparkSession, rows: Iterable[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a three-partition DataFrame with extra columns that collide with the operators' internal names."""
    df = spark.createDataFrame(spark.sparkContext.parallelize(list(rows), 3), schema)
    return df.withColumns(
        {name: F.lit("extra") for name in CLASHING_COLUMNS if name not in df.columns}
    )


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return the edge-case texts with widely spaced IDs, plus a duplicate row, a duplicate ID and a null ID."""
    rows = [((index - 3) * 2**59, text) for index, text in enumerate(EDGE_CASE_TEXTS)]
    return [
        *rows,
        (5, "twice over"),
        (5, "twice over"),
        (6, "one text"),
        (6, "another text"),
        (None, "no id"),
    ]


def read_stored_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(table_path(data_dir, table), columns=list(columns))
            .to_pydict()
            .values()
        )
    )


@cache
def library_tokenizer(path: str | None = None) -> Tokenizer:
    return Tokenizer.from_str(read_tokenizer(path))


def library_ids(text: str | None, path: str | None = None) -> list[int]:
    return library_tokenizer(path).encode(text or "", add_special_tokens=False).ids


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component, using union-find."""
    parents = {node: node for node in nodes}

    def find_root(node: int) -> int:
        while parents[node] != node:
            node = parents[node]
        return node

    for edge in edges:
        min_root, max_root = sorted(map(find_root, edge))
        parents[max_root] = min_root
    return {node: find_root(node) for node in parents}
