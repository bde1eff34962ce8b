"""Small test corpora. All texts and vectors are synthetic."""

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Document = tuple[int | None, str | None]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two  words ",
    "It's   déjà vu,\r\n\r\n  don't you think? Ǆ İ ſ \x1c\x85 é ́ ΟΔΟΣ.",
    "世界你好。🙂👩‍👩‍👧 12,345.67 \x00 nul\n",
    "a <|endoftext|> b<|startoftext|>",
    "x" * 5000,
]

# Names that the operators use for intermediate or output columns.
CONFLICTING_COLUMNS = (
    "row key block tile root digest doc checksum spans cut group start end blob rules hits holder "
    "findings new guess score pool part ids count bucket term toxic content scope code table shard "
    "slot radius place later component original links copies weight"
).split()


def generate_text(seed: int, num_words: int, vocab_size: int = 5000) -> str:
    """Generate random words with a skewed frequency distribution."""
    rng = random.Random(seed)
    return " ".join(f"w{int(vocab_size ** rng.random())}" for _ in range(num_words))


def edited(text: str, seed: int, num_edits: int) -> str:
    """Replace ``num_edits`` randomly chosen words with unique tokens."""
    rng, words = random.Random(seed), text.split()
    for edit_no, position in enumerate(rng.sample(range(len(words)), num_edits)):
        words[position] = f"edit{seed}x{edit_no}"
    return " ".join(words)


def make_edge_case_documents(first_id: int = 1000) -> list[Document]:
    """Return edge-case texts, a very long text, a duplicate row, and reused, null and extreme IDs."""
    rows = list(enumerate([*EDGE_CASE_TEXTS, generate_text(901, 250_000)], first_id))
    duplicate = (first_id + 50, generate_text(902, 60))
    same_id_rows = [
        (first_id + 51, generate_text(903, 50)),
        (first_id + 51, generate_text(904, 70)),
    ]
    extreme_id_rows = [
        (-(2**63), generate_text(905, 40)),
        (2**63 - 1, generate_text(906, 40)),
    ]
    return [
        *rows,
        duplicate,
        duplicate,
        *same_id_rows,
        (None, generate_text(907, 45)),
        *extreme_id_rows,
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *[F.lit("mine").alias(name) for name in [*CONFLICTING_COLUMNS, "odd.name"]]
    )


def documents(spark: SparkSession, rows: Sequence[Document]) -> DataFrame:
    """Create a multi-partition DataFrame with extra columns that collide with operator columns."""
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return with_conflicting_columns(spark.createDataFrame(table).repartition(3))


def create_vectors_df(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    """Create a vector DataFrame with partitions and conflicting columns like :func:`documents`."""
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    return with_conflicting_columns(df.coalesce(3))


def find_connected_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in components.items()}
