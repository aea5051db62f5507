"""Small test corpora. All texts and languages are synthetic."""

import random

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

Document = tuple[int | None, str | None]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    *(
        "id",
        "digest",
        "hash",
        "bytes",
        "node",
        "root",
        "count",
        "key",
        "row",
        "others",
        "kept",
    ),
    *(
        "start",
        "length",
        "offset",
        "score",
        "rank",
        "number",
        "toxic",
        "found",
        "with.dot",
    ),
)


def random_text(
    rng: random.Random, n_words: int, syllables: str = "ka lo mi su te ra no vi"
) -> str:
    parts = syllables.split()
    return " ".join(
        "".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def edge_case_documents() -> list[Document]:
    """Return nulls, empty and very long texts, duplicate rows and IDs, and special characters."""
    rng = random.Random(0)
    dup_text = random_text(rng, 45)
    null_id_text = random_text(rng, 45)
    return [
        *(
            (900, None),
            (901, ""),
            (902, " \t\r\n\x0b\x0c"),
            (903, "one"),
            (904, "12 34 !"),
        ),
        *(
            (905, dup_text),
            (905, dup_text),
            (906, random_text(rng, 30)),
            (906, random_text(rng, 30)),
        ),
        *(
            (None, null_id_text),
            (None, None),
            (907, null_id_text),
            (-(2**63), f"{dup_text} and on"),
        ),
        (908, "É é ß İ 😀 漢字     x \x00 \x1f ▁ <s> <|endoftext|> it's ! ! \r\n"),
        (909, random_text(rng, 30_000)),
        (910, "x" * 20_000),
    ]


def create_corpus_df(spark: SparkSession, documents: list[Document]) -> DataFrame:
    """Create a multi-partition DataFrame with extra columns that test for name collisions."""
    ids = pa.array([doc_id for doc_id, _ in documents], pa.int64())
    texts = pa.array([text for _, text in documents], pa.string())
    return with_conflicting_columns(
        spark.createDataFrame(pa.table({"doc_id": ids, "text": texts}))
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.repartition(3).withColumns(
        {name: lit("extra") for name in CONFLICTING_COLUMN_NAMES}
    )


def sort_rows(rows: list[tuple]) -> list[tuple]:
    """Sort rows in the same order as `tests.support.collect_sorted_rows`."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def reference_components(n_nodes: int, edges: list[tuple[int, int]]) -> list[set[int]]:
    """Return the connected component of each node."""
    components = [{node} for node in range(n_nodes)]
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            for node in merged:
                components[node] = merged
    return components


def query_documents(sql: str, data_dir: str) -> list[tuple]:
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/documents.parquet").create_view(
            "documents"
        )
        return sort_rows(connection.sql(sql).fetchall())


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
