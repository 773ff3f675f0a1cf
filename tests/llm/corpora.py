"""Small DataFrames and helpers for the corpus tests. All text is synthetic."""

import random
from collections import Counter
from collections.abc import Iterable, Mapping

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENT_COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"

# Intermediate and output column names used by the operators, for testing name collisions.
CLASHING_NAMES = """accepted address cell component_id confidence cuts declared density digest end family fingerprint
    found host ids keys language length licenses n_unigram_tokens n_words node number offset others piece rank
    removed_chars row score sequence_id shard span spans start toxic tree words""".split()

SYLLABLES = {
    "en": "th er on an re he in ed nd ha ing wh".split(),
    "de": "sch ein ung keit zu ver ich ä ü ß pf tz".split(),
    "es": "ción os as que ñ do ll rr mi ja bo í".split(),
}


def table(spark: SparkSession, rows: Iterable[tuple], schema_ddl: str) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema string."""
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def documents(spark: SparkSession, texts: Mapping[int, str | None]) -> DataFrame:
    """Create a DataFrame of English documents with a single source, given texts keyed by ``doc_id``."""
    rows = [
        (doc_id, text, "en", "crawl", len(text or "")) for doc_id, text in texts.items()
    ]
    return table(spark, rows, DOCUMENT_COLUMNS)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add a placeholder string column for each name in ``CLASHING_NAMES`` that is not already in ``df``."""
    return df.withColumns(
        {name: F.lit("extra") for name in CLASHING_NAMES if name not in df.columns}
    )


def words(count: int, seed: object, language: str = "en") -> list[str]:
    """Generate deterministic pseudo-words from a language's syllables."""
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(2, 4)))
        for _ in range(count)
    ]


def generate_prose(
    num_sentences: int, seed: object, language: str = "en", length: int = 8
) -> str:
    """Generate ``num_sentences`` sentences of ``length`` pseudo-words each."""
    tokens = words(num_sentences * length, seed, language)
    return " ".join(
        " ".join(tokens[i : i + length]).capitalize() + "."
        for i in range(0, len(tokens), length)
    )


LONG_TEXT = generate_prose(15_000, "long")

# Covers nulls in every column, empty, blank and very long text, a duplicate row, and duplicate text under another ID.
EDGE_CASE_ROWS = [
    (1, generate_prose(6, 1), "en", "crawl", 0),
    (2, None, "en", "crawl", None),
    (3, "", "en", "crawl", 0),
    (4, " \n\t", "en", "crawl", 3),
    (5, generate_prose(6, 5), None, None, None),
    (6, LONG_TEXT, "en", "crawl", len(LONG_TEXT)),
    (7, generate_prose(6, 7), "en", "crawl", 0),
    (7, generate_prose(6, 7), "en", "crawl", 0),
    (8, generate_prose(6, 1), "en", "crawl", 0),
    (None, generate_prose(6, 9), "en", "crawl", 0),
    (None, None, None, None, None),
]


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    """Create a DataFrame of ``EDGE_CASE_ROWS`` with extra columns to test name collisions."""
    return with_clashing_columns(table(spark, EDGE_CASE_ROWS, DOCUMENT_COLUMNS))


def ids(df: DataFrame) -> Counter:
    """Count the occurrences of each ``doc_id``."""
    return Counter(row.doc_id for row in df.select("doc_id").collect())


def stored(folder: str, table_name: str, key_col: str, value_col: str) -> dict:
    """Read a sample Parquet table into a dict mapping ``key_col`` to ``value_col``."""
    columns = pq.read_table(
        f"{folder}/{table_name}.parquet", columns=[key_col, value_col]
    ).to_pydict()
    return dict(zip(columns[key_col], columns[value_col]))


def uses_python_workers(df: DataFrame) -> bool:
    """Return whether the physical plan sends rows to Python workers."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(
        node in plan for node in ("Python", "InArrow", "InPandas", "ExistingRDD")
    )
