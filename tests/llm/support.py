"""Synthetic texts and helpers for testing the corpus operators."""

import random
from importlib import resources

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import data_dir, make_df

SAMPLE_DIR = data_dir("sf0.01")

# Names of the operators' intermediate and output columns, used to test for name collisions.
CONFLICTING_COLUMN_NAMES = (
    "row text_hash size shard slot position kept digest ticket stratum copies weight tie ids verdict cut spans value "
    "kind key payload content part message order segment score rank fingerprint set_id _salt _block"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\r\x0b\x0c ",
    "one",
    "  leading and   trailing  ",
    "line\nline\n\nline\r\n",
    "nul\x00inside, no break wide\u0085next\u001fsep",
    "İSTANBUL ΟΔΥΣΣΕΥΣ Straße J̌ é ́ ﬁne ÀÉÎÕÜ, ÿ!",
    "日本語のテキスト、句読点。 한국어 😀👩‍👩‍👧 �\U0010ffff",
    "it's they'RE 'tis dogs' x'' 3.14 a1b2 <|endoftext|> <|STARTOFTEXT|>b</s> <unk> <0x41> ▁literal▁▁",
]


def generate_text(n_words: int, seed: int) -> str:
    """Generate sentences of synthetic words, deterministic for a given seed."""
    rng = random.Random(seed)
    syllables = "ta ne ro mi su ka lo ve an is the or en".split()
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    return " ".join(
        word + rng.choices(["", ",", ".", ".\n"], [20, 2, 2, 1])[0] for word in words
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    extra_columns = {
        name: lit(name)
        for name in [*CONFLICTING_COLUMN_NAMES, "odd.name"]
        if name not in df.columns
    }
    return df.withColumns(extra_columns)


def documents(spark: SparkSession, rows) -> DataFrame:
    """Build a three-partition DataFrame from (doc_id, text) rows and add the conflicting columns."""
    return with_conflicting_columns(
        make_df(spark, list(rows), "doc_id long, text string").repartition(3)
    )


def read_sample_rows(table: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{SAMPLE_DIR}/{table}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def run_reference_query(query_name: str, table: str) -> list[tuple]:
    """Run a reference SQL query against one sample table in DuckDB and return the rows."""
    with duckdb.connect(config={"threads": 2}) as connection:
        connection.execute(
            f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{SAMPLE_DIR}/{table}.parquet')"
        )
        return connection.sql(
            (resources.files("fairstars.llm") / "sql" / f"{query_name}.sql").read_text()
        ).fetchall()


def has_no_python_udfs(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return not any(node in plan for node in ("EvalPython", "MapInArrow", "InPandas"))
