"""Small test corpora. All text is synthetic, including the insults and corrupted samples."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lullwatch.llm.tables import CORPUS_TABLES

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "a",
    "\0",
    "caf\xe9 \N{GRINNING FACE}" * 30,
    "x" * 300_000,
]
INSULTS = ["dolt", "oaf", "ninny", "lout"]
# Names that collide with the operators' temporary columns, plus one that requires quoting.
COLLIDING_COLUMN_NAMES = """_block _place _plan _copy _cut _source _rate _exceedance _number _slot _salt _salts count key
    size weight rate digest bucket block width group class_id turn a.b""".split()


def random_text(rng, num_words, vocab_size=2000):
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


def make_documents_df(spark, texts, ids=None):
    """Create a DataFrame of ``doc_id`` and ``text`` with three partitions and rows in arbitrary order."""
    rows = list(zip(ids or range(len(texts)), texts))
    random.Random(0).shuffle(rows)
    table = pa.table(
        [[row[0] for row in rows], [row[1] for row in rows]],
        schema=_ddl_to_arrow_schema("doc_id long, text string"),
    )
    return spark.createDataFrame(table).repartition(3)


def with_colliding_columns(rows):
    return rows.withColumns({name: F.lit("mine") for name in COLLIDING_COLUMN_NAMES})


def assert_colliding_columns_preserved(rows):
    assert {row[name] for row in rows.collect() for name in COLLIDING_COLUMN_NAMES} == {
        "mine"
    }


def write_corpus(folder, **rows):
    """Write every corpus table to ``folder``. A table is empty unless its rows are passed as tuples."""
    for name, ddl in CORPUS_TABLES.items():
        schema = _ddl_to_arrow_schema(ddl)
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in rows.get(name, [])], schema
        )
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def read_column_by_key(data_dir, table_name, key_col, value_col):
    """Read a Parquet table into a dict that maps ``key_col`` to ``value_col``, without using Spark."""
    return dict(
        zip(
            *pq.read_table(
                f"{data_dir}/{table_name}.parquet", columns=[key_col, value_col]
            )
            .to_pydict()
            .values()
        )
    )


def make_edge_case_corpus():
    """Generate tables with nulls in every nullable column, edge-case texts, duplicates, ties and boundary IDs."""
    rng = random.Random(1)
    texts = [random_text(rng, rng.choice([3, 40, 300, 1500])) for _ in range(60)]
    texts += texts[:5] + [f"{text} tail" for text in texts[5:10]] + EDGE_CASE_TEXTS * 2
    ids = [-(2**63), 2**63 - 1, *range(-20, len(texts) - 22)]
    sources = ["b", "B", "", None, "\N{GRINNING FACE}", "\N{FULLWIDTH TILDE}"]
    urls = [
        None,
        "",
        "no scheme",
        "http://A.com",
        "http://a.com/x y\r\n",
        "://",
        "https://b.net/es/1",
        "x://c.org/?q",
    ]
    vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("inf"), 1.0],
        *[[1.0, 2.0]] * 3,
    ]
    vectors += [[rng.gauss(0, 1), rng.gauss(0, 9)] for _ in range(20)]
    return {
        "documents": [
            (key, text, None, rng.choice(sources), None)
            for key, text in zip(ids, texts)
        ],
        "labels": [
            (key, rng.choice([0, 1, None]), rng.choice([0, 0, 0, 1, None]))
            for key in [*ids[::2], 999]
        ],
        "pages": [(key, rng.choice(urls), text) for key, text in zip(ids, texts)],
        "embeddings": [(key, rng.choice(vectors)) for key in ids],
    }


def _ddl_to_arrow_schema(ddl):
    return to_arrow_schema(StructType.fromDDL(ddl))
